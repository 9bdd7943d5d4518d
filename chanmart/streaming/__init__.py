"""Continuous versions of the jobs, on Structured Streaming.

Each starts a query whose progress (files taken, aggregation state) lives in a checkpoint
folder, so it can be stopped and restarted without losing or repeating input. Sinks are
either Spark's exactly-once file sink or a ``foreachBatch`` that overwrites a slot named by
the batch id, so a batch replayed after a failure replaces its own earlier attempt.
"""
