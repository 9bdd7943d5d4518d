"""Erasure of everything that given people posted, from the raw table and all marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.plans.warehouse import build_warehouse
from chanmart.session import broadcast_if_small, new_work_dir
from chanmart.sources.files import hadoop_folder


def erase_senders(
    spark: SparkSession, requests: DataFrame, raw_messages_table: str, raw_detections: DataFrame, marts_root: str, erasures_table: str
) -> DataFrame:
    """Delete all raw rows of the senders that ``requests`` names by ``sender_id``, then rebuild the marts.

    Repeated loads and rows that never reached the marts are deleted too; rows without a sender
    stay, and usernames have no say, since people change them. Both the raw table and the marts
    under ``marts_root`` are replaced in place, so none of their files keeps a deleted row.
    ``erasures_table`` gains a row per request: ``sender_id``, ``deleted_rows`` and ``erased_at``.

    No load may run meanwhile. The rows to keep are written to the shared work folder first and stay
    there until the marts are rebuilt. If the run fails while it replaces the raw table, put that
    copy in its place; after any other failure, just run it again.
    Copies kept elsewhere (lake files, exports, builds of ``safe_rebuild``) are not reached.
    Returns the raw table afterwards.
    """
    work = new_work_dir(spark, "erasure")
    raw = spark.read.parquet(raw_messages_table)
    requests = requests.where("sender_id IS NOT NULL").select(F.col("sender_id").cast("long").alias("sender_id")).distinct()
    requests.write.parquet(f"{work}/requests")
    requests = spark.read.parquet(f"{work}/requests")
    named = broadcast_if_small(requests)
    deleted = raw.join(named, "sender_id", "left_semi").groupBy("sender_id").agg(F.count(F.lit(1)).alias("deleted_rows"))
    requests.join(deleted, "sender_id", "left").select(
        "sender_id", F.coalesce("deleted_rows", F.lit(0).cast("long")).alias("deleted_rows"), F.current_timestamp().alias("erased_at")
    ).write.parquet(f"{work}/erasures")
    raw.join(named, "sender_id", "left_anti").select(raw.columns).write.parquet(f"{work}/kept")

    spark.read.parquet(f"{work}/kept").write.mode("overwrite").parquet(raw_messages_table)
    spark.read.parquet(f"{work}/erasures").write.mode("append").parquet(erasures_table)
    kept = spark.read.parquet(raw_messages_table)
    build_warehouse(spark, kept, raw_detections, marts_root)
    # A later request may name people whose rows this copy still holds.
    files, path = hadoop_folder(spark, work)
    files.delete(path(work), True)
    return kept
