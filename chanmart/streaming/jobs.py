"""Streaming jobs over folders that receive new files: raw rows, detector output, lake files.

All jobs take a ``trigger`` argument: ``{"availableNow": True}`` processes what has arrived
and stops (for scheduled runs), ``{"processingTime": "1 minute"}`` keeps running.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chanmart.operators import ingest, staging
from chanmart.plans.lake_load import table_exists
from chanmart.schemas import RAW_DETECTIONS, RAW_MESSAGES
from chanmart.session import session_with, settings
from chanmart.sources.files import _root_path, skipped_files, small_files

AVAILABLE_NOW = {"availableNow": True}


def _raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stage_messages_stream(
    spark: SparkSession,
    raw_source: str,
    staged_table: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stage raw rows as their files arrive, appending to ``staged_table``.

    Staging is row by row, so no state is kept; the file sink's log and the checkpoint make
    each arriving file staged exactly once across restarts.
    """
    staged = staging.stage_messages(_raw_stream(spark, raw_source, files_per_batch))
    return (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(staged_table)
    )


def _complete_counts(counts: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def channel_daily_counts_stream(
    spark: SparkSession,
    raw_source: str,
    counts_table: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep message counts per (channel, posting date) current as raw rows arrive.

    There is no watermark: a row loaded months after it was posted still adds to its day.
    The state holds one count per (channel, day), which grows with channels and days, not
    with messages. After each batch the whole result replaces ``counts_table``.
    """
    rows = _raw_stream(spark, raw_source, files_per_batch).where(F.col("message_id").isNotNull())
    counts = rows.groupBy("channel_name", F.to_date("message_date").alias("date")).agg(
        F.count(F.lit(1)).alias("message_count")
    )
    return _complete_counts(counts, counts_table, checkpoint, trigger)


def detection_counts_stream(
    spark: SparkSession,
    detections_source: str,
    counts_table: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep detection counts per object class current as detector output arrives."""
    reader = spark.readStream.schema(RAW_DETECTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = reader.parquet(detections_source).groupBy(
        F.col("detected_object_class").alias("product_name")
    ).agg(F.count(F.lit(1)).alias("mention_count"))
    return _complete_counts(counts, counts_table, checkpoint, trigger)


BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def lake_ingest_stream(
    spark: SparkSession,
    lake_root: str,
    raw_table: str,
    audit_table: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    files_per_batch: int | None = None,
    id_floor: int = 0,
) -> StreamingQuery:
    """Load lake files as they arrive: each new '*.json' file is taken up exactly once.

    The file source records taken files in the checkpoint. Each batch writes its raw rows
    and audit rows into a slot named by the batch id, replacing any earlier attempt of the
    same batch, and records the highest id it used in a small ledger, from which the next
    batch continues the ids. Files that the source skips, empty ones and hidden names, are found by
    listing the lake on the executors and taken up with the next batch.
    """
    reader = (
        session_with(spark, **small_files(spark)).readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(lake_root)
    marker = _root_path(lake_root) + "/"
    relative = F.col("path").substr(F.locate(marker, F.col("path")) + F.lit(len(marker)), F.lit(1 << 30))
    files = files.select(relative.alias("file_path"), "content")
    ledger = f"{checkpoint.rstrip('/')}_ids"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, **ingest.REPEATED_KEYS):
            load(batch, batch_id)

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        base = id_floor
        if table_exists(session, ledger):
            earlier = session.read.parquet(ledger).where(F.col("batch") < batch_id).agg(F.max("last_id")).first()[0]
            base = max(base, int(earlier or 0))
        # The stream never shows zero-byte files and hidden names; list them and take up each once.
        skipped = skipped_files(session, lake_root, "*.json").select("file_path", "content")
        if table_exists(session, audit_table):
            recorded = session.read.parquet(audit_table).where(F.col("batch") != batch_id).select("file_path")
            skipped = skipped.join(recorded, "file_path", "left_anti")
        parsed = ingest.parse_lake_files(batch.unionByName(skipped)).persist(StorageLevel.MEMORY_AND_DISK)
        rows = ingest.with_load_ids(ingest.lake_messages(parsed), base)
        rows.write.mode("overwrite").parquet(f"{raw_table}/batch={batch_id}")
        audit = ingest.load_audit(parsed)
        audit.write.mode("overwrite").parquet(f"{audit_table}/batch={batch_id}")
        parsed.unpersist()
        last = session.read.parquet(f"{raw_table}/batch={batch_id}").agg(F.max("id")).first()[0]
        session.createDataFrame([(int(last or base),)], "last_id long").write.mode(
            "overwrite"
        ).parquet(f"{ledger}/batch={batch_id}")

    return (
        files.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
