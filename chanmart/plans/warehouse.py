"""The warehouse build: raw tables to the staged view and the four mart tables, then the data tests.

Order: staged view, then both dimensions, then the message fact (which reads the written
dimensions), then the detection fact (which reads the written message fact). Writing each
mart before the next one reads it cuts the lineage, so a lost executor recomputes one step,
not the whole chain, and the written dimensions have known sizes: they are broadcast into
the fact join only when a count proves them small.

Every run replaces the mart tables whole, so rows loaded late are absorbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.operators import dimensions, exports, facts, quality, reports, staging
from chanmart.plans import marts
from chanmart.plans.lake_load import append_raw_messages, load_message_lake
from chanmart.schemas import RAW_MESSAGE_COLUMNS
from chanmart.session import broadcast_if_small, new_work_dir
from chanmart.sources.detections_csv import load_detections
from chanmart.sources.message_csv import read_message_csv

STAGED_VIEW = "stg_messages"
MARTS = ["dim_channels", "dim_dates", "fct_messages", "fct_image_detections"]


def materialize(df: DataFrame, name: str, kind: str, out_root: str | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a view or as a table rebuilt in full, and return what readers will see.

    ``kind`` 'view' registers a temporary view named ``name`` (evaluated on each read);
    'table' replaces the Parquet table ``out_root/name``, optionally sorted within files.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table":
        raise ValueError(f"kind must be 'view' or 'table', not {kind!r}")
    writer_input = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer_input.write.mode("overwrite").parquet(f"{out_root}/{name}")
    return df.sparkSession.read.parquet(f"{out_root}/{name}")


def spread(staged: DataFrame) -> DataFrame:
    """``staged`` dealt evenly to all tasks.

    A channel id with many names gives each of its messages as many fact rows, and such
    messages tend to stand in the same files.
    """
    return staged.repartition("message_key")


def build_warehouse(
    spark: SparkSession, raw_messages: DataFrame, raw_detections: DataFrame, out_root: str
) -> DataFrame:
    """Build the staged view and the four marts under ``out_root``; one row per published object.

    Returns ``name``, ``kind`` ('view' or 'table') and ``row_count``.
    """
    staged = materialize(staging.stage_messages(raw_messages), STAGED_VIEW, "view")
    channels = materialize(dimensions.dim_channels(staged), "dim_channels", "table", out_root)
    dates = materialize(dimensions.dim_dates(staged), "dim_dates", "table", out_root)
    # Facts are sorted within files by channel and time, so reports filtering on a channel
    # skip row groups by their min/max statistics.
    fact = materialize(
        facts.message_facts(facts.fct_messages(spread(staged), broadcast_if_small(channels), broadcast_if_small(dates))),
        "fct_messages",
        "table",
        out_root,
        ["channel_name", "message_timestamp"],
    )
    materialize(facts.fct_image_detections(raw_detections, fact), "fct_image_detections", "table", out_root)

    counts = [(STAGED_VIEW, "view", staged.count())]
    counts += [(name, "table", spark.read.parquet(f"{out_root}/{name}").count()) for name in MARTS]
    return spark.createDataFrame(counts, "name string, kind string, row_count bigint")


def read_marts(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{out_root}/{name}") for name in MARTS}


def quality_checks(spark: SparkSession, raw_messages: DataFrame, out_root: str) -> dict:
    """The whole data-test suite over a built warehouse, as functions returning each check's violating rows."""
    marts = read_marts(spark, out_root)
    # The declared sender, has_text and engagement columns are not stored in the fact table.
    # Rebuilding the fact rows from staged rows that keep them, against the written
    # dimensions (broadcast once a count proves them small), gives the same rows without
    # joining the fact back to staging.
    staged = staging.stage_messages(raw_messages, facts.RAW_COUNTERS)
    full = facts.fct_messages_full(
        facts.fct_messages(
            spread(staged), broadcast_if_small(marts["dim_channels"]), broadcast_if_small(marts["dim_dates"])
        )
    )
    checks = quality.key_checks(raw_messages, marts["dim_channels"], marts["dim_dates"], lambda: marts["fct_messages"])
    checks["check_message_content"] = lambda: quality.check_message_content(full)
    checks["check_message_engagement"] = lambda: quality.check_message_engagement(full)
    return checks


def quality_report(spark: SparkSession, raw_messages: DataFrame, out_root: str) -> DataFrame:
    """Failure count and pass flag of every data test over the warehouse built under ``out_root``.

    Row-level checks are counted in one pass per table (the NOT NULL checks of each table,
    and the content and engagement rules over the rebuilt fact rows); uniqueness and
    relationship checks need their own grouping or anti join. Every check is reported, also
    when others fail.
    """
    marts = read_marts(spark, out_root)
    fact, channels, dates = marts["fct_messages"], marts["dim_channels"], marts["dim_dates"]
    staged = staging.stage_messages(raw_messages, facts.RAW_COUNTERS)
    full = facts.fct_messages_full(
        facts.fct_messages(spread(staged), broadcast_if_small(channels), broadcast_if_small(dates))
    )

    def null(name: str):
        return F.col(name).isNull()

    parts = [
        quality.failure_counts(raw_messages, {"check_raw_id_not_null": null("id")}),
        quality.failure_counts(channels, {"check_channel_key_not_null": null("channel_key")}),
        quality.failure_counts(dates, {"check_date_key_not_null": null("date_key")}),
        quality.failure_counts(
            fact,
            {
                "check_message_key_not_null": null("message_key"),
                "check_fct_channel_key_not_null": null("channel_key"),
                "check_fct_date_key_not_null": null("date_key"),
            },
        ),
        quality.failure_counts(
            full,
            {"check_message_content": quality.content_broken(), "check_message_engagement": quality.engagement_broken()},
        ),
    ]
    keyed = quality.key_checks(raw_messages, channels, dates, lambda: fact)
    separate = {
        name: keyed[name]
        for name in (
            "check_raw_id_unique",
            "check_channel_key_unique",
            "check_date_key_unique",
            "check_message_key_unique",
            "check_fct_channel_relationship",
            "check_fct_date_relationship",
        )
    }
    parts += [
        build().agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, build in separate.items()
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("check_name", F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))


def refresh_all(
    spark: SparkSession,
    lake_root: str,
    detections_csv: str,
    raw_messages_table: str,
    raw_detections_table: str,
    out_root: str,
) -> DataFrame:
    """The scheduled job: load the lake and the detections, rebuild the marts, run the tests.

    Appends the lake's accepted rows to the raw message table (writing the load audit),
    replaces the raw detection table from the CSV, rebuilds every mart from both, then
    writes the quality report. Returns each table's row count after the run.
    """
    load_message_lake(
        spark, lake_root, raw_messages_table, f"{out_root}/lake_load_audit", f"{out_root}/lake_quarantine"
    )
    detections = load_detections(spark, detections_csv, raw_detections_table)
    raw = spark.read.parquet(raw_messages_table)
    built = build_warehouse(spark, raw, detections, out_root)
    quality_report(spark, raw, out_root).write.mode("overwrite").parquet(f"{out_root}/quality_report")
    raw_counts = spark.createDataFrame(
        [("raw_messages", raw.count()), ("image_detections", detections.count())], "name string, row_count bigint"
    )
    return raw_counts.unionByName(built.select("name", "row_count"))


def build_warehouse_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """``build_warehouse`` over the raw tables stored under ``root``."""
    out_root = out_root or new_work_dir(spark, "warehouse")
    return build_warehouse(
        spark,
        spark.read.parquet(f"{root}/raw_messages.parquet"),
        spark.read.parquet(f"{root}/image_detections.parquet"),
        out_root,
    )


def quality_report_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the warehouse from the raw tables under ``root``, then run the whole data-test suite."""
    out_root = out_root or new_work_dir(spark, "warehouse")
    build_warehouse_from_tables(spark, root, out_root)
    return quality_report(spark, spark.read.parquet(f"{root}/raw_messages.parquet"), out_root)


def fct_messages_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replace the table ``fct_messages`` under ``out_root`` with the message fact."""
    return materialize(marts.fct_messages(spark, root), "fct_messages", "table", out_root or new_work_dir(spark, "warehouse"))


def fct_messages_full_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replace the table ``fct_messages`` under ``out_root`` with the message fact of every declared column."""
    return materialize(marts.fct_messages_full(spark, root), "fct_messages", "table", out_root or new_work_dir(spark, "warehouse"))


def fct_image_detections_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replace the table ``fct_image_detections`` under ``out_root`` with the detection fact."""
    return materialize(marts.fct_image_detections(spark, root), "fct_image_detections", "table", out_root or new_work_dir(spark, "warehouse"))


def publish_reports(spark: SparkSession, root: str, query: str, out_root: str | None = None) -> DataFrame:
    """Store the marts once, then answer the published reports from the stored tables alone."""
    out_root = out_root or new_work_dir(spark, "warehouse")
    build_warehouse_from_tables(spark, root, out_root)
    stored = read_marts(spark, out_root)
    return reports.published_reports(stored["fct_messages"], stored["fct_image_detections"], query)


def refresh_from_exports(
    spark: SparkSession, csv_root: str, raw_messages_table: str, raw_detections: DataFrame, out_root: str
) -> DataFrame:
    """The collection job: append the scraper's CSV rows to the raw table, rebuild the marts, run the tests.

    Every CSV line becomes a raw row, repeated lines too. Returns the messages per channel and
    day of the new message fact.
    """
    append_raw_messages(spark, exports.csv_to_raw_messages(read_message_csv(spark, csv_root)).select(RAW_MESSAGE_COLUMNS), raw_messages_table)
    raw = spark.read.parquet(raw_messages_table)
    build_warehouse(spark, raw, raw_detections, out_root)
    quality_report(spark, raw, out_root).write.mode("overwrite").parquet(f"{out_root}/quality_report")
    return reports.channel_daily_activity(read_marts(spark, out_root)["fct_messages"])


def remove_repeated_loads(spark: SparkSession, raw_messages_table: str, removed_table: str) -> DataFrame:
    """Keep each message's first load in the raw table and set the others aside in ``removed_table``.

    Rows are copies when channel and ``raw_data`` are equal as text; the smallest ``id`` stays.
    The kept rows are written to the shared work folder before they replace the table, so a run
    that fails while replacing it leaves a whole copy there. Returns the repaired table.
    """
    raw = spark.read.parquet(raw_messages_table)
    copies = ["channel_name", F.sha2("raw_data", 256)]
    # Only digests and ids are grouped, combined before the shuffle; then rows are told apart by id.
    first = raw.groupBy(*copies).agg(F.min("id").alias("id")).select("id")
    work = new_work_dir(spark, "repeated-loads")
    first.write.parquet(f"{work}/first")
    first = broadcast_if_small(spark.read.parquet(f"{work}/first"))
    raw.join(first, "id", "left_semi").write.parquet(f"{work}/kept")
    raw.join(first, "id", "left_anti").write.mode("overwrite").parquet(removed_table)
    spark.read.parquet(f"{work}/kept").write.mode("overwrite").parquet(raw_messages_table)
    return spark.read.parquet(raw_messages_table)
