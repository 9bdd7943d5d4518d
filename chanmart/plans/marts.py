"""Marts, reports and data tests computed lazily from the raw tables under a root folder.

Each function takes a session and the folder holding ``raw_messages.parquet`` (and, where
needed, ``image_detections.parquet`` and ``tracked_channels.parquet``) and returns a lazy
DataFrame. Nothing is collected: the caller decides whether to write, count or show it.
"""

from pyspark.sql import DataFrame, SparkSession

from chanmart.operators import dimensions, facts, identity, ingest, quality, reports, staging, trends
from chanmart.session import broadcast_if_small, checkpointed, new_work_dir, read_table


def raw_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_messages")


def raw_detections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_detections")


def staged(spark: SparkSession, root: str, keep: tuple = ()) -> DataFrame:
    return staging.stage_messages(raw_messages(spark, root), keep)


def stage_messages(spark: SparkSession, root: str) -> DataFrame:
    """Staged messages."""
    return staged(spark, root)


def dim_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension."""
    return dimensions.dim_channels(staged(spark, root))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting dates."""
    return dimensions.date_spine(staged(spark, root))


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-date message statistics with exact distinct counts."""
    return dimensions.daily_stats(staged(spark, root))


def approx_daily_active_senders(spark: SparkSession, root: str) -> DataFrame:
    """Per-date message counts with approximate distinct channels and senders."""
    return dimensions.approx_daily_stats(staged(spark, root))


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension."""
    return dimensions.dim_dates(staged(spark, root))


def dim_senders(spark: SparkSession, root: str) -> DataFrame:
    """Sender dimension."""
    return dimensions.dim_senders(staged(spark, root))


def channel_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel mean engagement counts."""
    return dimensions.channel_engagement(staged(spark, root, facts.RAW_COUNTERS))


def _lookups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The two dimension lookups the fact needs, computed once each and saved.

    Only the lookup columns are kept (channel key and id; date key and weekend flag), so
    computing them reads a few narrow columns of the raw table; they are then read twice,
    for a size check and for the join.
    """
    rows = staging.stage_messages(raw_messages(spark, root))
    channels = dimensions.dim_channels(rows).select("channel_key", "channel_id")
    dates = dimensions.dim_dates(rows).select("date_key", "is_weekend")
    return checkpointed(channels), checkpointed(dates)


def _fact(spark: SparkSession, root: str, keep: tuple = (), scoped: bool = False) -> DataFrame:
    rows = staged(spark, root, keep)
    # The dimensions have one row per channel and per day. A count proves that before they
    # are broadcast, so the staged rows are never shuffled for the lookups.
    channels, dates = _lookups(spark, root)
    build = facts.fct_messages_channel_scoped if scoped else facts.fct_messages
    return build(rows, broadcast_if_small(channels), broadcast_if_small(dates))


def fact_with_extras(spark: SparkSession, root: str) -> DataFrame:
    """The message fact carrying sender columns and raw counters for the declared columns."""
    return _fact(spark, root, facts.RAW_COUNTERS)


def fct_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message fact, channel looked up by id alone."""
    return facts.message_facts(_fact(spark, root))


def fct_messages_channel_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Message fact, channel looked up by name and id."""
    return facts.message_facts(_fact(spark, root, scoped=True))


def message_details(spark: SparkSession, root: str) -> DataFrame:
    """Sender columns and has_text per fact row."""
    return facts.message_details(_fact(spark, root))


def message_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement columns per staged row."""
    return facts.message_engagement(staged(spark, root, facts.RAW_COUNTERS))


def fct_messages_full(spark: SparkSession, root: str) -> DataFrame:
    """Message fact with every declared column."""
    return facts.fct_messages_full(fact_with_extras(spark, root))


def fct_image_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detection fact joined on message number alone."""
    return facts.fct_image_detections(raw_detections(spark, root), fct_messages(spark, root))


def fct_image_detections_channel_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Detection fact joined on message number and photo channel."""
    return facts.fct_image_detections_channel_scoped(raw_detections(spark, root), staged(spark, root))


def detection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Detection-fact rows per object class."""
    return reports.detection_counts_from_sources(raw_detections(spark, root), fct_messages(spark, root))


def top_products(spark: SparkSession, root: str, limit: int = reports.TOP_PRODUCTS_LIMIT) -> DataFrame:
    """The most detected object classes."""
    return reports.top_products(detection_counts(spark, root), limit)


def top_products_by_channel(spark: SparkSession, root: str, per_channel: int = 5) -> DataFrame:
    """The most detected classes of each channel's photos."""
    return reports.top_products_by_channel_from_sources(
        raw_detections(spark, root), staged(spark, root), per_channel
    )


def channel_activity(spark: SparkSession, root: str, channel_name: str) -> DataFrame:
    """Daily message counts of one channel."""
    return reports.channel_activity(fct_messages(spark, root), channel_name)


def channel_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily message counts of every channel."""
    return reports.channel_daily_activity(fct_messages(spark, root))


def search_messages(spark: SparkSession, root: str, query: str) -> DataFrame:
    """Keyword search over fact texts."""
    return reports.search_messages(fct_messages(spark, root), query)


def topic_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Topic flag counts per channel key."""
    return reports.topic_share_by_channel(fct_messages(spark, root))


def latest_per_channel(spark: SparkSession, root: str, n: int = reports.LATEST_PER_CHANNEL) -> DataFrame:
    """Newest messages of each active tracked channel."""
    return reports.latest_per_channel(raw_messages(spark, root), read_table(spark, root, "tracked_channels"), n)


def channel_engagement_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly engagement totals of each channel."""
    return reports.channel_engagement_rollup(staged(spark, root, facts.RAW_COUNTERS))


def stale_channels(spark: SparkSession, root: str, as_of: str, days: int = 3) -> DataFrame:
    """Tracked channels whose newest message is older than ``days`` at ``as_of``."""
    return reports.stale_channels(raw_messages(spark, root), read_table(spark, root, "tracked_channels"), as_of, days)


def media_paths(spark: SparkSession, root: str, photo_dir: str = reports.PHOTO_DIR) -> DataFrame:
    """Photo file path per staged message."""
    return reports.media_paths(staged(spark, root), photo_dir)


def lake_file_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel of each '.json' lake file, from its file name."""
    return ingest.lake_file_channels(read_table(spark, root, "lake_files"))


def duplicate_raw_loads(spark: SparkSession, root: str) -> DataFrame:
    """Messages loaded more than once."""
    return reports.duplicate_raw_loads(raw_messages(spark, root))


def _key_checks(spark: SparkSession, root: str) -> dict:
    rows = staged(spark, root)
    return quality.key_checks(
        raw_messages(spark, root),
        dimensions.dim_channels(rows),
        dimensions.dim_dates(rows),
        lambda: fct_messages(spark, root),
    )


def check_raw_id_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw ids seen more than once."""
    return _key_checks(spark, root)["check_raw_id_unique"]()


def check_raw_id_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows without an id."""
    return _key_checks(spark, root)["check_raw_id_not_null"]()


def check_channel_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Channel keys on several dimension rows."""
    return _key_checks(spark, root)["check_channel_key_unique"]()


def check_channel_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Channel dimension rows without a key."""
    return _key_checks(spark, root)["check_channel_key_not_null"]()


def check_date_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Date keys on several dimension rows."""
    return _key_checks(spark, root)["check_date_key_unique"]()


def check_date_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension rows without a key."""
    return _key_checks(spark, root)["check_date_key_not_null"]()


def check_message_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Message keys on several fact rows."""
    return _key_checks(spark, root)["check_message_key_unique"]()


def check_message_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a message key."""
    return _key_checks(spark, root)["check_message_key_not_null"]()


def check_fct_channel_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a channel key."""
    return _key_checks(spark, root)["check_fct_channel_key_not_null"]()


def check_fct_channel_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact channel keys missing from the channel dimension."""
    return _key_checks(spark, root)["check_fct_channel_relationship"]()


def check_fct_date_key_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without a date key."""
    return _key_checks(spark, root)["check_fct_date_key_not_null"]()


def check_fct_date_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact date keys missing from the date dimension."""
    return _key_checks(spark, root)["check_fct_date_relationship"]()


def check_message_content(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking a content consistency rule."""
    return quality.check_message_content(facts.fct_messages_full(fact_with_extras(spark, root)))


def check_message_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking an engagement consistency rule."""
    return quality.check_message_engagement(facts.fct_messages_full(fact_with_extras(spark, root)))


def collection_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each exported message reached the raw table and has its photo."""
    return reports.collection_audit(read_table(spark, root, "message_exports"), raw_messages(spark, root), read_table(spark, root, "photos"))


def add_sender_days(spark: SparkSession, raw_messages: DataFrame, table: str) -> None:
    """Add the summaries of newly loaded raw rows to ``table``; only dates that get messages are touched."""
    trends.sender_days(staging.stage_messages(raw_messages)).coalesce(1).write.mode("append").parquet(table)


def rolling_active_senders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Weekly and monthly active senders per posting date, answered from stored daily summaries."""
    if table is None:
        table = f"{new_work_dir(spark, 'senders')}/sender_days"
        add_sender_days(spark, read_table(spark, root, "raw_messages"), table)
    return trends.rolling_active_senders(spark.read.parquet(table))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that channels use much more than in the month before."""
    return trends.trending_words(staged(spark, root))


def unify_channels(spark: SparkSession, root: str) -> DataFrame:
    """Each channel name and id with the current name and all messages of its channel."""
    return identity.unify_channels(dim_channels(spark, root))
