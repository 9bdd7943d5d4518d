"""Dimensions and per-group statistics over staged messages.

Every operator here is one hash aggregate: Spark combines partial results on the map side,
so a hot channel or a busy day never sends its rows to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.functions import calendar
from chanmart.functions.numeric import guarded_ratio, round_ratio

#: Binary logarithm of the number of registers in a distinct-count sketch.
SKETCH_BITS = 14


def dim_channels(staged: DataFrame) -> DataFrame:
    """One row per (channel name, channel id) of staged rows with a name.

    A NULL id forms its own group, so a name seen under two ids gives two rows sharing a
    ``channel_key``. ``media_percentage`` is a fraction from 0 to 1. Rounded columns round the
    exact ratio half away from zero; a mean over no values stays NULL.
    """
    agg = (
        staged.where(F.col("channel_name").isNotNull())
        .groupBy("channel_name", "channel_id")
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            F.min("message_timestamp").alias("first_message_date"),
            F.max("message_timestamp").alias("last_message_date"),
            F.sum("message_length").alias("_length_sum"),
            F.sum("word_count").alias("_words_sum"),
            F.count("word_count").alias("_words_n"),
            F.count_if(F.col("has_media")).alias("media_messages_count"),
        )
    )
    return agg.select(
        F.col("channel_name").alias("channel_key"),
        "channel_id",
        "total_messages",
        "first_message_date",
        "last_message_date",
        (F.col("_length_sum") / F.col("total_messages")).alias("avg_message_length"),
        (F.col("_words_sum") / F.col("_words_n")).alias("avg_word_count"),
        "media_messages_count",
        guarded_ratio(F.col("media_messages_count"), F.col("total_messages")).alias("media_percentage"),
        round_ratio(F.col("_length_sum"), F.col("total_messages")).alias("avg_message_length_rounded"),
        round_ratio(F.col("_words_sum"), F.col("_words_n")).alias("avg_word_count_rounded"),
        F.current_timestamp().alias("updated_at"),
    )


def date_spine(staged: DataFrame) -> DataFrame:
    """Distinct posting dates; days without messages are absent, undated rows add nothing."""
    return (
        staged.where(F.col("message_date").isNotNull())
        .select(F.col("message_date").alias("date_key"))
        .distinct()
    )


def daily_stats(staged: DataFrame) -> DataFrame:
    """Per posting date: messages, exact distinct channel ids and sender ids, means, media count."""
    return (
        staged.where(F.col("message_date").isNotNull())
        .groupBy(F.col("message_date").alias("date_key"))
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            F.count_distinct("channel_id").alias("active_channels"),
            F.count_distinct("sender_id").alias("active_senders"),
            F.avg("message_length").alias("avg_message_length"),
            F.avg("word_count").alias("avg_word_count"),
            F.count_if(F.col("has_media")).alias("media_messages"),
        )
    )


def approx_daily_stats(staged: DataFrame) -> DataFrame:
    """As ``daily_stats`` for the counts, with estimates of the distinct counts.

    Exact distinct counts expand every row once per counted column before the shuffle; a
    sketch keeps a state of bounded size per date instead. Small sketches hold the ids' hashes
    themselves and so count exactly; large ones are within about 1%.
    """

    def distinct(column):
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS))).cast("double")

    return (
        staged.where(F.col("message_date").isNotNull())
        .groupBy(F.col("message_date").alias("date_key"))
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            distinct("channel_id").alias("approx_active_channels"),
            distinct("sender_id").alias("approx_active_senders"),
        )
    )


def dim_dates(staged: DataFrame) -> DataFrame:
    """Date dimension: one row per posting date with calendar attributes and that day's statistics.

    The spine and the statistics have the same keys, so one aggregate gives both; NULL
    statistics (a mean over no words) become 0.
    """
    stats = daily_stats(staged)
    d = F.col("date_key")
    return stats.select(
        "date_key",
        *calendar.calendar_columns(d),
        F.coalesce("total_messages", F.lit(0)).cast("long").alias("total_messages"),
        F.coalesce("active_channels", F.lit(0)).cast("long").alias("active_channels"),
        F.coalesce("active_senders", F.lit(0)).cast("long").alias("active_senders"),
        F.coalesce("avg_message_length", F.lit(0.0)).alias("avg_message_length"),
        F.coalesce("avg_word_count", F.lit(0.0)).alias("avg_word_count"),
        F.coalesce("media_messages", F.lit(0)).cast("long").alias("media_messages"),
        F.current_timestamp().alias("updated_at"),
    )


def dim_senders(staged: DataFrame) -> DataFrame:
    """One row per sender: latest username, message and channel counts, first and last time.

    The username is taken from the newest row that has one; undated rows rank lowest and
    ties go to the greatest ``message_key``.
    """
    named = F.col("sender_username").isNotNull()
    order_key = F.when(
        named,
        F.struct(
            F.col("message_timestamp").isNotNull().alias("dated"),
            F.col("message_timestamp").alias("ts"),
            F.col("message_key").alias("key"),
        ),
    )
    return (
        staged.where(F.col("sender_id").isNotNull())
        .groupBy("sender_id")
        .agg(
            F.max_by(F.when(named, F.col("sender_username")), order_key).alias("sender_username"),
            F.count(F.lit(1)).alias("total_messages"),
            F.count_distinct("channel_name").alias("channel_count"),
            F.min("message_timestamp").alias("first_message_at"),
            F.max("message_timestamp").alias("last_message_at"),
        )
        .select(
            F.col("sender_id").alias("sender_key"),
            "sender_username",
            "total_messages",
            "channel_count",
            "first_message_at",
            "last_message_at",
        )
    )


def channel_engagement(staged_with_counts: DataFrame) -> DataFrame:
    """Per (channel name, id), mean views, forwards and replies per message, NULL counted as 0.

    Takes staged rows that kept the raw ``views``, ``forwards`` and ``replies`` columns, so
    the means are over messages, before any fan-out of the fact.
    """
    def mean(c):
        return F.avg(F.coalesce(F.col(c), F.lit(0)).cast("long"))

    return (
        staged_with_counts.where(F.col("channel_name").isNotNull())
        .groupBy("channel_name", "channel_id")
        .agg(
            mean("views").alias("avg_views_per_message"),
            mean("forwards").alias("avg_forwards_per_message"),
            mean("replies").alias("avg_replies_per_message"),
        )
        .select(
            F.col("channel_name").alias("channel_key"),
            "channel_id",
            "avg_views_per_message",
            "avg_forwards_per_message",
            "avg_replies_per_message",
        )
    )
