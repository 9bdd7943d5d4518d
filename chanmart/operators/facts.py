"""Message and image-detection facts, and the declared columns added to the message fact.

The message fact looks each staged row up in the channel dimension by ``channel_id`` and in
the date dimension by date. Both dimensions have one row per channel or per day, so Spark
broadcasts them once adaptive execution has measured them; the staged rows never shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanmart.functions import text
from chanmart.functions.numeric import guarded_ratio
from chanmart.functions.paths import photo_channel

FACT_COLUMNS = [
    "message_key",
    "channel_key",
    "date_key",
    "message_id",
    "channel_name",
    "channel_id",
    "message_text",
    "message_length",
    "word_count",
    "message_type",
    "message_timestamp",
    "message_hour",
    "is_weekend",
    "has_media",
    "media_type",
    "message_length_category",
    "message_detail_level",
    "contains_medical_content",
    "contains_purchase_intent",
    "contains_delivery_content",
    "loaded_at",
    "updated_at",
]

DETAIL_COLUMNS = ["sender_id", "sender_username", "has_text"]

ENGAGEMENT_COLUMNS = [
    "views_count",
    "forwards_count",
    "replies_count",
    "total_engagement",
    "forward_rate_percent",
    "reply_rate_percent",
]

# Raw counters the engagement columns are computed from; stage with ``keep=RAW_COUNTERS``.
RAW_COUNTERS = ("views", "forwards", "replies")


def engagement_columns() -> list[Column]:
    """Engagement columns from the raw counters: NULL counts are 0, negatives are kept.

    The total is summed as bigint so it cannot overflow; rates are percentages of views
    rounded to 2 decimals half away from zero, and 0 unless views are positive.
    """
    views = F.coalesce(F.col("views"), F.lit(0)).cast("long")
    forwards = F.coalesce(F.col("forwards"), F.lit(0)).cast("long")
    replies = F.coalesce(F.col("replies"), F.lit(0)).cast("long")
    return [
        views.alias("views_count"),
        forwards.alias("forwards_count"),
        replies.alias("replies_count"),
        (views + forwards + replies).alias("total_engagement"),
        guarded_ratio(forwards, views, 2, 100).alias("forward_rate_percent"),
        guarded_ratio(replies, views, 2, 100).alias("reply_rate_percent"),
    ]


def _fact_rows(staged: DataFrame, channels_lookup: DataFrame, condition, dates: DataFrame) -> DataFrame:
    dates_lookup = dates.select("date_key", "is_weekend")
    joined = staged.join(channels_lookup, condition, "left").join(
        dates_lookup, staged["message_date"] == dates_lookup["date_key"], "left"
    )
    body = F.col("message_text")
    extra = [c for c in staged.columns if c in ("sender_id", "sender_username") + RAW_COUNTERS]
    return joined.select(
        staged["message_key"],
        F.col("channel_key"),
        F.col("date_key"),
        staged["message_id"],
        staged["channel_name"],
        staged["channel_id"],
        staged["message_text"],
        staged["message_length"],
        staged["word_count"],
        staged["message_type"],
        staged["message_timestamp"],
        staged["message_hour"],
        F.col("is_weekend"),
        staged["has_media"],
        staged["media_type"],
        text.length_category(staged["message_length"]).alias("message_length_category"),
        text.detail_level(staged["word_count"]).alias("message_detail_level"),
        *text.topic_flags(body),
        staged["loaded_at"],
        F.current_timestamp().alias("updated_at"),
        *[staged[c] for c in extra],
    )


def fct_messages(staged: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Message fact: staged rows looked up in the channel dimension by ``channel_id`` alone.

    A staged row matching k channel rows gives k fact rows (one id under two names doubles
    its facts); a NULL or unknown id gives one row with a NULL ``channel_key``. Undated rows
    get NULL ``date_key`` and ``is_weekend``. Columns of ``staged`` beyond the staged ones
    (sender and raw counters) are carried after the fact columns.
    """
    lookup = channels.select("channel_key", F.col("channel_id").alias("_dim_channel_id"))
    return _fact_rows(staged, lookup, staged["channel_id"] == lookup["_dim_channel_id"], dates)


def fct_messages_channel_scoped(staged: DataFrame, channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Message fact matching the channel dimension on name and id (NULL ids equal).

    Every staged row gives exactly one fact row, whose ``channel_key`` is its own name.
    """
    lookup = channels.select(
        "channel_key", F.col("channel_id").alias("_dim_channel_id")
    )
    condition = (staged["channel_name"] == lookup["channel_key"]) & staged["channel_id"].eqNullSafe(
        lookup["_dim_channel_id"]
    )
    return _fact_rows(staged, lookup, condition, dates)


def message_facts(fact: DataFrame) -> DataFrame:
    """The fact's own columns, dropping any carried sender or counter columns."""
    return fact.select(*FACT_COLUMNS)


def message_details(fact: DataFrame) -> DataFrame:
    """Per fact row: keys, the staged row's sender columns and ``has_text``.

    The fact must have been built from staged rows that carry the sender columns (the
    staged columns always do), so no join back to staging is needed.
    """
    return fact.select(
        "message_key",
        "channel_key",
        "sender_id",
        "sender_username",
        text.has_text(F.col("message_text")).alias("has_text"),
    )


def message_engagement(staged_with_counts: DataFrame) -> DataFrame:
    """Per staged row, the engagement counts, their total and the rates of views."""
    return staged_with_counts.select("message_key", *engagement_columns())


def fct_messages_full(fact_with_counts: DataFrame) -> DataFrame:
    """The fact with sender, ``has_text`` and engagement columns, one row per fact row."""
    return fact_with_counts.select(
        *FACT_COLUMNS,
        "sender_id",
        "sender_username",
        text.has_text(F.col("message_text")).alias("has_text"),
        *engagement_columns(),
    )


DETECTION_FACT_COLUMNS = [
    "message_key",
    "image_filename",
    "detected_object_class",
    "confidence_score",
    "channel_name",
    "message_timestamp",
]


def fct_image_detections(detections: DataFrame, fact: DataFrame) -> DataFrame:
    """Each detected box joined to every fact row with its message number.

    Message numbers repeat across channels and reloads, so a box can attach to several
    messages; a box with no match keeps one row with NULL message columns. Repeated boxes
    stay repeated; ``message_id`` and ``bbox`` are dropped.
    """
    facts = fact.select(
        F.col("message_id").alias("_fact_message_id"),
        "message_key",
        "channel_name",
        "message_timestamp",
    )
    return detections.join(
        facts, detections["message_id"] == facts["_fact_message_id"], "left"
    ).select(*DETECTION_FACT_COLUMNS)


def fct_image_detections_channel_scoped(detections: DataFrame, staged: DataFrame) -> DataFrame:
    """Each box joined only to staged messages of the channel named in its photo file name.

    The channel comparison ignores case; reloaded copies of a message each match. The join
    key includes the channel, so a message number shared by many channels no longer fans
    out.
    """
    boxes = detections.select(
        "message_id",
        "image_filename",
        "detected_object_class",
        "confidence_score",
        F.lower(photo_channel(F.col("image_filename"))).alias("_photo_channel"),
    )
    messages = staged.select(
        F.col("message_id").alias("_staged_message_id"),
        F.lower(F.col("channel_name")).alias("_staged_channel"),
        "message_key",
        "channel_name",
        "message_timestamp",
    )
    condition = (boxes["message_id"] == messages["_staged_message_id"]) & (
        boxes["_photo_channel"] == messages["_staged_channel"]
    )
    return boxes.join(messages, condition, "left").select(*DETECTION_FACT_COLUMNS)

