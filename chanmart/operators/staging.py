"""Staging: raw messages cleaned into typed rows with time parts, length, words and type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.functions import calendar, text

STAGED_COLUMNS = [
    "message_key",
    "message_id",
    "channel_name",
    "channel_id",
    "sender_id",
    "sender_username",
    "message_text",
    "message_timestamp",
    "message_date",
    "message_year",
    "message_month",
    "message_day",
    "message_hour",
    "message_day_of_week",
    "has_media",
    "media_type",
    "message_length",
    "word_count",
    "message_type",
    "loaded_at",
]


def stage_messages(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """One staged row per raw row that has a ``message_id``; repeated loads are kept.

    ``message_key`` is the raw surrogate ``id``. ``keep`` names extra raw columns (such as
    ``views``) to carry after the staged ones, so later operators can use them without a
    join back to the raw table.
    """
    ts = F.col("message_date")
    body = F.col("message_text")
    return raw.where(F.col("message_id").isNotNull()).select(
        F.col("id").alias("message_key"),
        "message_id",
        "channel_name",
        "channel_id",
        "sender_id",
        "sender_username",
        "message_text",
        ts.alias("message_timestamp"),
        *calendar.time_parts(ts),
        "has_media",
        "media_type",
        text.message_length(body).alias("message_length"),
        text.word_count(body).alias("word_count"),
        text.message_type(F.col("has_media"), F.col("media_type"), body).alias("message_type"),
        "loaded_at",
        *keep,
    )
