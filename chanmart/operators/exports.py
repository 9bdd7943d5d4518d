"""Scraper CSV rows mapped onto the raw message schema, so collected messages reach the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.schemas import MESSAGE_CSV_COLUMNS, MESSAGE_CSV_HEADER, RAW_MESSAGE_COLUMNS

CSV_BRIDGE_EXTRA = ["channel_title", "channel_username", "media_path"]


def csv_to_raw_messages(exports: DataFrame, id_base: int = 0) -> DataFrame:
    """One raw row per exported message row.

    The channel is the username without one leading '@'; a non-empty media path marks a
    photo. The date keeps its wall-clock time and drops the offset. Chat, sender and counter
    columns are unknown in the export and stay NULL. ``raw_data`` is the CSV row as a JSON
    object keyed by the CSV header, every value a string. The title, username and media path
    are carried after the raw columns.
    """
    has_path = F.coalesce(F.col("media_path") != "", F.lit(False))
    payload = F.to_json(
        F.struct(*[F.col(c).cast("string").alias(h) for c, h in zip(MESSAGE_CSV_COLUMNS, MESSAGE_CSV_HEADER)])
    )
    mapped = exports.select(
        F.col("message_id").cast("long").alias("message_id"),
        F.regexp_replace("channel_username", "^@", "").alias("channel_name"),
        F.lit(None).cast("long").alias("channel_id"),
        F.lit(None).cast("long").alias("sender_id"),
        F.lit(None).cast("string").alias("sender_username"),
        F.col("message_text"),
        F.col("message_date").try_cast("timestamp_ntz").alias("message_date"),
        has_path.alias("has_media"),
        F.when(has_path, F.lit("photo")).alias("media_type"),
        F.lit(None).cast("int").alias("views"),
        F.lit(None).cast("int").alias("forwards"),
        F.lit(None).cast("int").alias("replies"),
        payload.alias("raw_data"),
        *CSV_BRIDGE_EXTRA,
    )
    return mapped.select(
        (F.lit(id_base + 1) + F.monotonically_increasing_id()).alias("id"),
        *RAW_MESSAGE_COLUMNS[1:-1],
        F.localtimestamp().alias("loaded_at"),
        *CSV_BRIDGE_EXTRA,
    )
