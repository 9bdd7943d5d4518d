"""Declared schemas of the raw tables and of the files the loaders read.

Nothing is inferred: every reader applies one of these, so a malformed file cannot change a
column's type between runs.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_MESSAGES = StructType(
    [
        StructField("id", LongType()),
        StructField("message_id", LongType()),
        StructField("channel_name", StringType()),
        StructField("channel_id", LongType()),
        StructField("sender_id", LongType()),
        StructField("sender_username", StringType()),
        StructField("message_text", StringType()),
        StructField("message_date", TimestampNTZType()),
        StructField("has_media", BooleanType()),
        StructField("media_type", StringType()),
        StructField("views", IntegerType()),
        StructField("forwards", IntegerType()),
        StructField("replies", IntegerType()),
        StructField("raw_data", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

RAW_MESSAGE_COLUMNS = [f.name for f in RAW_MESSAGES.fields]

BBOX = ArrayType(ArrayType(DoubleType()))

RAW_DETECTIONS = StructType(
    [
        StructField("message_id", LongType()),
        StructField("image_filename", StringType()),
        StructField("detected_object_class", StringType()),
        StructField("confidence_score", DoubleType()),
        StructField("bbox", BBOX),
    ]
)

# The detections CSV carries the box as nested-list text.
DETECTIONS_CSV = StructType(
    [
        StructField("message_id", LongType()),
        StructField("image_filename", StringType()),
        StructField("detected_object_class", StringType()),
        StructField("confidence_score", DoubleType()),
        StructField("bbox", StringType()),
    ]
)

MANIFEST_DETECTIONS = StructType(
    [
        StructField("message_id", LongType()),
        StructField("image_path", StringType()),
        StructField("detected_object_class", StringType()),
        StructField("confidence_score", DoubleType()),
    ]
)

# Header of the scraper's message CSV, in file order, and the column each one maps to.
MESSAGE_CSV_HEADER = ["Channel Title", "Channel Username", "ID", "Message", "Date", "Media Path"]
MESSAGE_CSV_COLUMNS = [
    "channel_title",
    "channel_username",
    "message_id",
    "message_text",
    "message_date",
    "media_path",
]

MESSAGE_CSV = StructType(
    [
        StructField("Channel Title", StringType()),
        StructField("Channel Username", StringType()),
        StructField("ID", LongType()),
        StructField("Message", StringType()),
        StructField("Date", StringType()),
        StructField("Media Path", StringType()),
    ]
)

MESSAGE_EXPORTS = StructType(
    [
        StructField("export_file", StringType()),
        StructField("row_no", IntegerType()),
        StructField("channel_title", StringType()),
        StructField("channel_username", StringType()),
        StructField("message_id", LongType()),
        StructField("message_text", StringType()),
        StructField("message_date", StringType()),
        StructField("media_path", StringType()),
    ]
)
