"""The detections CSV: detector output with the box as nested-list text, and its loader.

The box is written as '[[x1, y1, x2, y2]]'. Doubles are written in Java's shortest
round-trip form, so reading the file back gives bit-identical values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.schemas import BBOX, DETECTIONS_CSV, RAW_DETECTIONS

# Edge spaces are kept, and an empty string is written in quotes, so that it is not read back as null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def bbox_text(bbox) -> F.Column:
    """Nested-list text of an ``array<array<double>>``, e.g. '[[1.5, 2.0, 30.0, 40.0]]'."""
    inner = F.transform(
        bbox, lambda box: F.concat(F.lit("["), F.array_join(F.transform(box, lambda x: x.cast("string")), ", "), F.lit("]"))
    )
    return F.concat(F.lit("["), F.array_join(inner, ", "), F.lit("]"))


def write_detections_csv(detections: DataFrame, path: str) -> None:
    """Write detections to a CSV folder, with a header and the box as text."""
    out = detections.select(
        "message_id", "image_filename", "detected_object_class", "confidence_score", bbox_text(F.col("bbox")).alias("bbox")
    )
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_detections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a detections CSV folder with declared types, parsing the box text back to numbers."""
    # With a null marker that no field holds, only fields without quotes are read as null when empty.
    rows = spark.read.schema(DETECTIONS_CSV).options(**CSV_OPTIONS, multiLine="true", nullValue="\0").csv(path)
    return rows.select(
        "message_id",
        "image_filename",
        "detected_object_class",
        "confidence_score",
        F.from_json(F.col("bbox"), BBOX).alias("bbox"),
    )


def load_detections(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Replace the raw detection table with the CSV's rows; returns the new table.

    The table is always written with its declared schema, so an empty CSV gives an empty,
    typed table rather than no table.
    """
    rows = read_detections_csv(spark, csv_path)
    rows.write.mode("overwrite").parquet(table)
    return spark.read.schema(RAW_DETECTIONS).parquet(table)
