"""Jobs over the collector's files: the message CSV export and bridge, photos, detections CSV.

Each takes a session and the folder holding the tables; outputs go to a new folder under the
shared work folder unless a location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanmart.operators import detection, exports
from chanmart.plans.lake_load import next_id_base
from chanmart.session import new_work_dir, read_table
from chanmart.sources.detections_csv import load_detections, write_detections_csv
from chanmart.sources.message_csv import write_message_csv


def export_messages_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the collected message rows as one CSV per collection run; rows written per file."""
    out_root = out_root or new_work_dir(spark, "exports")
    counts = write_message_csv(read_table(spark, root, "message_exports"), out_root)
    return counts


def csv_to_raw_messages(spark: SparkSession, root: str, raw_table: str | None = None) -> DataFrame:
    """Append the exported messages to a raw table through the CSV bridge; returns the appended rows.

    New ids lie above the table's largest id. The bridge's title, username and media path
    columns are kept beside the raw columns.
    """
    raw_table = raw_table or f"{new_work_dir(spark, 'raw-from-csv')}/raw_messages"
    base = next_id_base(spark, raw_table)
    rows = exports.csv_to_raw_messages(read_table(spark, root, "message_exports"), base)
    rows.write.mode("append").parquet(raw_table)
    return spark.read.option("mergeSchema", "true").parquet(raw_table).where(f"id > {base}")


def photo_message_ids(spark: SparkSession, root: str) -> DataFrame:
    """Message numbers taken from the photo file names."""
    return detection.photo_message_ids(read_table(spark, root, "photos"))


def photos_for_messages(spark: SparkSession, root: str) -> DataFrame:
    """Exported messages paired with the photo files they name."""
    return detection.photos_for_messages(read_table(spark, root, "message_exports"), read_table(spark, root, "photos"))


def load_detections_csv(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the detections as CSV, then replace a raw detection table with the CSV's rows."""
    work = work or new_work_dir(spark, "detections")
    write_detections_csv(read_table(spark, root, "image_detections"), f"{work}/detections_csv")
    return load_detections(spark, f"{work}/detections_csv", f"{work}/image_detections")
