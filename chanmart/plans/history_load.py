"""Load years of exported messages, kept as large CSV and JSON files, into the raw message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.operators import exports, ingest
from chanmart.plans.lake_load import append_raw_messages, loaded_from
from chanmart.schemas import MESSAGE_CSV_COLUMNS, MESSAGE_CSV_HEADER, RAW_MESSAGE_COLUMNS
from chanmart.session import checkpointed, settings
from chanmart.sources.large_files import CsvText, JsonText, read_records

CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """The message rows of CSV files of any size; columns are found by the header, which all files at ``path`` share."""
    header = spark.read.options(**CSV_OPTIONS | {"multiLine": "false"}, header=True).csv(path).columns
    records = read_records(spark, path, CsvText()).where("split > 0 or place > 0")
    line = F.regexp_replace("record", "\\r?\\n$", "")
    fields = F.from_csv(line, ", ".join(f"`{name}` string" for name in header), CSV_OPTIONS)
    rows = records.where(line != "").select(fields.alias("fields"))
    return rows.select(*(F.coalesce(F.col("fields").getField(h), F.lit("")).alias(c) for h, c in zip(MESSAGE_CSV_HEADER, MESSAGE_CSV_COLUMNS)))


def read_large_json(spark: SparkSession, path: str) -> DataFrame:
    """The message rows of files that each hold a JSON array of objects, of any size.

    A file that is not valid to its end, or holds anything but objects with text values, gives
    no rows. For that all rows are parsed and stored before the first is returned.
    """
    first = (F.col("split") == 0) & (F.col("place") == 0)
    opened = F.when(first, F.col("record").rlike("^\\s*\\[")).otherwise(F.col("record").rlike("^\\s*,"))
    records = read_records(spark, path, JsonText()).select(
        "file",
        (opened & F.regexp_replace("record", "^\\s*[\\[,]", "").rlike("^\\s*\\]\\s*}$") & first | ~first & F.col("record").rlike("^\\s*\\]\\s*}$")).alias("end"),
        F.when(opened, ingest.json_values(F.regexp_replace("record", "^\\s*[\\[,]\\s*", ""))).alias("found"),
    )
    fields = [F.expr(f"try_variant_get(found[0], '$[\"{h}\"]', 'string')").alias(c) for h, c in zip(MESSAGE_CSV_HEADER, MESSAGE_CSV_COLUMNS)]
    sound = F.expr("size(found) = 1 and schema_of_variant(found[0]) like 'OBJECT%'")
    rows = records.select("file", "end", F.coalesce(sound, F.lit(False)).alias("sound"), *fields)
    rows = checkpointed(rows)
    valid = rows.groupBy("file").agg(F.count_if("end").alias("ends"), F.bool_and(F.col("end") | F.col("sound")).alias("sound")).where("ends = 1 and sound")
    return rows.where("not end").join(valid.select("file"), "file", "left_semi").select(*MESSAGE_CSV_COLUMNS)


def load_history_files(spark: SparkSession, csv_path: str, json_path: str, raw_table: str) -> DataFrame:
    """Append every record of both files to ``raw_table``, one row each; returns the appended rows."""
    with settings(spark, **ingest.REPEATED_KEYS):
        rows = read_large_csv(spark, csv_path).unionByName(read_large_json(spark, json_path))
        first_id = append_raw_messages(spark, exports.csv_to_raw_messages(rows).select(*RAW_MESSAGE_COLUMNS), raw_table)
    return spark.read.parquet(raw_table).where(loaded_from(first_id))
