"""The scraper's six-column message CSV: export one file per collection run, read them back.

Files are written by Spark's CSV writer, one task per collection run, into a staging folder
partitioned by run; each run's single part file is then moved to its own path. Reading
keeps quoted multi-line text, doubled quotes, spaces and empty fields exactly.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
from itertools import zip_longest
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanmart.schemas import MESSAGE_CSV, MESSAGE_CSV_COLUMNS, MESSAGE_CSV_HEADER
from chanmart.sources.files import _filesystem, _root_path, read_files

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def _move_part_files(staging: str, out_root: str) -> None:
    """Move each run's single part file from the staging folder to its own path, then drop the staging folder.

    Only metadata operations run here (one move per collection run); the rows were written by
    the executors. The staging folder was made by this run, so removing it removes nothing
    else.
    """
    from pyarrow import fs as pafs

    filesystem, staging_path = _filesystem(staging)
    _, out_path = _filesystem(out_root)
    for folder in filesystem.get_file_info(pafs.FileSelector(staging_path, recursive=False)):
        if folder.type != pafs.FileType.Directory or not folder.base_name.startswith("export_file="):
            continue
        export_file = unquote(folder.base_name[len("export_file="):])
        parts = [
            f.path
            for f in filesystem.get_file_info(pafs.FileSelector(folder.path, recursive=False))
            if f.base_name.startswith("part-")
        ]
        target = f"{out_path}/{export_file}"
        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
        if filesystem.get_file_info(target).type == pafs.FileType.File:
            filesystem.delete_file(target)
        filesystem.move(parts[0], target)
    filesystem.delete_dir(staging_path)


def write_message_csv(exports: DataFrame, out_root: str) -> DataFrame:
    """Write one CSV per ``export_file`` at ``out_root/<export_file>``, replacing any file there.

    Rows keep their ``row_no`` order under the header 'Channel Title', 'Channel Username',
    'ID', 'Message', 'Date', 'Media Path'. Returns ``export_file`` and the data rows written.
    """
    staging = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    files = exports.select(
        "export_file", "row_no", *[F.col(c).alias(h) for c, h in zip(MESSAGE_CSV_COLUMNS, MESSAGE_CSV_HEADER)]
    )
    (
        files.repartition("export_file")
        .sortWithinPartitions("export_file", "row_no")
        .drop("row_no")
        .write.partitionBy("export_file")
        .options(**WRITE_OPTIONS)
        .option("maxRecordsPerFile", 0)  # one part file for each run, whatever the session says
        .csv(staging)
    )
    _move_part_files(staging, out_root.rstrip("/"))
    return exports.groupBy("export_file").agg(F.count(F.lit(1)).alias("rows"))


def read_message_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every message CSV under ``root`` with its relative path and 0-based data-row number.

    ``ID`` is read as bigint and the other five columns as strings; an empty field reads
    as ''. A file with quoted line breaks cannot be split, so each file is read whole by one
    task, in order, which numbers its rows.
    """
    raw = (
        spark.read.schema(MESSAGE_CSV)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .csv(root)
    )
    marker = _root_path(root) + "/"
    path = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    relative = decoded.substr(F.locate(marker, decoded) + F.lit(len(marker)), F.lit(1 << 30))
    rows = raw.select(
        relative.alias("export_file"),
        F.monotonically_increasing_id().alias("_order"),
        *[
            (F.col(h) if c == "message_id" else F.coalesce(F.col(h), F.lit(""))).alias(c)
            for c, h in zip(MESSAGE_CSV_COLUMNS, MESSAGE_CSV_HEADER)
        ],
    )
    in_file = Window.partitionBy("export_file").orderBy("_order")
    return rows.select(
        "export_file",
        (F.row_number().over(in_file) - 1).cast("int").alias("row_no"),
        *MESSAGE_CSV_COLUMNS,
    )


def _csv_records(batches):
    # Fields may be of any length; the module's own limit is 128 KB.
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for path, content in zip(batch.column("file_path").to_pylist(), batch.column("content")):
            lines = (line for line in csv.reader(io.TextIOWrapper(io.BytesIO(content.as_py()), "utf-8")) if line)
            header, records = next(lines, []), []
            for line in lines:
                record = dict(zip_longest(header, line[: len(header)]))
                if len(line) > len(header):
                    record["null"] = line[len(header) :]
                records.append(json.dumps(record, ensure_ascii=False))
                if len(records) == 10_000:
                    yield pa.RecordBatch.from_pydict({"source_file": [path] * len(records), "record": records})
                    records = []
            if records:
                yield pa.RecordBatch.from_pydict({"source_file": [path] * len(records), "record": records})


def read_csv_records(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every record of the CSV files under ``root`` as a JSON object keyed by its own file's header.

    Returns ``source_file`` (path relative to ``root``) and ``record``. Values are strings,
    unchanged but for line breaks, which read as LF; missing last fields are null, and fields
    beyond the header form a list under the key "null". A name that the header repeats keeps its
    last value. Blank lines, empty files and files with a header only give nothing. A quoted
    field may hold line breaks, so a file is not split: one task reads it whole.
    """
    files = read_files(spark, root, glob, include_empty=False)
    return files.select("file_path", "content").mapInArrow(_csv_records, "source_file string, record string")


def read_csv_folder(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """``read_csv_records`` as columns: ``source_file``, then every header name of any file in sorted order.

    A column that a file lacks is NULL in its rows, an empty field is '', and repeated rows are
    kept. Fields beyond the header stand in the column "null" as a JSON list. The files are read
    twice, first for the names, of which only the distinct ones reach the driver.
    """
    records = read_csv_records(spark, root, glob).select("source_file", F.from_json("record", "map<string,string>").alias("fields"))
    names = sorted(row[0] for row in records.select(F.explode(F.map_keys("fields"))).distinct().collect())
    return records.select("source_file", *[F.try_element_at("fields", F.lit(name)).alias(name) for name in names])


def combine_csvs_to_json(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write all CSV records under ``root`` to ``out`` as UTF-8 JSON Lines, replacing what is there; returns the written lines as ``record``."""
    read_csv_records(spark, root).select("record").write.mode("overwrite").text(out)
    return spark.read.text(out).withColumnRenamed("value", "record")


def write_json(df: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """Write rows as UTF-8 JSON Lines files; NULL fields are left out unless ``keep_nulls``."""
    df.write.mode("overwrite").option("ignoreNullFields", str(not keep_nulls).lower()).json(path)
