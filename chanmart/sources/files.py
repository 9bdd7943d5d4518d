"""Whole-file scans of a folder, with paths relative to the folder.

Spark's ``binaryFile`` source reads every matching file as one row, parallel by file. It
skips zero-byte files and names that start with '_' or '.', all of which loaders must still report, so
those are listed and read separately, in parallel on the executors, and added.
"""

from __future__ import annotations

import fnmatch
import os
import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def small_files(spark: SparkSession) -> dict[str, str]:
    """Session settings under which folders of many small files are listed and read.

    By default Spark lists each folder in a task of its own and reads at most 32 small files in
    one, so the time, and what tasks report to the driver, grow with the number of files. Where
    a file's blocks lie is not asked for either: that is most of what a listing holds.
    """
    return {
        "spark__sql__sources__parallelPartitionDiscovery__parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark__sql__files__openCostInBytes": str(128 << 10),
        "spark__sql__sources__ignoreDataLocality": "true",
    }


def _root_path(root: str) -> str:
    """The path part of a folder, as it appears inside Spark's file URIs."""
    parsed = urlparse(root)
    if parsed.scheme and len(parsed.scheme) > 1:
        return parsed.path.rstrip("/")
    return os.path.abspath(root).rstrip("/")


def read_files(
    spark: SparkSession,
    root: str,
    glob: str,
    recursive: bool = True,
    include_empty: bool = True,
) -> DataFrame:
    """One row per file under ``root`` whose name matches ``glob``.

    Columns: ``file_path`` relative to ``root``, ``length`` in bytes, ``modified_at`` and
    ``content``. With ``recursive`` false only files directly in ``root`` are read. Files with
    hidden names are included, and with ``include_empty`` zero-byte files, with empty content.
    """
    scan = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(root)
    )
    marker = _root_path(root) + "/"
    relative = F.col("path").substr(F.locate(marker, F.col("path")) + F.lit(len(marker)), F.lit(1 << 30))
    files = scan.select(
        relative.alias("file_path"),
        F.col("length"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content"),
    )
    skipped = skipped_files(spark, root, glob, recursive)
    return files.unionByName(skipped if include_empty else skipped.where("length > 0"))


def _filesystem(root: str):
    """A pyarrow file system and the folder's path within it; 'file:' URIs and plain paths are local."""
    from pyarrow import fs

    parsed = urlparse(root)
    if parsed.scheme in ("", "file") or len(parsed.scheme) == 1:
        return fs.LocalFileSystem(), os.path.abspath(parsed.path if parsed.scheme == "file" else root)
    return fs.FileSystem.from_uri(root)


#: Names of files and folders that Spark's file scans leave out.
HIDDEN = r"\.|_(?![^=]*=)|.*\._COPYING_$"


def skipped_files(spark: SparkSession, root: str, glob: str, recursive: bool = True) -> DataFrame:
    """Files under ``root`` matching ``glob`` that Spark's file scans skip, with the columns of ``read_files``.

    These are zero-byte files and all whose name, or a folder's on the way, is hidden. The driver
    lists the top of the tree until it has enough folders to spread out; each of those is then
    walked by an executor task, so a lake of millions of files is listed in parallel, and only
    skipped ones are opened.
    """
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(root)
    base = base.rstrip("/")
    local = isinstance(filesystem, pafs.LocalFileSystem)
    hidden = re.compile(HIDDEN).match

    def is_skipped(info) -> bool:
        unseen = info.size == 0 or any(map(hidden, info.path[len(base) + 1:].split("/")))
        return info.type == pafs.FileType.File and unseen and fnmatch.fnmatchcase(info.base_name, glob)

    # Each level lists fewer folders than the target, so the driver's share stays small.
    target = max(1, spark.sparkContext.defaultParallelism * 2)
    direct, folders = [], [base]
    for _ in range(8 if recursive else 1):
        if len(folders) >= target:
            break
        deeper = []
        for folder in folders:
            for info in filesystem.get_file_info(pafs.FileSelector(folder, recursive=False)):
                if is_skipped(info):
                    direct.append(info.path)
                elif info.type == pafs.FileType.Directory:
                    deeper.append(info.path)
        folders = deeper
        if not folders:
            break
    found = [(path, False) for path in direct] + [(path, True) for path in folders if recursive]

    # Runs on executors: it refers to no function of this package, so the workers need
    # only pyarrow, not this library, on their path.
    def read(batches):
        import fnmatch as task_fnmatch
        import re as task_re

        import pyarrow as pa
        from pyarrow import fs as task_fs

        task_filesystem = task_fs.LocalFileSystem() if local else task_fs.FileSystem.from_uri(root)[0]
        task_hidden = task_re.compile(hidden_names).match
        for batch in batches:
            for path, is_folder in zip(*(batch.column(c).to_pylist() for c in ("path", "is_folder"))):
                for info in task_filesystem.get_file_info(task_fs.FileSelector(path, recursive=True)) if is_folder else [task_filesystem.get_file_info(path)]:
                    name = info.path[len(base) + 1:]
                    unseen = info.size == 0 or any(map(task_hidden, name.split("/")))
                    if info.type == task_fs.FileType.File and unseen and task_fnmatch.fnmatchcase(info.base_name, glob):
                        with task_filesystem.open_input_stream(info.path) as stream:
                            content = stream.read()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name]), pa.array([len(content)]), pa.array([info.mtime_ns // 1000], pa.int64()), pa.array([content], pa.binary())],
                            ["file_path", "length", "modified", "content"],
                        )

    hidden_names = HIDDEN
    listing = spark.createDataFrame(found, "path string, is_folder boolean")
    listing = listing.repartition(max(1, min(len(found), spark.sparkContext.defaultParallelism)))
    files = listing.mapInArrow(read, "file_path string, length long, modified long, content binary")
    return files.select("file_path", "length", F.timestamp_micros("modified").alias("modified_at"), "content")


def hadoop_folder(spark: SparkSession, path: str):
    """Spark's own file system for ``path``, and a function that makes paths within it."""
    context = spark.sparkContext
    make = context._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(context._jsc.hadoopConfiguration()), make


def publish_files(spark: SparkSession, written: str, table: str) -> None:
    """Move the Parquet files that a job wrote to ``written``, a folder of its own, into ``table``.

    Jobs that append to one folder at the same time would delete each other's unfinished
    files; with a folder each they don't meet. If a move fails, the files moved before it are taken back.
    """
    files, path = hadoop_folder(spark, table)
    moved = []
    try:
        for status in files.listStatus(path(written)):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                if not files.rename(status.getPath(), path(f"{table}/{name}")):
                    raise OSError(f"cannot move {name} to {table}")
                moved.append(name)
    except Exception:
        for name in moved:
            files.rename(path(f"{table}/{name}"), path(f"{written}/{name}"))
        raise
    files.delete(path(written), True)


def parquet_column_max(spark: SparkSession, table: str, column: str) -> int | None:
    """Largest value of an integer column of a Parquet table, read from file footers.

    Each executor task opens only the footers of its share of the table's files, so the cost
    grows with the number of files, not rows. Returns None when any row group lacks the
    statistics (the caller then scans the column); a table without rows gives 0.
    """
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(table)
    base = base.rstrip("/")
    local = isinstance(filesystem, pafs.LocalFileSystem)
    if filesystem.get_file_info(base).type == pafs.FileType.File:
        files = [base]
    else:
        files = [
            info.path
            for info in filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
            if info.type == pafs.FileType.File
            and info.base_name.endswith(".parquet")
            and not any(part.startswith(("_", ".")) for part in info.path[len(base) + 1:].split("/"))
        ]
    if not files:
        return 0

    # Runs on executors and refers to nothing in this package.
    def footer_max(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as task_fs

        task_filesystem = task_fs.LocalFileSystem() if local else task_fs.FileSystem.from_uri(table)[0]
        for batch in batches:
            tops, complete = [], []
            for path in batch["path"]:
                meta = pq.read_metadata(path, filesystem=task_filesystem)
                names = [meta.schema.column(i).name for i in range(meta.num_columns)]
                if column not in names:
                    tops.append(None)
                    complete.append(meta.num_rows == 0)
                    continue
                index = names.index(column)
                best, ok = None, True
                for g in range(meta.num_row_groups):
                    group = meta.row_group(g)
                    if group.num_rows == 0:
                        continue
                    stats = group.column(index).statistics
                    if stats is None or not stats.has_min_max:
                        ok = False
                        break
                    best = stats.max if best is None else max(best, stats.max)
                tops.append(best)
                complete.append(ok)
            yield pd.DataFrame({"top": pd.array(tops, dtype="Int64"), "complete": complete})

    paths = spark.createDataFrame([(p,) for p in files], "path string")
    paths = paths.repartition(max(1, min(len(files), spark.sparkContext.defaultParallelism * 4)))
    row = paths.mapInPandas(footer_max, "top long, complete boolean").agg(
        F.max("top").alias("top"), F.min(F.col("complete").cast("int")).alias("complete")
    ).first()
    if not row["complete"]:
        return None
    return int(row["top"] or 0)
