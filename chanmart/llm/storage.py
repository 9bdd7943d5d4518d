"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.session import broadcast_if_small, new_work_dir

#: Parquet settings for rows of a megabyte or more. By default a file's first hundred rows are
#: held in memory before their size is looked at, and readers take up whole row groups.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}

#: Folders of the tables that ``saved`` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, label: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read only the columns they need, and a lost executor costs no recomputation.
    With ``large_rows`` few rows are in memory at a time, both here and in later steps.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.options(compression="zstd", **(LARGE_ROWS if large_rows else {})).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete what ``saved`` wrote for these tables; nothing may read them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def matching_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are in ``found`` (``how`` is "semi") or not in it ("anti").

    ``found`` has ``doc_id`` and ``text_key``, the text's ``xxhash64``; null ids match null ids.
    All columns of ``docs`` stay, whatever their names.
    """
    found = saved(found.select("doc_id", "text_key").distinct(), "found-rows")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).alias("docs")
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(F.col("row.text").cast("string")) == F.col("found.text_key"))
    return rows.join(broadcast_if_small(found).alias("found"), same, f"left_{how}").select("row.*")
