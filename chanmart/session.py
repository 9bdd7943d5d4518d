"""Session-level helpers: the shared work folder, table I/O and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be shipped whole to every executor. The
# sides broadcast here are dimensions and key sets of a few narrow columns.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here, never to a machine-local folder. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a fresh temporary
    folder is created and registered; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="chanmart-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/chanmart/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, **values: str):
    """Session settings for the jobs started within the block, put back afterwards; '__' in a name stands for a dot."""
    names = {key.replace("__", "."): value for key, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def session_with(spark: SparkSession, **values: str) -> SparkSession:
    """A further session of the same application, with the settings of ``spark`` and these; '__' in a name stands for a dot.

    For streams, whose sources look up their session's settings for as long as they run.
    """
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **{key.replace("__", "."): value for key, value in values.items()}}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def read_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``, or the catalog table ``name`` when ``root`` is None."""
    if root is None:
        return spark.read.table(name)
    return spark.read.parquet(f"{root}/{name}.parquet")


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``row_limit`` rows.

    On a written table the count reads only file footers; on a lazily computed input it
    computes the input once more, which for a dimension costs a scan of a few narrow
    columns, far less than shuffling the large side. Larger inputs are returned unchanged
    and joined by shuffle, with adaptive execution free to re-plan.
    """
    return F.broadcast(df) if df.limit(row_limit + 1).count() <= row_limit else df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared folder, with its lineage cut.

    For small intermediate results read more than once (a size check, then a join): a lost
    executor re-reads the saved files instead of recomputing them from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
