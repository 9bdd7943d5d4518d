"""Mart tables that are replaced all together, so that readers always find one complete build.

Every rebuild writes to a folder of its own. An empty marker file, created in one step once all
tables are complete, makes it the current build; readers take the newest marked one. Earlier
builds stay for readers that have begun on them; they can be deleted by age, oldest first.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chanmart.plans.warehouse import build_warehouse, read_marts
from chanmart.sources.files import hadoop_folder


def _complete_builds(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete builds, the newest last."""
    files, path = hadoop_folder(spark, root)
    markers = path(f"{root}/complete")
    return sorted(status.getPath().getName() for status in files.listStatus(markers)) if files.exists(markers) else []


def rebuild_marts(spark: SparkSession, raw_messages: DataFrame, raw_detections: DataFrame, root: str) -> DataFrame:
    """Build all marts from the raw tables and make them the current ones; returns what ``build_warehouse`` does.

    If the build fails, the current marts stay as they are, and what it wrote is removed.
    """
    files, path = hadoop_folder(spark, root)
    number = int(builds[-1].split("-")[0]) + 1 if (builds := _complete_builds(spark, root)) else 1
    build = f"{number:09d}-{uuid4().hex[:12]}"
    try:
        built = build_warehouse(spark, raw_messages, raw_detections, f"{root}/builds/{build}")
    except Exception:
        files.delete(path(f"{root}/builds/{build}"), True)
        raise
    files.mkdirs(path(f"{root}/complete"))
    files.createNewFile(path(f"{root}/complete/{build}"))
    return built


def current_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The mart tables of the newest complete build by name, all from the same build."""
    builds = _complete_builds(spark, root)
    if not builds:
        raise FileNotFoundError(f"no complete build of the marts in {root}")
    return read_marts(spark, f"{root}/builds/{builds[-1]}")
