"""Readers find one complete build of the marts at every moment."""

import os

import pytest
from pyspark.sql import functions as F

from chanmart.plans.safe_rebuild import current_marts, rebuild_marts


def test_a_failed_rebuild_leaves_the_last_build(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    detections = spark.read.parquet(f"{sf0001}/image_detections.parquet")
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        current_marts(spark, root)
    rebuild_marts(spark, raw.where("id % 2 = 0"), detections, root)
    before = {name: table.count() for name, table in current_marts(spark, root).items()}
    broken = detections.withColumn("message_id", F.raise_error(F.lit("broken off")).cast("long"))
    with pytest.raises(Exception, match="broken off"):
        rebuild_marts(spark, raw, broken, root)
    assert {name: table.count() for name, table in current_marts(spark, root).items()} == before
    assert len(os.listdir(tmp_path / "builds")) == 1
    built = {row.name: row.row_count for row in rebuild_marts(spark, raw, detections, root).collect()}
    assert {name: table.count() for name, table in current_marts(spark, root).items()} == {name: n for name, n in built.items() if name in before}
