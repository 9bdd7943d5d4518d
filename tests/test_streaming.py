"""Streaming jobs on small arrivals built here: restarts lose nothing and count nothing twice."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

from chanmart.operators import staging
from chanmart.schemas import RAW_DETECTIONS, RAW_MESSAGES
from chanmart.streaming import jobs

LOADED = dt.datetime(2025, 1, 1)


def raw_row(id_, message_id, channel, posted):
    return (id_, message_id, channel, -1, 7, "u", f"text {id_}", posted, False, None, 1, 0, 0, "{}", LOADED)


# Arrivals in load order; the last one holds a message posted months before it was loaded,
# a reload of an earlier message, and a row without a message number.
ARRIVALS = [
    [raw_row(1, 10, "a", dt.datetime(2024, 1, 1, 9)), raw_row(2, 11, "a", dt.datetime(2024, 1, 1, 10))],
    [raw_row(3, 12, "b", dt.datetime(2024, 1, 2, 9)), raw_row(4, 13, "a", None)],
    [raw_row(5, 14, "a", dt.datetime(2023, 6, 1, 9)), raw_row(6, 10, "a", dt.datetime(2024, 1, 1, 9)),
     raw_row(7, None, "b", dt.datetime(2024, 1, 2, 9))],
]


def arrive(spark, folder, rows):
    spark.createDataFrame(rows, RAW_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_stage_stream_survives_restarts(spark):
    work = tempfile.mkdtemp(prefix="chanmart-stream-")
    for rows in ARRIVALS:
        arrive(spark, f"{work}/raw", rows)
        jobs.stage_messages_stream(spark, f"{work}/raw", f"{work}/staged", f"{work}/ckpt").awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{work}/staged").collect())
    all_rows = [r for rows in ARRIVALS for r in rows]
    want = Counter(tuple(r) for r in staging.stage_messages(spark.createDataFrame(all_rows, RAW_MESSAGES)).collect())
    assert got == want and sum(got.values()) == 6


def test_daily_counts_stream_keeps_late_rows(spark):
    work = tempfile.mkdtemp(prefix="chanmart-stream-")
    for rows in ARRIVALS:
        arrive(spark, f"{work}/raw", rows)
        jobs.channel_daily_counts_stream(spark, f"{work}/raw", f"{work}/counts", f"{work}/ckpt").awaitTermination()
    got = {(r["channel_name"], r["date"]): r["message_count"] for r in spark.read.parquet(f"{work}/counts").collect()}
    assert got == {
        ("a", dt.date(2024, 1, 1)): 3,
        ("b", dt.date(2024, 1, 2)): 1,
        ("a", None): 1,
        ("a", dt.date(2023, 6, 1)): 1,
    }


def test_detection_counts_stream(spark):
    work = tempfile.mkdtemp(prefix="chanmart-stream-")
    box = [[0.0, 0.0, 1.0, 1.0]]
    waves = [[(1, "@a_1.jpg", "bottle", 0.5, box)] * 2, [(2, "@a_2.jpg", "cup", 0.5, box), (1, "@a_1.jpg", "bottle", 0.5, box)]]
    for rows in waves:
        spark.createDataFrame(rows, RAW_DETECTIONS).coalesce(1).write.mode("append").parquet(f"{work}/det")
        jobs.detection_counts_stream(spark, f"{work}/det", f"{work}/counts", f"{work}/ckpt").awaitTermination()
    got = {r["product_name"]: r["mention_count"] for r in spark.read.parquet(f"{work}/counts").collect()}
    assert got == {"bottle": 3, "cup": 1}


def test_lake_stream_takes_each_file_once(spark):
    work = tempfile.mkdtemp(prefix="chanmart-stream-")
    lake = f"{work}/lake"
    # Message files made up for the test; the second wave adds a good, a broken and an empty file.
    waves = [
        {"2024-01-01/a.json": [{"id": 1, "text": "x"}, {"id": 2}], "2024-01-01/b.json": {"id": 3}},
        {"2024-01-02/a.json": [{"id": 4}], "2024-01-02/bad.json": None, "2024-01-02/empty.json": ""},
    ]
    for wave in waves:
        for rel, content in wave.items():
            os.makedirs(os.path.dirname(f"{lake}/{rel}"), exist_ok=True)
            with open(f"{lake}/{rel}", "w", encoding="utf-8") as fh:
                fh.write('[{"id": 9' if content is None else content if content == "" else json.dumps(content))
        jobs.lake_ingest_stream(spark, lake, f"{work}/raw", f"{work}/audit", f"{work}/ckpt").awaitTermination()
    rows = spark.read.parquet(f"{work}/raw").select("id", "message_id", "channel_name").collect()
    assert sorted((r["message_id"], r["channel_name"]) for r in rows) == [(1, "a"), (2, "a"), (3, "b"), (4, "a")]
    assert len({r["id"] for r in rows}) == 4
    audit_rows = spark.read.parquet(f"{work}/audit").collect()
    audit = {r["file_path"]: r["status"] for r in audit_rows}
    assert len(audit_rows) == len(audit)
    assert audit == {"2024-01-01/a.json": "loaded", "2024-01-01/b.json": "loaded",
                     "2024-01-02/a.json": "loaded", "2024-01-02/bad.json": "failed", "2024-01-02/empty.json": "failed"}


def test_many_small_files_are_listed_in_few_tasks(spark, tmp_path):
    """What tasks report to the driver must not grow with each file; these empty arrays are made up for the test."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    for i in range(tasks + 40):
        (tmp_path / "lake" / f"day-{i}").mkdir(parents=True)
        (tmp_path / "lake" / f"day-{i}" / "a.json").write_text("[]")
    query = jobs.lake_ingest_stream(spark, str(tmp_path / "lake"), str(tmp_path / "raw"), str(tmp_path / "audit"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup(str(query.runId)) for stage in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= tasks
    assert spark.read.parquet(str(tmp_path / "audit")).count() == tasks + 40
