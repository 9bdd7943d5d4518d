"""Marts updated after a load equal marts built from scratch; erased senders leave no row behind."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chanmart.operators.identity import unify_channels
from chanmart.plans.erasure import erase_senders
from chanmart.plans.mart_updates import update_marts
from chanmart.plans.warehouse import build_warehouse, read_marts


def rows_of(table):
    return Counter(map(str, table.drop("updated_at").collect()))


def stored_rows(spark, root):
    return {name: rows_of(table) for name, table in read_marts(spark, root).items()}


def assert_updated(spark, raw, arrived, detections, tmp_path):
    marts, whole = str(tmp_path / "marts"), str(tmp_path / "whole")
    build_warehouse(spark, raw.where(~arrived), detections, marts)
    build_warehouse(spark, raw, detections, whole)
    before, expected = stored_rows(spark, marts), stored_rows(spark, whole)
    changes = {row.name: row for row in update_marts(spark, raw, arrived, detections, marts).collect()}
    after = stored_rows(spark, marts)
    for name, rows in expected.items():
        assert after[name] == rows, name
        counts = (rows.total(), (rows - before[name]).total(), (before[name] - rows).total())
        assert (changes[name].row_count, changes[name].rows_added, changes[name].rows_removed) == counts, name
    again = update_marts(spark, raw, arrived, detections, marts)
    assert again.agg(F.sum(F.col("rows_added") + F.col("rows_removed"))).first()[0] == 0
    assert stored_rows(spark, marts) == expected


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_update_equals_full_build(spark, data_dir, tables, tmp_path):
    raw, detections = (spark.read.parquet(f"{data_dir}/{tables}/{name}.parquet") for name in ("raw_messages", "image_detections"))
    assert_updated(spark, raw, F.col("loaded_at") >= F.lit("2025-06-01").cast("timestamp_ntz"), detections, tmp_path)


def test_update_of_renamed_and_nameless_channels(spark, sf0001, tmp_path):
    """Made-up messages: an id gets further names, one had none before, and boxes wait for their message."""
    like = spark.read.parquet(f"{sf0001}/raw_messages.parquet").schema
    day = datetime(2024, 5, 6, 7)

    def message(id, number, name, channel, sender=1, date=day):
        return (id, number, name, channel, sender, "s", "Paracetamol  here", date, False, None, 1, 0, 0, "{}", day)

    raw = [
        message(1, 10, "old", 5), message(2, 11, None, 6), message(3, 12, None, 7), message(4, 10, "other", None),
        message(5, 13, "old", 5, date=None), message(6, None, "old", 5),
        message(11, 20, "new", 5, 2), message(12, 21, "named", 6, 3), message(13, 22, "newest", 5), message(14, 11, "named twice", 6),
        message(15, 12, None, 7), message(16, 10, "other", None, 4, None), message(17, None, "never", 8),
    ]
    boxes = [(number, f"@x_{number}.jpg", "bottle", 0.5, [[0.0, 0.0, 1.0, 1.0]]) for number in (10, 11, 12, 12, 20, 20, 21, 99)]
    raw = spark.createDataFrame(raw, spark.createDataFrame([], like).schema)
    detections = spark.createDataFrame(boxes, spark.read.parquet(f"{sf0001}/image_detections.parquet").schema)
    assert_updated(spark, raw, F.col("id") > 10, detections, tmp_path)


def test_erased_senders_leave_no_row(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/raw_messages.parquet")
    detections = spark.read.parquet(f"{sf0001}/image_detections.parquet")
    table, marts, record = (str(tmp_path / name) for name in ("raw", "marts", "erasures"))
    raw.write.parquet(table)
    build_warehouse(spark, raw, detections, marts)
    # Every fifth sender, one of them twice, someone who never posted, and an empty request.
    senders = [row[0] for row in raw.where("sender_id IS NOT NULL").select("sender_id").distinct().orderBy("sender_id").collect()][::5]
    requests = spark.createDataFrame([(s,) for s in [*senders, senders[0], -1, None]], "sender_id long")
    deleted = F.coalesce(F.col("sender_id").isin(senders), F.lit(False))
    expected = rows_of(raw.where(~deleted))
    assert rows_of(erase_senders(spark, requests, table, detections, marts, record)) == expected
    counts = {row.sender_id: row.deleted_rows for row in spark.read.parquet(record).collect()}
    assert counts == {-1: 0} | {row.sender_id: row["count"] for row in raw.where(deleted).groupBy("sender_id").count().collect()}
    whole = str(tmp_path / "whole")
    build_warehouse(spark, raw.where(~deleted), detections, whole)
    assert stored_rows(spark, marts) == stored_rows(spark, whole)
    assert rows_of(erase_senders(spark, requests, table, detections, marts, record)) == expected
    assert spark.read.parquet(record).agg(F.sum("deleted_rows")).first()[0] == raw.where(deleted).count()


def test_channels_are_followed_over_many_renames(spark):
    """Made-up channels: a chain of 40 renames and moves, and 'unknown' files that link nothing by name."""
    chain = [(f"n{(i + 1) // 2 * 7 % 41:02d}", i // 2 * 5 % 43, 1, datetime(2024, 1, 1 + i % 20)) for i in range(40)]
    others = [
        ("unknown", 900, 3, datetime(2025, 1, 1)), ("unknown", 901, 4, None), ("unknown", None, 5, None), ("solo", 901, 6, None),
        ("b", 902, 7, datetime(2024, 2, 2)), ("a", 902, 8, datetime(2024, 2, 2)), ("a", None, 9, None),
    ]
    pairs = spark.createDataFrame(chain + others, "channel_key string, channel_id long, total_messages long, last_message_date timestamp_ntz")
    found = {(row.channel_key, row.channel_id): (row.current_name, row.channel_messages) for row in unify_channels(pairs).collect()}
    assert len(found) == len(chain + others)
    last = min(name for name, _, _, date in chain if date.day == 20)
    assert {found[name, number] for name, number, _, _ in chain} == {(last, 40)}
    assert found["unknown", 900] == ("unknown", 3) and found["unknown", None] == ("unknown", 5)
    assert found["unknown", 901] == found["solo", 901] == ("solo", 10)
    assert found["a", None] == found["a", 902] == found["b", 902] == ("a", 24)
