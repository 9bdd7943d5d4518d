"""Rolling active senders from stored daily summaries, against exact counts."""

import duckdb
from pyspark.sql import functions as F

from chanmart.plans import marts

#: Distinct senders of the 7 and 30 days that end with each posting date.
EXACT = """
WITH days AS (SELECT DISTINCT message_date::DATE AS day, sender_id FROM '{folder}/raw_messages.parquet' WHERE message_id IS NOT NULL AND message_date IS NOT NULL)
SELECT a.day, count(DISTINCT b.sender_id) FILTER (b.day > a.day - 7), count(DISTINCT b.sender_id)
FROM (SELECT DISTINCT day FROM days) a JOIN days b ON b.day BETWEEN a.day - 29 AND a.day GROUP BY a.day
"""


def test_estimates_are_close_and_loads_add_up(spark, sf001, tmp_path):
    wanted = {day: counts for day, *counts in duckdb.sql(EXACT.format(folder=sf001)).fetchall()}
    raw = spark.read.parquet(f"{sf001}/raw_messages.parquet")
    table = str(tmp_path / "days")
    # Two loads, of which the second repeats part of the first.
    marts.add_sender_days(spark, raw.where("id % 3 <> 0"), table)
    marts.add_sender_days(spark, raw.where("id % 3 <> 1"), table)
    found = {row[0]: row[1:] for row in marts.rolling_active_senders(spark, sf001, table).collect()}
    assert found.keys() == wanted.keys()
    for day, counts in wanted.items():
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(found[day], counts)), day


def test_dates_without_senders_have_zero(spark, tmp_path):
    raw = spark.createDataFrame([(1, 1, None)], "id long, message_id long, sender_id long").withColumn("message_date", F.lit("2024-02-01").cast("timestamp_ntz"))
    rest = {c: F.lit(None).cast("string") for c in ("channel_name", "channel_id", "sender_username", "message_text", "media_type")}
    raw = raw.withColumns(rest | {"has_media": F.lit(False), "loaded_at": F.localtimestamp()})
    marts.add_sender_days(spark, raw, str(tmp_path / "days"))
    assert [tuple(row)[1:] for row in marts.rolling_active_senders(spark, "", str(tmp_path / "days")).collect()] == [(0.0, 0.0)]
