"""Monthly engagement and stale channels, with results worked out by hand on made-up rows."""

from datetime import datetime

from chanmart.operators import reports


def test_engagement_per_month(spark):
    rows = [
        ("a", datetime(2024, 1, 31, 23), 5, None, -1, True),
        ("a", datetime(2024, 1, 1), 2_000_000_000, 1, 0, False),
        ("a", datetime(2024, 1, 2), 2_000_000_000, 1, 0, None),
        ("a", None, None, None, None, True),
    ]
    staged = spark.createDataFrame(rows, "channel_name string, message_timestamp timestamp_ntz, views int, forwards int, replies int, has_media boolean")
    found = reports.channel_engagement_rollup(staged).collect()
    assert sorted(map(tuple, found), key=str) == [("a", "2024-01", 3, 4_000_000_005, 2, -1, 0.33), ("a", None, 1, 0, 0, 0, 1.0)]


def test_stale_channels_at_the_boundary(spark):
    raw = [("old", datetime(2024, 1, 6, 23, 59, 59)), ("old", None), ("edge", datetime(2024, 1, 7)), ("undated", None), ("paused", datetime(2020, 1, 1))]
    tracked = [("@old", True), ("@edge", True), ("@undated", True), ("@silent", True), ("@paused", False)]
    found = reports.stale_channels(
        spark.createDataFrame(raw, "channel_name string, message_date timestamp_ntz"),
        spark.createDataFrame(tracked, "channel_username string, active boolean"),
        "2024-01-10 00:00:00",
    )
    assert sorted(map(tuple, found.collect())) == [("@old", datetime(2024, 1, 6, 23, 59, 59), 3), ("@silent", None, None), ("@undated", None, None)]
