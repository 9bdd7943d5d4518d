"""Each content and engagement rule fires on a row that breaks it, and a clean row passes them all."""

import pytest

from chanmart.operators import quality

CONTENT_SCHEMA = (
    "message_key long, message_text string, has_text boolean, message_length int, word_count int, "
    "message_type string, has_media boolean, media_type string, message_length_category string, "
    "message_detail_level string"
)

# Fact rows made up for the test: one clean row, then one row per broken rule.
CLEAN = (0, "hello world", True, 11, 2, "text", False, None, "short", "brief")
CONTENT_CASES = {
    "has_text but empty": (1, "", True, 0, None, "other", False, None, "empty", "empty"),
    "no has_text but text": (2, "x", False, 1, 1, "other", False, None, "short", "brief"),
    "length differs": (3, "abc", True, 5, 1, "text", False, None, "short", "brief"),
    "negative words": (4, "abc", True, 3, -1, "text", False, None, "short", "empty"),
    "text type without text": (5, None, False, 0, 0, "text", False, None, "empty", "empty"),
    "media type without media": (6, None, False, 0, 0, "media", False, "photo", "empty", "empty"),
    "media without type": (7, "hi", True, 2, 1, "text", True, None, "short", "brief"),
    "wrong length bucket": (8, "a" * 60, True, 60, 1, "text", False, None, "short", "brief"),
    "wrong detail bucket": (9, "a " * 7 + "a", True, 15, 15, "text", False, None, "short", "brief"),
}

ENGAGEMENT_SCHEMA = (
    "message_key long, views_count long, forwards_count long, replies_count long, total_engagement long, "
    "forward_rate_percent double, reply_rate_percent double"
)
ENGAGEMENT_CLEAN = (0, 100, 10, 5, 115, 10.0, 5.0)
ENGAGEMENT_CASES = {
    "total differs": (1, 100, 10, 5, 116, 10.0, 5.0),
    "negative views": (2, -1, 0, 0, -1, 0.0, 0.0),
    "negative forwards": (3, 10, -1, 0, 9, -10.0, 0.0),
    "negative replies": (4, 10, 0, -1, 9, 0.0, -10.0),
    "forwards over views": (5, 10, 11, 0, 21, 100.0, 0.0),
    "replies over views": (6, 10, 0, 11, 21, 0.0, 100.0),
    "forward rate over 100": (7, 10, 5, 0, 15, 150.0, 0.0),
    "reply rate over 100": (8, 10, 0, 5, 15, 0.0, 150.0),
}


def test_clean_rows_pass(spark):
    assert quality.check_message_content(spark.createDataFrame([CLEAN], CONTENT_SCHEMA)).count() == 0
    assert quality.check_message_engagement(spark.createDataFrame([ENGAGEMENT_CLEAN], ENGAGEMENT_SCHEMA)).count() == 0


@pytest.mark.parametrize("case", sorted(CONTENT_CASES))
def test_each_content_rule_fires(spark, case):
    df = spark.createDataFrame([CLEAN, CONTENT_CASES[case]], CONTENT_SCHEMA)
    assert [r["message_key"] for r in quality.check_message_content(df).collect()] == [CONTENT_CASES[case][0]]


@pytest.mark.parametrize("case", sorted(ENGAGEMENT_CASES))
def test_each_engagement_rule_fires(spark, case):
    df = spark.createDataFrame([ENGAGEMENT_CLEAN, ENGAGEMENT_CASES[case]], ENGAGEMENT_SCHEMA)
    assert [r["message_key"] for r in quality.check_message_engagement(df).collect()] == [ENGAGEMENT_CASES[case][0]]


def test_null_rule_is_not_broken(spark):
    # A NULL word count breaks no bucket rule; with zero views, forwards and replies above
    # views break nothing, since those rules apply only when there are views.
    row = (10, "", False, 0, None, "other", False, None, "empty", "empty")
    assert quality.check_message_content(spark.createDataFrame([row], CONTENT_SCHEMA)).count() == 0
    eng = (11, 0, 3, 4, 7, 0.0, 0.0)
    assert quality.check_message_engagement(spark.createDataFrame([eng], ENGAGEMENT_SCHEMA)).count() == 0


def test_key_checks(spark):
    raw = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "id long, channel_name string")
    assert [tuple(r) for r in quality.check_unique(raw, "id").collect()] == [(1, 2)]
    assert quality.check_not_null(raw, "id", ["channel_name"]).collect()[0]["channel_name"] == "b"
    child = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "message_key long, channel_key string")
    parent = spark.createDataFrame([("x",), (None,)], "channel_key string")
    missing = quality.check_relationship(child, "channel_key", parent, "channel_key", ["message_key", "channel_key"])
    assert [tuple(r) for r in missing.collect()] == [(2, "y")]


def test_failure_counts_in_one_pass(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "c")], "a long, b string")
    from pyspark.sql import functions as F

    got = {r["check_name"]: r["failures"] for r in quality.failure_counts(
        df, {"a_null": F.col("a").isNull(), "b_null": F.col("b").isNull()}).collect()}
    assert got == {"a_null": 1, "b_null": 2}
