"""Hand-computed cases for the text, calendar, rounding, search and join rules, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanmart.functions import calendar, numeric, text
from chanmart.functions.paths import channel_from_file_name, photo_channel, photo_message_id
from chanmart.operators import dimensions, facts, reports, staging
from chanmart.schemas import RAW_MESSAGES

TS = dt.datetime(2024, 3, 31, 23, 30)


# Raw message rows made up for the tests; only the columns a case needs differ from the defaults.
def raw_row(id_, message_id=1, channel="chan", channel_id=-100, sender=7, text_=None, date=TS, has_media=False,
            media_type=None, views=None, forwards=None, replies=None):
    return (id_, message_id, channel, channel_id, sender, f"user_{sender}" if sender else None, text_, date,
            has_media, media_type, views, forwards, replies, "{}", dt.datetime(2025, 1, 1))


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_MESSAGES)


def test_length_and_word_count(spark):
    values = [None, "", " ", "a  b ", "a\nb", "መድሃኒት 💊"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(text.message_length(F.col("t")), text.word_count(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(0, 0), (0, None), (1, 2), (5, 4), (3, 1), (7, 2)]


def test_message_type_and_buckets(spark):
    df = spark.createDataFrame(
        [(True, "photo", None), (True, None, "hi"), (True, None, None), (False, None, "")], "m boolean, mt string, t string"
    )
    got = [r[0] for r in df.select(text.message_type(F.col("m"), F.col("mt"), F.col("t"))).collect()]
    assert got == ["media", "text", "other", "other"]
    n = spark.createDataFrame([(v,) for v in [0, 1, 50, 51, 100, 101]], "n int")
    assert [r[0] for r in n.select(text.length_category(F.col("n"))).collect()] == [
        "empty", "short", "short", "medium", "medium", "long"]
    w = spark.createDataFrame([(v,) for v in [None, 0, 10, 11, 20, 21]], "n int")
    assert [r[0] for r in w.select(text.detail_level(F.col("n"))).collect()] == [
        "empty", "empty", "brief", "moderate", "moderate", "detailed"]


def test_topic_flags_match_substrings_and_are_false_on_null(spark):
    df = spark.createDataFrame([("BORDER membership",), (None,), ("Pharmacy",)], "t string")
    got = [tuple(r) for r in df.select(*text.topic_flags(F.col("t"))).collect()]
    assert got == [(False, True, True), (False, False, False), (True, False, False)]


@pytest.mark.parametrize(
    "day, expected",
    [
        (dt.date(2024, 3, 31), dict(day_of_week=0, is_weekend=True, is_month_end=True, is_quarter_end=True,
                                    fiscal_year=2024, month_name="March    ", day_name="Sunday   ")),
        (dt.date(2024, 4, 1), dict(fiscal_year=2025, is_month_end=False)),
        (dt.date(2024, 2, 29), dict(is_month_end=True, is_quarter_end=False)),
        (dt.date(2024, 12, 31), dict(week_of_year=1, year=2024, is_year_end=True, quarter_name="Q4", year_month="2024-12")),
    ],
)
def test_calendar(spark, day, expected):
    row = spark.createDataFrame([(day,)], "d date").select(*calendar.calendar_columns(F.col("d"))).first()
    for key, value in expected.items():
        assert row[key] == value, key


def test_rounding_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (-1, 8), (0, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(numeric.round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.15, 0.13, -0.13, None, 0.33]
    pct = df.select(numeric.guarded_ratio(F.col("n"), F.col("d"), 2, 100)).collect()
    assert [r[0] for r in pct] == [14.5, 12.5, -12.5, 0.0, 33.33]


def test_null_mean_is_null_for_channel_and_zero_for_day(spark):
    raw = raw_df(spark, [raw_row(1, text_=""), raw_row(2, text_="")])
    staged = staging.stage_messages(raw)
    channel = dimensions.dim_channels(staged).first()
    day = dimensions.dim_dates(staged).first()
    assert channel["avg_word_count"] is None and channel["avg_word_count_rounded"] is None
    assert day["avg_word_count"] == 0.0


def test_media_share_is_a_fraction(spark):
    rows = [raw_row(i, has_media=i < 29, media_type="photo" if i < 29 else None) for i in range(200)]
    channel = dimensions.dim_channels(staging.stage_messages(raw_df(spark, rows))).first()
    assert channel["media_percentage"] == 0.15


def test_staging_drops_rows_without_message_id_and_keeps_reloads(spark):
    raw = raw_df(spark, [raw_row(1, message_id=None), raw_row(2), raw_row(3)])
    assert sorted(r["message_key"] for r in staging.stage_messages(raw).collect()) == [2, 3]


def test_channel_join_fans_out_on_shared_id_and_keeps_null_id(spark):
    # One channel id under two names, and a message with no channel id.
    raw = raw_df(spark, [raw_row(1, channel="a", channel_id=5), raw_row(2, channel="b", channel_id=5),
                         raw_row(3, channel="c", channel_id=None)])
    staged = staging.stage_messages(raw)
    fact = facts.fct_messages(staged, dimensions.dim_channels(staged), dimensions.dim_dates(staged))
    got = sorted((r["message_key"], r["channel_key"]) for r in fact.collect())
    assert got == [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, None)]
    scoped = facts.fct_messages_channel_scoped(staged, dimensions.dim_channels(staged), dimensions.dim_dates(staged))
    assert sorted((r["message_key"], r["channel_key"]) for r in scoped.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_detection_join_fans_out_and_keeps_orphans(spark):
    raw = raw_df(spark, [raw_row(1, message_id=41, channel="a", channel_id=1), raw_row(2, message_id=41, channel="b", channel_id=2)])
    staged = staging.stage_messages(raw)
    fact = facts.fct_messages(staged, dimensions.dim_channels(staged), dimensions.dim_dates(staged))
    boxes = spark.createDataFrame(
        [(41, "@a_41.jpg", "bottle", 0.5, [[0.0, 0.0, 1.0, 1.0]]), (99, "@a_99.jpg", "cup", 0.5, [[0.0, 0.0, 1.0, 1.0]])],
        "message_id long, image_filename string, detected_object_class string, confidence_score double, bbox array<array<double>>",
    )
    det = facts.fct_image_detections(boxes, fact)
    assert sorted((r["image_filename"], r["message_key"]) for r in det.collect()) == [
        ("@a_41.jpg", 1), ("@a_41.jpg", 2), ("@a_99.jpg", None)]
    counts = {r["product_name"]: r["mention_count"] for r in reports.detection_counts_from_sources(boxes, fact).collect()}
    assert counts == {"bottle": 2, "cup": 1}
    scoped = facts.fct_image_detections_channel_scoped(boxes, staged)
    assert sorted((r["image_filename"], r["channel_name"]) for r in scoped.collect()) == [
        ("@a_41.jpg", "a"), ("@a_99.jpg", None)]


def test_search_wildcards_escapes_and_null_order(spark):
    raw = raw_df(spark, [raw_row(1, message_id=1, text_="500 off"), raw_row(2, message_id=2, text_="ab"),
                         raw_row(3, message_id=3, text_="a5x0", date=None), raw_row(4, message_id=4, text_=None)])
    staged = staging.stage_messages(raw)
    fact = facts.fct_messages(staged, dimensions.dim_channels(staged), dimensions.dim_dates(staged))
    assert [r["message_id"] for r in reports.search_messages(fact, "5_0").collect()] == [3, 1]
    assert [r["message_id"] for r in reports.search_messages(fact, "a\\b").collect()] == [2]
    assert [r["message_id"] for r in reports.search_messages(fact, "").collect()] == [3, 1, 2]
    assert [r["message_id"] for r in reports.search_messages(fact, "50\\%").collect()] == []


def test_channel_activity_orders_dates_with_null_last(spark):
    raw = raw_df(spark, [raw_row(1, date=None), raw_row(2, date=dt.datetime(2024, 1, 2)),
                         raw_row(3, date=dt.datetime(2024, 1, 1)), raw_row(4, channel="Chan", channel_id=-200)])
    staged = staging.stage_messages(raw)
    fact = facts.fct_messages(staged, dimensions.dim_channels(staged), dimensions.dim_dates(staged))
    got = [(r["date"], r["message_count"]) for r in reports.channel_activity(fact, "chan").collect()]
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 1), (None, 1)]


def test_top_products_breaks_ties_by_name(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "product_name string, mention_count long")
    assert [r[0] for r in reports.top_products(counts, 3).collect()] == ["c", "a", "b"]


def test_latest_per_channel_takes_newest_copy(spark):
    raw = raw_df(spark, [raw_row(1, message_id=10, channel="x", text_="old"), raw_row(2, message_id=10, channel="x", text_="new"),
                         raw_row(3, message_id=11, channel="x"), raw_row(4, message_id=12, channel="y")])
    tracked = spark.createDataFrame([("@x", True), ("@y", False)], "channel_username string, active boolean")
    got = [(r["message_id"], r["message_text"], r["rank"]) for r in reports.latest_per_channel(raw, tracked, 2).orderBy("rank").collect()]
    assert got == [(11, None, 1), (10, "new", 2)]


def test_file_name_rules(spark):
    df = spark.createDataFrame(
        [("lake/a/2024-01-01/Shop+promo.json.json",), ("data/raw/photos/@a_b_007.jpg",), ("@a.jpg",), ("@a_7x.jpg",), ("@Ab_7.png",)],
        "p string",
    )
    got = df.select(channel_from_file_name(F.col("p")), photo_message_id(F.substring_index("p", "/", -1)),
                    photo_channel(F.substring_index("p", "/", -1))).collect()
    assert got[0][0] == "Shop+promo"
    assert [r[1] for r in got[1:]] == [7, None, None, None]
    assert got[1][2] == "a_b" and got[4][2] == "Ab"


def test_like_pattern_translation():
    assert text.like_pattern_for_spark("a\\b") == "%ab%"
    assert text.like_pattern_for_spark("50\\%") == "%50\\%%"
    assert text.like_pattern_for_spark("x\\") == "%x\\%"


def test_audit_time_can_be_fixed(spark):
    from chanmart.functions.audit import with_audit_time

    at = dt.datetime(2025, 6, 1, 12, 0)
    df = with_audit_time(spark.createDataFrame([(1,)], "x int"), at=at)
    assert df.first()["updated_at"] == at


def test_approx_distincts_are_close_on_small_and_large_days(spark):
    # Made-up rows: one day with 3,000 senders, one with 5.
    rows = [raw_row(i, sender=i, date=dt.datetime(2024, 5, 6, 10)) for i in range(1, 3001)]
    rows += [raw_row(10_000 + i, sender=i, date=dt.datetime(2024, 5, 7, 10)) for i in range(5)]
    got = {r["date_key"]: r for r in dimensions.approx_daily_stats(staging.stage_messages(raw_df(spark, rows))).collect()}
    assert len(got) == 2
    assert got[dt.date(2024, 5, 7)]["approx_active_senders"] == 5.0
    assert abs(got[dt.date(2024, 5, 6)]["approx_active_senders"] - 3000) <= 0.05 * 3000
    assert got[dt.date(2024, 5, 6)]["total_messages"] == 3000
