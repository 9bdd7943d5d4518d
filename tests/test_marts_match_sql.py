"""Every mart, report and data test equals its plain-SQL statement on the test tables."""

import pytest

from chanmart.plans import files_jobs, files_sql, marts, marts_sql, warehouse

from compare import assert_same_rows

CASES = {
    "stage_messages": (marts.stage_messages, marts_sql.STAGE_MESSAGES),
    "dim_channels": (marts.dim_channels, marts_sql.DIM_CHANNELS_SQL),
    "date_spine": (marts.date_spine, marts_sql.DATE_SPINE),
    "daily_stats": (marts.daily_stats, marts_sql.DAILY_STATS),
    "dim_dates": (marts.dim_dates, marts_sql.DIM_DATES_SQL),
    "dim_senders": (marts.dim_senders, marts_sql.DIM_SENDERS),
    "unify_channels": (marts.unify_channels, marts_sql.UNIFY_CHANNELS),
    "channel_engagement": (marts.channel_engagement, marts_sql.CHANNEL_ENGAGEMENT),
    "fct_messages": (marts.fct_messages, marts_sql.FCT_MESSAGES),
    "fct_messages_channel_scoped": (marts.fct_messages_channel_scoped, marts_sql.FCT_MESSAGES_CHANNEL_SCOPED),
    "message_details": (marts.message_details, marts_sql.MESSAGE_DETAILS),
    "message_engagement": (marts.message_engagement, marts_sql.MESSAGE_ENGAGEMENT),
    "fct_messages_full": (marts.fct_messages_full, marts_sql.FCT_MESSAGES_FULL),
    "fct_image_detections": (marts.fct_image_detections, marts_sql.FCT_IMAGE_DETECTIONS),
    "fct_image_detections_channel_scoped": (
        marts.fct_image_detections_channel_scoped,
        marts_sql.FCT_IMAGE_DETECTIONS_CHANNEL_SCOPED,
    ),
    "detection_counts": (marts.detection_counts, marts_sql.DETECTION_COUNTS),
    "top_products": (marts.top_products, marts_sql.TOP_PRODUCTS),
    "top_products_by_channel": (marts.top_products_by_channel, marts_sql.TOP_PRODUCTS_BY_CHANNEL),
    "channel_daily_activity": (marts.channel_daily_activity, marts_sql.CHANNEL_DAILY_ACTIVITY),
    "topic_share_by_channel": (marts.topic_share_by_channel, marts_sql.TOPIC_SHARE_BY_CHANNEL),
    "latest_per_channel": (marts.latest_per_channel, marts_sql.LATEST_PER_CHANNEL),
    "media_paths": (marts.media_paths, marts_sql.MEDIA_PATHS),
    "trending_words": (marts.trending_words, marts_sql.TRENDING_WORDS),
    "duplicate_raw_loads": (marts.duplicate_raw_loads, marts_sql.DUPLICATE_RAW_LOADS),
}
CASES.update({name: (getattr(marts, name), sql) for name, sql in marts_sql.CHECKS.items()})
CASES.update(
    {
        "lake_file_channels": (marts.lake_file_channels, marts_sql.LAKE_FILE_CHANNELS),
        "photo_message_ids": (files_jobs.photo_message_ids, files_sql.PHOTO_MESSAGE_IDS),
        "photos_for_messages": (files_jobs.photos_for_messages, files_sql.PHOTOS_FOR_MESSAGES),
        "export_messages_csv": (files_jobs.export_messages_csv, files_sql.EXPORT_MESSAGES_CSV),
        "load_detections_csv": (files_jobs.load_detections_csv, files_sql.LOAD_DETECTIONS_CSV),
        "build_warehouse": (warehouse.build_warehouse_from_tables, marts_sql.BUILD_WAREHOUSE),
        "quality_report": (warehouse.quality_report_from_tables, marts_sql.QUALITY_REPORT),
    }
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    build, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same_rows(build(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channel_activity(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    df = marts.channel_activity(spark, root, "Tornu_market")
    assert_same_rows(df, root, marts_sql.CHANNEL_ACTIVITY.format(channel_name="Tornu_market"))
    dates = [r["date"] for r in df.collect()]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated)
    assert None not in dates[: len(dated)]


@pytest.mark.parametrize("query", ["paracetamol", "5_0", "a\\b", "", "%"])
def test_search_messages(spark, sf001, query):
    df = marts.search_messages(spark, sf001, query)
    assert_same_rows(df, sf001, marts_sql.SEARCH_MESSAGES.format(query=query.replace("'", "''")))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_daily_active_senders_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r["date_key"]: r for r in marts.approx_daily_active_senders(spark, root).collect()}
    exact = {r["date_key"]: r for r in marts.daily_stats(spark, root).collect()}
    assert got.keys() == exact.keys()
    for day, row in exact.items():
        est = got[day]
        assert est["total_messages"] == row["total_messages"]
        for approx, true in (("approx_active_channels", "active_channels"), ("approx_active_senders", "active_senders")):
            assert abs(est[approx] - row[true]) <= 0.05 * row[true], (day, approx, est[approx], row[true])
