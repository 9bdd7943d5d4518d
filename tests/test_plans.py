"""Physical plans of the marts and reports: no Python stages, no cartesian products, partitioned windows."""

import re

import pytest

from chanmart.plans import marts

QUERIES = [
    "stage_messages", "dim_channels", "daily_stats", "dim_dates", "dim_senders", "channel_engagement",
    "approx_daily_active_senders", "fct_messages", "fct_messages_channel_scoped", "fct_messages_full",
    "message_details", "message_engagement", "fct_image_detections", "fct_image_detections_channel_scoped",
    "detection_counts", "top_products", "top_products_by_channel", "channel_daily_activity",
    "topic_share_by_channel", "latest_per_channel", "media_paths", "duplicate_raw_loads",
    "check_message_content", "check_message_engagement", "check_fct_channel_relationship",
    "check_fct_date_relationship", "check_message_key_unique",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm_and_partitions_its_windows(spark, sf0001, name):
    plan = plan_text(getattr(marts, name)(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*?windowspecdefinition\(([^)]*)\)", plan):
        assert "specifiedwindowframe" not in window.split(",")[0], window


def test_fact_lookups_are_broadcast(spark, sf0001):
    plan = plan_text(marts.fct_messages(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(marts.media_paths(spark, sf0001))
    scan = re.search(r"ReadSchema: struct<([^>]*)>", marts.media_paths(spark, sf0001)._jdf.queryExecution().executedPlan().toString()) \
        or re.search(r"FileScan parquet \[([^\]]*)\]", plan)
    columns = set(scan.group(1).replace(" ", "").split(","))
    columns = {c.split(":")[0].split("#")[0] for c in columns}
    assert columns == {"id", "message_id", "channel_name", "has_media", "media_type"}


def test_channel_filter_reaches_the_scan(spark, sf0001):
    plan = plan_text(marts.channel_activity(spark, sf0001, "Tornu_market"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(channel_name,Tornu_market\)", plan) or \
        re.search(r"DataFilters: \[[^\]]*\(channel_name#\d+ = Tornu_market\)", plan)
