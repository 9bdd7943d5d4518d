"""Results stay exact when one channel and one message number hold a large share of the rows.

Spark is made to treat the hot key as skewed (tiny thresholds, no broadcasts), so the
detection join splits the hot partition; the answers must still equal the SQL statements.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from chanmart.plans import marts, marts_sql
from chanmart.plans.warehouse import build_warehouse
from chanmart.schemas import RAW_DETECTIONS, RAW_MESSAGES
from chanmart.session import settings

from compare import assert_same_rows

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_root(spark):
    # Rows made up for the test: channel "hot" holds half the messages and message number 1
    # a third of them; box rows mostly point at message 1.
    base = dt.datetime(2024, 1, 1)
    raw = []
    for i in range(3000):
        hot = i % 2 == 0
        channel = "hot" if hot else f"c{i % 7}"
        message_id = 1 if i % 3 == 0 else i
        raw.append((i + 1, message_id, channel, -100 if hot else -(i % 7), i % 50, f"u{i % 50}", f"text {i % 13}",
                    base + dt.timedelta(hours=i), i % 5 == 0, "photo" if i % 10 == 0 else None, i, i % 3, i % 4,
                    "{}", base))
    boxes = [((1 if j % 2 == 0 else j), f"@hot_{j}.jpg", f"class{j % 4}", 0.5, [[0.0, 0.0, 1.0, 1.0]])
             for j in range(1000)]
    root = tempfile.mkdtemp(prefix="chanmart-skew-")
    spark.createDataFrame(raw, RAW_MESSAGES).repartition(8).write.parquet(f"{root}/raw_messages.parquet")
    spark.createDataFrame(boxes, RAW_DETECTIONS).repartition(8).write.parquet(f"{root}/image_detections.parquet")
    return root


@pytest.fixture
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_detection_fact_splits_the_hot_key_and_stays_exact(spark, skewed_root, skew_settings):
    df = marts.fct_image_detections(spark, skewed_root)
    assert_same_rows(df, skewed_root, marts_sql.FCT_IMAGE_DETECTIONS)
    df.collect()
    final_plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final_plan
    assert "skew=true" in final_plan


@pytest.mark.parametrize("name", ["dim_channels", "daily_stats", "dim_senders", "detection_counts",
                                  "top_products_by_channel", "latest_per_channel"])
def test_aggregates_stay_exact_under_skew(spark, skewed_root, skew_settings, name):
    sql = {
        "dim_channels": marts_sql.DIM_CHANNELS_SQL,
        "daily_stats": marts_sql.DAILY_STATS,
        "dim_senders": marts_sql.DIM_SENDERS,
        "detection_counts": marts_sql.DETECTION_COUNTS,
        "top_products_by_channel": marts_sql.TOP_PRODUCTS_BY_CHANNEL,
    }
    if name == "latest_per_channel":
        spark.createDataFrame(
            [("@hot", "Hot", -100, dt.datetime(2023, 1, 1), True)],
            "channel_username string, channel_title string, channel_id long, added_at timestamp_ntz, active boolean",
        ).write.mode("overwrite").parquet(f"{skewed_root}/tracked_channels.parquet")
        assert_same_rows(marts.latest_per_channel(spark, skewed_root), skewed_root, marts_sql.LATEST_PER_CHANNEL)
        return
    assert_same_rows(getattr(marts, name)(spark, skewed_root), skewed_root, sql[name])


def test_messages_of_an_id_with_many_names_are_spread(spark, tmp_path):
    """Made-up messages of one channel id under 20 names, in one file: each gives 20 fact rows."""
    day = dt.datetime(2024, 1, 1)
    rows = [(i, i, f"name{i % 20}", -1, 1, "u", "text", day, False, None, 0, 0, 0, "{}", day) for i in range(400)]
    detections = spark.createDataFrame([], RAW_DETECTIONS)
    with settings(spark, spark__sql__adaptive__coalescePartitions__enabled="false"):
        build_warehouse(spark, spark.createDataFrame(rows, RAW_MESSAGES).coalesce(1), detections, str(tmp_path))
    fact = spark.read.parquet(str(tmp_path / "fct_messages"))
    sizes = [row["count"] for row in fact.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 400 * 20 and max(sizes) < 400 * 20 / 3
