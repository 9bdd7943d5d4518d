"""Jobs that write tables, on small made-up rows."""

import pytest

from chanmart.operators import reports
from chanmart.plans import photo_jobs, warehouse

PHOTOS = [("p/@a_1.jpg", b"11"), ("p/@a_2.jpg", b""), ("p/@a_3.jpg", b"0"), ("p/@b.jpg", b"1"), ("p/@a_4.png", b"1")]
CLASSES = ["bottle", "cup"]


def make_detector():
    """One box for each byte '1'; empty photos cannot be read."""

    def detect(content):
        if not content:
            raise ValueError("empty photo")
        return [(1, 0.5, [0, 0, 1, 1])] * content.count(b"1")

    return lambda: detect


@pytest.fixture(scope="module")
def photos(spark):
    return spark.createDataFrame(PHOTOS, "file_path string, content binary")


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([(10, 1, "a", None), (11, 1, "b", None)], "message_key long, message_id long, channel_name string, message_timestamp timestamp_ntz")


def test_photo_refresh_reports_each_photo_and_keeps_errors(spark, photos, fact, tmp_path):
    found = photo_jobs.refresh_detections(spark, photos, fact, make_detector(), CLASSES, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("p/@a_1.jpg", 1, "detected", 2),
        ("p/@a_2.jpg", 2, "failed", 0),
        ("p/@a_3.jpg", 3, "detected", 0),
        ("p/@b.jpg", None, "skipped", 0),
    ]
    assert [tuple(row) for row in spark.read.parquet(f"{tmp_path}/failed_photos").collect()] == [("p/@a_2.jpg", "ValueError: empty photo")]
    assert spark.read.parquet(f"{tmp_path}/image_detections").count() == 2
    assert spark.read.parquet(f"{tmp_path}/fct_image_detections").count() == 4


def test_photo_refresh_fails_if_no_photo_can_be_read(spark, photos, fact, tmp_path):
    with pytest.raises(RuntimeError, match="all 1 photos"):
        photo_jobs.refresh_detections(spark, photos.where("file_path = 'p/@a_2.jpg'"), fact, make_detector(), CLASSES, str(tmp_path))


def test_photo_refresh_without_photos_empties_the_detections(spark, photos, fact, tmp_path):
    assert photo_jobs.refresh_detections(spark, photos.limit(0), fact, make_detector(), CLASSES, str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/image_detections").count() == 0


EXPORTS = "channel_username string, message_id long, media_path string"


def test_manifest_has_a_row_for_each_message_and_box(spark, photos, tmp_path):
    exports = spark.createDataFrame([("@a", 7, "p/@a_1.jpg"), ("@a", 8, "x/@b.jpg"), ("@a", 9, "p/@a_2.jpg"), ("@a", 9, ""), ("@a", 5, "p/gone.jpg")], EXPORTS)
    found = photo_jobs.export_manifest_detections(spark, exports, photos, make_detector(), CLASSES, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(7, "p/@a_1.jpg", "cup", 0.5), (7, "p/@a_1.jpg", "cup", 0.5), (8, "p/@b.jpg", "cup", 0.5)]


def test_collection_audit(spark, photos):
    exports = spark.createDataFrame([("@Shop", 1, "q/@a_1.jpg"), ("@shop", 1, ""), ("@shop", 2, "q/@a_2.jpg"), ("@shop", 3, ""), ("@@x", 3, "q/none.jpg")], EXPORTS)
    raw = spark.createDataFrame([("SHOP", 1), ("SHOP", 1), ("x", 3)], "channel_name string, message_id long")
    found = reports.collection_audit(exports, raw, photos)
    assert sorted(map(tuple, found.collect())) == [("@x", 3, 1, False, "missing"), ("shop", 1, 2, True, "present"), ("shop", 2, 1, False, "missing"), ("shop", 3, 1, False, "none")]


def test_repeated_loads_are_set_aside(spark, tmp_path):
    rows = [(1, "a", "{}"), (2, "a", "{}"), (3, "b", "{}"), (4, "a", "{ }"), (5, None, None), (6, None, None)]
    table, removed = str(tmp_path / "raw"), str(tmp_path / "removed")
    spark.createDataFrame(rows, "id long, channel_name string, raw_data string").write.parquet(table)
    for gone in ([2, 6], []):
        kept = warehouse.remove_repeated_loads(spark, table, removed)
        assert sorted(row.id for row in kept.collect()) == [1, 3, 4, 5]
        assert sorted(row.id for row in spark.read.parquet(removed).collect()) == gone


def test_reports_read_the_stored_marts(spark, sf0001, tmp_path):
    from chanmart.plans import marts

    found = warehouse.publish_reports(spark, sf0001, "paracetamol", str(tmp_path))
    rows = {name: found.where(f"report = '{name}'") for name in ("top_products", "channel_activity", "search_messages")}
    assert [(r.product_name, r.total) for r in rows["top_products"].collect()] == [tuple(r) for r in marts.top_products(spark, sf0001).collect()]
    daily = marts.channel_daily_activity(spark, sf0001).where("channel_name IS NOT NULL")
    assert sorted(map(tuple, rows["channel_activity"].select("channel_name", "date", "total").collect()), key=repr) == sorted(map(tuple, daily.collect()), key=repr)
    assert rows["search_messages"].count() == marts.search_messages(spark, sf0001, "paracetamol").count()
