"""Files with unusual but valid content are loaded whole, broken ones are rejected whole. All content is made up."""

import pytest
from chanmart.plans import marts
from chanmart.sources import detections_csv, message_csv


def test_detections_keep_edge_spaces_and_empty_strings(spark, tmp_path):
    rows = [(1, " a.jpg", "bottle ", 0.5, [[1.0, 2.0, 3.0, 4.0]]), (2, "", "", 0.25, [[0.0, 0.0, 1.0, 1.5]]), (3, None, 'a "b", c', 0.75, [[0.0, 0.0, 1.0, 1.5]])]
    detections = spark.createDataFrame(rows, "message_id long, image_filename string, detected_object_class string, confidence_score double, bbox array<array<double>>")
    detections_csv.write_detections_csv(detections, str(tmp_path / "boxes"))
    found = detections_csv.read_detections_csv(spark, str(tmp_path / "boxes"))
    assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_export_has_all_rows_whatever_the_session_limits(spark, tmp_path):
    rows = [("run.csv", i, "Shop", "@shop", i, f"text {i}", "2024-01-01 00:00:00+00:00", "") for i in range(30)]
    exports = spark.createDataFrame(rows, "export_file string, row_no int, channel_title string, channel_username string, message_id long, message_text string, message_date string, media_path string")
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        message_csv.write_message_csv(exports, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", before)
    assert len((tmp_path / "run.csv").read_text().splitlines()) == 31


def test_raw_id_checks_do_not_build_the_fact(spark, sf0001, monkeypatch):
    monkeypatch.setattr(marts, "fct_messages", lambda *_: pytest.fail("the fact is not needed"))
    assert marts.check_raw_id_not_null(spark, sf0001).count() == 0
    assert marts.check_raw_id_unique(spark, sf0001).count() == 0


def test_csv_records_keep_every_field(spark, tmp_path):
    (tmp_path / "deep" / "er").mkdir(parents=True)
    (tmp_path / "deep" / "er" / "a.csv").write_bytes('"two\r\nlines",b,b\r\n" x ",é,"1 ""2"""\r\n\r\nshort\r\n1,2,3,4,\r\n'.encode())
    (tmp_path / "b.csv").write_text("c\n\n1\n1\n")
    (tmp_path / "header.csv").write_text("c,d\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "other.csv.bak").write_text("c\n2\n")
    written = message_csv.combine_csvs_to_json(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(row.record for row in written.collect()) == [
        '{"c": "1"}',
        '{"c": "1"}',
        '{"two\\nlines": " x ", "b": "1 \\"2\\""}',
        '{"two\\nlines": "1", "b": "3", "null": ["4", ""]}',
        '{"two\\nlines": "short", "b": null}',
    ]
