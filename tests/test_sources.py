"""Sources and sinks on small files written by the tests: lake JSON, message CSV, photos, detections CSV."""

import datetime as dt
import json
import os
import tempfile

import pytest
from chanmart.sources.detections_csv import load_detections, write_detections_csv
from chanmart.sources.message_csv import read_csv_folder, read_message_csv, write_message_csv
from chanmart.sources.photos import read_photos

# Message files made up for the test, one per rule the loader applies.
LAKE = {
    "m/2024-01-01/Good.json": json.dumps(
        [
            {"id": 1, "text": None, "message": "x", "date": "2024-03-31T23:30:00+03:00", "chat": {"id": 5},
             "from": {"id": 7, "username": "u"}, "media": {}, "views": 3},
            {"id": 2, "message": "y", "media": "false", "date": "2024-03-31T20:30:00Z"},
            {"id": 3, "text": "t", "media": {"a": 1}},
            {"id": 4, "media": 0.0}, {"id": 5, "media": []}, {"id": 6, "media": ""}, {"id": 7, "media": False},
            {"id": 8, "media": None}, {"id": 9, "media": 0},
        ]
    ),
    "m/2024-01-01/Truncated.json": '[{"id": 1',
    "m/2024-01-01/Empty.json": "",
    "m/2024-01-01/NullChat.json": '[{"id": 1}, {"id": 2, "chat": null}]',
    "m/2024-01-01/FromText.json": '[{"id": 1, "from": "anonymous"}]',
    "m/2024-01-01/Note.json": '[{"id": 1}, "note"]',
    "m/2024-01-01/Epoch.json": '[{"id": 1, "date": 1700000000}]',
    "m/2024-01-01/BigViews.json": '[{"id": 1, "views": 4294967296}]',
    "m/2024-01-01/TextViews.json": '[{"id": 1, "views": "1.2K"}]',
    "m/2024-01-01/HugeId.json": '[{"id": 123456789012345678901234}]',
    "m/2024-01-01/Nothing.json": "[]",
    "m/2024-01-01/Bare.json": "{}",
    "m/2024-01-02/Shop+promo copy.json.json": '{"id": 10, "text": "ok"}',
    "m/2024-01-02/ጀሌሶሾ.json": '{"id": 11}',
    "m/2024-01-02/readme.txt": "not a message file",
    "m/2024-01-02/Partial.json.part": "[",
}


def write_tree(root, files):
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content.encode("utf-8") if isinstance(content, str) else content)


def test_message_csv_round_trip(spark):
    # Invented export rows with quotes, line breaks, edge spaces, empty text and non-ASCII.
    rows = [
        ("run_1/messages.csv", 0, "Shop 💊", "@shop", 41, 'say "hi", then\nleave', "2024-03-31 20:30:00+00:00", ""),
        ("run_1/messages.csv", 1, "Shop 💊", "@shop", 42, "", "2024-03-31 20:31:00+00:00", "data/raw/photos/@shop_42.jpg"),
        ("run_1/messages.csv", 2, "Shop 💊", "@shop", 43, "  edge spaces  ", "2024-03-31 20:32:00+00:00", ""),
        ("run 2/messages.csv", 0, "ሱቅ", "@Suq", 7, "መድሃኒት\r\nline", "2024-04-01 08:00:00+03:00", ""),
    ]
    schema = ("export_file string, row_no int, channel_title string, channel_username string, message_id long, "
              "message_text string, message_date string, media_path string")
    df = spark.createDataFrame(rows, schema)
    out = tempfile.mkdtemp(prefix="chanmart-csv-")
    counts = {r["export_file"]: r["rows"] for r in write_message_csv(df, out).collect()}
    assert counts == {"run_1/messages.csv": 3, "run 2/messages.csv": 1}
    assert sorted(os.listdir(out)) == ["run 2", "run_1"]
    back = sorted(tuple(r) for r in read_message_csv(spark, out).collect())
    assert back == sorted(rows)


def test_photo_scan_is_flat_and_keeps_empty_files(spark):
    root = tempfile.mkdtemp(prefix="chanmart-photos-")
    write_tree(root, {
        "data/raw/photos/@a_1.jpg": b"\xff\xd8jpeg",
        "data/raw/photos/@a_2.jpg": b"",
        "data/raw/photos/@a_3.JPG": b"x",
        "data/raw/photos/@a_4.png": b"x",
        "data/raw/photos/old/@a_5.jpg": b"x",
    })
    got = {r["file_path"]: (r["length"], bytes(r["content"])) for r in read_photos(spark, root).collect()}
    assert got == {"data/raw/photos/@a_1.jpg": (6, b"\xff\xd8jpeg"), "data/raw/photos/@a_2.jpg": (0, b"")}


def test_detections_csv_round_trip_and_empty_input(spark):
    boxes = [(14, "@a_14.jpg", "bottle", 0.1 + 0.2, [[432.5662, 507.9716, 558.152, 649.5432]]),
             (14, "@a_14.jpg", "bottle", 0.1 + 0.2, [[432.5662, 507.9716, 558.152, 649.5432]]),
             (7, "@b, c_7.jpg", 'say "cup"', 1e-7, [[0.0, 0.0, 1.0, 2.0]])]
    schema = "message_id long, image_filename string, detected_object_class string, confidence_score double, bbox array<array<double>>"
    work = tempfile.mkdtemp(prefix="chanmart-det-")
    write_detections_csv(spark.createDataFrame(boxes, schema), f"{work}/csv")
    text = "".join(open(os.path.join(f"{work}/csv", f), encoding="utf-8").read()
                   for f in os.listdir(f"{work}/csv") if f.endswith(".csv"))
    assert "[[432.5662, 507.9716, 558.152, 649.5432]]" in text
    table = load_detections(spark, f"{work}/csv", f"{work}/table")
    assert sorted((r[0], r[1], r[2], r[3], r[4]) for r in table.collect()) == sorted(boxes)
    write_detections_csv(spark.createDataFrame([], schema), f"{work}/empty_csv")
    empty = load_detections(spark, f"{work}/empty_csv", f"{work}/empty_table")
    assert empty.count() == 0 and empty.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()


def test_csv_folder_aligns_columns_by_each_files_header(spark):
    root = tempfile.mkdtemp(prefix="chanmart-csvdir-")
    write_tree(root, {
        "x/one.csv": 'a,b\n1,"two, ""quoted""\nlines"\n3,\n',
        "y/two.csv": "b,a,c\n5,4,6\n5,4,6\n",
        "y/skip.txt": "a,b\n9,9\n",
    })
    df = read_csv_folder(spark, root)
    assert df.columns == ["source_file", "a", "b", "c"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("x/one.csv", "1", 'two, "quoted"\nlines', None),
        ("x/one.csv", "3", "", None),
        ("y/two.csv", "4", "5", "6"),
        ("y/two.csv", "4", "5", "6"),
    ]


def test_json_sink_round_trips_and_leaves_out_missing_fields(spark):
    from chanmart.sources.message_csv import write_json

    rows = [("1", "ሱቅ 💊", None), ("2", 'say "hi"\nbye', "x")]
    df = spark.createDataFrame(rows, "ID string, Message string, Extra string")
    out = tempfile.mkdtemp(prefix="chanmart-json-")
    write_json(df, f"{out}/rows")
    lines = [json.loads(line) for f in sorted(os.listdir(f"{out}/rows")) if f.endswith(".json")
             for line in open(os.path.join(f"{out}/rows", f), encoding="utf-8")]
    assert sorted(lines, key=lambda d: d["ID"]) == [
        {"ID": "1", "Message": "ሱቅ 💊"},
        {"ID": "2", "Message": 'say "hi"\nbye', "Extra": "x"},
    ]
    write_json(df, f"{out}/with_nulls", keep_nulls=True)
    back = spark.read.schema("ID string, Message string, Extra string").json(f"{out}/with_nulls")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
