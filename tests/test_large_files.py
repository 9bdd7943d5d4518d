"""Files read in many small splits give what a serial parse of the whole file gives. All texts are made up."""

import csv
import io
import json
import random

import pytest

from chanmart.plans.history_load import load_history_files, read_large_csv, read_large_json
from chanmart.schemas import MESSAGE_CSV_HEADER
from chanmart.session import settings
from chanmart.sources.large_files import CsvText, JsonText, read_records

PICK = random.Random(1)
ROWS = [["".join(PICK.choice('ab"\n,{}[]\\é\r ') for _ in range(PICK.randint(0, 40))) for _ in range(3)] for _ in range(400)]


@pytest.fixture(params=[10_000_000, 3000, 150])
def split_size(spark, request):
    with settings(spark, spark__sql__files__maxPartitionBytes=str(request.param), spark__sql__files__openCostInBytes="0"):
        yield request.param


def test_csv_records(spark, tmp_path, split_size):
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["x", "y", "z"], *ROWS])
    (tmp_path / "a.csv").write_bytes(text.getvalue().encode())
    found = read_records(spark, str(tmp_path / "a.csv"), CsvText())
    parsed = [line for row in sorted(found.collect()) for line in csv.reader(io.StringIO(row.record, newline=""))]
    assert parsed == [["x", "y", "z"], *ROWS]


@pytest.mark.parametrize("style", [{"indent": 1, "ensure_ascii": False}, {"separators": (",", ":")}])
def test_json_records(spark, tmp_path, split_size, style):
    objects = [{"x": row, "n": {"k": [1, {}]}} for row in ROWS]
    (tmp_path / "a.json").write_text(json.dumps(objects, **style))
    *records, end = sorted(read_records(spark, str(tmp_path / "a.json"), JsonText()).collect())
    assert [json.loads(row.record.lstrip("[, \n")) for row in records] == objects
    assert end.record.strip() == "]}"


def message(n):
    return dict(zip(MESSAGE_CSV_HEADER, ["Shop", "@shop", str(n), 'a "b",\n{c}] é', "2024-03-31 20:30:00+00:00", ""]))


def test_invalid_json_files_give_no_rows(spark, tmp_path, split_size):
    good = json.dumps([message(n) for n in range(50)], indent=2, ensure_ascii=False)
    files = {"good": good, "empty": "[]", "cut": good[:-3], "cut in a text": good[:700], "no object": good[:-2] + ", 5]", "more": good + "{}", "no comma": good.replace("},", "}", 1), "bad value": good.replace('"20"', "2O"), "nothing": ""}
    for name, text in files.items():
        (tmp_path / f"{name}.json").write_text(text)
    found = read_large_json(spark, str(tmp_path))
    assert sorted(int(row.message_id) for row in found.collect()) == list(range(50))


def test_history_files_reach_the_raw_table(spark, tmp_path):
    (tmp_path / "h.json").write_text(json.dumps([message(1), message(1)]))
    text = io.StringIO()
    lines = csv.DictWriter(text, MESSAGE_CSV_HEADER[::-1], lineterminator="\r\n")
    lines.writeheader()
    lines.writerow(message(2))
    (tmp_path / "h.csv").write_bytes(text.getvalue().encode())
    assert read_large_csv(spark, str(tmp_path / "h.csv")).first().message_text == message(2)["Message"]
    for _ in range(2):
        rows = load_history_files(spark, str(tmp_path / "h.csv"), str(tmp_path / "h.json"), str(tmp_path / "raw")).collect()
        assert sorted(row.message_id for row in rows) == [1, 1, 2]
        assert {(row.channel_name, row.message_text) for row in rows} == {("shop", message(1)["Message"])}
    stored = spark.read.parquet(str(tmp_path / "raw"))
    assert stored.count() == stored.select("id").distinct().count() == 6
