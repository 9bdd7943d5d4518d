"""Files that Spark's scans skip are read as well, each file once. All files are made up."""
from chanmart.sources.files import read_files
from chanmart.streaming.jobs import lake_ingest_stream

NAMES = ["a.json", "_b.json", ".c.json", "_x=1.json", "_metadata.json", "empty.json", "d/_e/f.json", "d/e=_/.g.json", "d/h.txt", "d/_i.txt"]


def write_files(root, names=NAMES):
    for n, name in enumerate(names):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("" if "empty" in name else f'{{"id": {n}}}')


def test_every_file_is_read_once(spark, tmp_path):
    write_files(tmp_path)
    found = [row.file_path for row in read_files(spark, str(tmp_path), "*.json").collect()]
    assert sorted(found) == sorted(name for name in NAMES if name.endswith(".json"))
    assert all(row.modified_at for row in read_files(spark, str(tmp_path), "*.json").collect())
    flat = [row.file_path for row in read_files(spark, str(tmp_path), "*.json", recursive=False, include_empty=False).collect()]
    assert sorted(flat) == sorted(["a.json", "_b.json", ".c.json", "_x=1.json", "_metadata.json"])


def test_a_stream_takes_up_hidden_files_once(spark, tmp_path):
    def run():
        places = [str(tmp_path / name) for name in ("lake", "raw", "audit", "progress")]
        lake_ingest_stream(spark, *places).awaitTermination()
        return sorted(row.message_id for row in spark.read.parquet(places[1]).collect())

    write_files(tmp_path / "lake")
    assert run() == [0, 1, 2, 3, 4, 6, 7]
    write_files(tmp_path / "lake" / "later", ["z.json", "_y.json"])
    assert run() == [0, 0, 1, 1, 2, 3, 4, 6, 7]
