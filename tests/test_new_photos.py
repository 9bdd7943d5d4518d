"""Only contents that no earlier run detected go to the detector."""

from collections import Counter

from chanmart.plans.photo_jobs import detect_new_photos


def make_length_detector(log):
    def factory():
        from pathlib import Path
        from uuid import uuid4

        def detect(content):
            Path(log, uuid4().hex).write_bytes(content)
            if content.startswith(b"bad"):
                raise ValueError("unreadable")
            return [(i, 0.5, [0, 0, i, len(content)]) for i in range(len(content) % 3)]

        return detect

    return factory


def test_contents_are_detected_once(spark, tmp_path):
    """Made-up photos: a copy under another name, a failing one, one without boxes, one without a number."""
    log = tmp_path / "log"
    log.mkdir()
    first = [("a/@x_1.jpg", b"1"), ("a/@x_2.jpg", b"22"), ("a/@x_3.jpg", b"bad"), ("a/@x_4.jpg", b"333"), ("a/@x.jpg", b"none"), ("a/@y_1.jpg", b"1")]
    second = first + [("b/@x_5.jpg", b"22"), ("b/@x_6.jpg", b"4444"), ("b/@x_7.jpg", b"bad"), ("b/@x_8.jpg", None)]

    def run(number, photos):
        before = set(log.iterdir())
        rows = detect_new_photos(
            spark, spark.createDataFrame(photos, "file_path string, content binary"), make_length_detector(str(log)), ["zero", "one"],
            str(tmp_path / "results"), number, str(tmp_path / f"run-{number}"),
        )
        found = Counter((row.message_id, row.image_filename, row.detected_object_class, row.detected_in_run) for row in rows.collect())
        return found, sorted(file.read_bytes() for file in set(log.iterdir()) - before)

    expected = Counter([(1, "@x_1.jpg", "zero", 1), (1, "@y_1.jpg", "zero", 1), (2, "@x_2.jpg", "zero", 1), (2, "@x_2.jpg", "one", 1)])
    assert run(1, first) == (expected, [b"1", b"22", b"333", b"bad"])
    expected.update([(5, "@x_5.jpg", "zero", 1), (5, "@x_5.jpg", "one", 1), (6, "@x_6.jpg", "zero", 2)])
    assert run(2, second) == (expected, [b"", b"4444", b"bad"])
    failed = spark.read.parquet(str(tmp_path / "run-2" / "failed_photos")).collect()
    assert {row.image_path for row in failed} == {"a/@x_3.jpg", "b/@x_7.jpg"} and "unreadable" in failed[0].error
    assert spark.read.parquet(str(tmp_path / "run-2" / "image_detections")).count() == expected.total()
    assert run(3, second) == (expected, [b"bad"])


def test_photos_of_one_file_are_dealt_to_several_tasks(spark, tmp_path):
    """Made-up photos in one partition."""
    (tmp_path / "log").mkdir()
    photos = spark.createDataFrame([(f"@x_{i}.jpg", b"%d" % i) for i in range(40)], "file_path string, content binary").coalesce(1)
    detect_new_photos(spark, photos, make_length_detector(str(tmp_path / "log")), ["zero", "one"], str(tmp_path / "results"), 1, str(tmp_path / "run"))
    found = spark.read.parquet(str(tmp_path / "run" / "photo_detections"))
    assert found.count() == 40 and len(found.inputFiles()) > 4
