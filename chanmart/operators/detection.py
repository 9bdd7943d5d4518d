"""Object detection over photos as a distributed batch job.

The detector is supplied by the caller as a picklable factory: ``factory()`` returns a
callable taking the photo's bytes and returning boxes ``(class_id, confidence, [x1, y1, x2,
y2])``. The factory runs once per task, so a model is loaded once per partition, and photos
stream through in small Arrow batches. A photo the
detector cannot read yields a row with its error and no boxes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.functions.paths import base_name, photo_message_id
from chanmart.session import broadcast_if_small

Box = tuple  # (class_id, confidence, [x1, y1, x2, y2])
DetectorFactory = Callable[[], Callable[[bytes], Iterable[Box]]]

PER_PHOTO = (
    "image_filename string, image_path string, message_id bigint, "
    "boxes array<struct<class_id:int, confidence:double, box:array<double>>>, error string"
)


def photo_message_ids(photos: DataFrame) -> DataFrame:
    """Photos named '<anything>_<digits>.jpg' with the digits as the message number.

    Other names ('@a.jpg', '@a_7x.jpg', '.png', '.jpeg') are skipped.
    """
    name = base_name(F.col("file_path"))
    return (
        photos.select("file_path", name.alias("image_filename"), photo_message_id(name).alias("message_id"))
        .where(F.col("message_id").isNotNull())
    )


def photos_for_messages(exports: DataFrame, photos: DataFrame) -> DataFrame:
    """Export rows that name a photo, paired with the photo files that exist under that name.

    The message number comes from the export row. Repeated export rows give repeated pairs;
    named photos that are missing give none.
    """
    named = exports.where(F.col("media_path") != "").select(
        "message_id", "media_path", base_name(F.col("media_path")).alias("_name")
    )
    files = photos.select(F.col("file_path").alias("image_path"), base_name(F.col("file_path")).alias("_photo_name"))
    return named.join(files, named["_name"] == files["_photo_name"], "inner").select(
        "message_id", "media_path", "image_path"
    )


def run_detector(photos: DataFrame, detector_factory: DetectorFactory) -> DataFrame:
    """Per photo: its boxes from the detector, or the error that stopped it.

    ``photos`` has ``image_filename``, ``image_path``, ``message_id`` and ``content``.
    """

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = detector_factory()
        for batch in batches:
            boxes, errors = [], []
            for content in batch["content"]:
                try:
                    found = [
                        {"class_id": int(c), "confidence": float(s), "box": [float(x) for x in box]}
                        for c, s, box in detect(bytes(content) if content is not None else b"")
                    ]
                    boxes.append(found)
                    errors.append(None)
                except Exception as exc:
                    boxes.append([])
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {
                    "image_filename": batch["image_filename"],
                    "image_path": batch["image_path"],
                    "message_id": batch["message_id"],
                    "boxes": boxes,
                    "error": errors,
                }
            )

    return photos.select("image_filename", "image_path", "message_id", "content").mapInPandas(infer, PER_PHOTO)


def explode_detections(per_photo: DataFrame, class_names: list[str], keep: Iterable[str] = ()) -> DataFrame:
    """One row per box: message number, photo, class name, score and corners, then the photo's columns ``keep``.

    Class ids index ``class_names`` from 0; an id outside it keeps the id as text. A photo
    with no boxes gives no row.
    """
    names = F.array(*[F.lit(n) for n in class_names])
    boxes = per_photo.select(
        "message_id", "image_filename", "image_path", *keep, F.explode("boxes").alias("b")
    )
    class_id = F.col("b.class_id")
    name = F.when(
        (class_id >= 0) & (class_id < len(class_names)), F.element_at(names, class_id + 1)
    ).otherwise(class_id.cast("string"))
    return boxes.select(
        "message_id",
        "image_filename",
        "image_path",
        name.alias("detected_object_class"),
        F.col("b.confidence").alias("confidence_score"),
        F.array(F.col("b.box")).alias("bbox"),
        *keep,
    )


def detect_objects(photos: DataFrame, detector_factory: DetectorFactory, class_names: list[str]) -> DataFrame:
    """Raw detections for every photo whose name carries a message number, one row per box."""
    name = base_name(F.col("file_path"))
    numbered = photos.select(
        F.col("file_path").alias("image_path"),
        name.alias("image_filename"),
        photo_message_id(name).alias("message_id"),
        "content",
    ).where(F.col("message_id").isNotNull())
    per_photo = run_detector(numbered, detector_factory)
    return explode_detections(per_photo, class_names).select(
        "message_id", "image_filename", "detected_object_class", "confidence_score", "bbox"
    )


def detect_for_messages(
    exports: DataFrame, photos: DataFrame, detector_factory: DetectorFactory, class_names: list[str]
) -> DataFrame:
    """Manifest detections: boxes of the photos that exported messages name, per message.

    Each photo is inferred once however many export rows name it; its boxes are then joined
    back to those rows. Only the photos' paths take part in the pairing; the set of needed
    paths is broadcast when a count shows it is small, so photo bytes are not shuffled.
    """
    pairs = photos_for_messages(exports, photos)
    return manifest_rows(pairs, run_detector(named_photos(pairs, photos), detector_factory), class_names)


def named_photos(pairs: DataFrame, photos: DataFrame) -> DataFrame:
    """The photos that ``pairs`` name, once each, as ``run_detector`` takes them."""
    wanted = broadcast_if_small(pairs.select(F.col("image_path").alias("file_path")).distinct())
    return photos.join(wanted, "file_path", "left_semi").select(
        F.col("file_path").alias("image_path"),
        base_name(F.col("file_path")).alias("image_filename"),
        F.lit(None).cast("long").alias("message_id"),
        "content",
    )


def manifest_rows(pairs: DataFrame, per_photo: DataFrame, class_names: list[str]) -> DataFrame:
    """A row for every message and box of its photo."""
    boxes = explode_detections(per_photo, class_names)
    return pairs.join(boxes.drop("message_id"), "image_path", "inner").select(
        "message_id", "image_path", "detected_object_class", "confidence_score"
    )
