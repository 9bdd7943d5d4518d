"""Photo jobs: run the detector once, keep what became of every photo, and publish the boxes.

The detector's output is written before anything else reads it, so each photo is inferred
once. Photos that the detector fails on are recorded with their error in the table
``failed_photos``; the job itself fails only if no photo could be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.functions.paths import base_name, photo_message_id
from chanmart.operators import detection, facts
from chanmart.plans.lake_load import table_exists
from chanmart.plans.warehouse import materialize
from chanmart.session import broadcast_if_small, settings
from chanmart.sources.detections_csv import load_detections, write_detections_csv

#: Photos that a task hands to the detector at a time; at 1 MB each they take 64 MB.
PHOTOS_AT_ONCE = 64
RESULTS = "digest string, boxes array<struct<class_id:int, confidence:double, box:array<double>>>, detected_in_run int"
MANIFEST = "message_id long, image_path string, detected_object_class string, confidence_score double"


def inferred(photos: DataFrame, detector_factory: detection.DetectorFactory, out_root: str) -> DataFrame:
    """Every photo's boxes or error, stored as ``out_root/photo_detections``.

    Detection takes far longer than moving a photo, so photos are first dealt evenly to several
    tasks a core: those of a few large files would otherwise keep a few tasks busy alone.
    """
    spark = photos.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with settings(spark, spark__sql__execution__arrow__maxRecordsPerBatch=str(PHOTOS_AT_ONCE)):
        return materialize(detection.run_detector(photos.repartition(tasks, "image_path"), detector_factory), "photo_detections", "table", out_root)


def detected(photos: DataFrame, detector_factory: detection.DetectorFactory, out_root: str) -> DataFrame:
    """The detector's output for every photo, stored under ``out_root`` next to the table of failed photos."""
    per_photo = inferred(photos, detector_factory, out_root)
    failed = materialize(per_photo.where("error IS NOT NULL").select("image_path", "error"), "failed_photos", "table", out_root)
    failures = failed.count()
    if failures and failures == per_photo.count():
        raise RuntimeError(f"the detector failed on all {failures} photos, first with: {failed.first().error}")
    return per_photo


def refresh_detections(
    spark: SparkSession, photos: DataFrame, fact: DataFrame, detector_factory: detection.DetectorFactory, class_names: list[str], out_root: str
) -> DataFrame:
    """Detect objects in every '.jpg' photo, replace the raw detections and rebuild the detection fact.

    ``photos`` has ``file_path`` and ``content``; ``fact`` is the message fact. Under ``out_root``
    are written the detections CSV, the raw table ``image_detections``, ``fct_image_detections``
    and the tables of ``detected``. Returns each photo's ``file_path``, ``message_id``,
    ``status`` ('skipped' without a message number in its name, 'failed' or 'detected') and
    number of ``boxes``.
    """
    name = base_name(F.col("file_path"))
    numbered = photos.where(name.endswith(".jpg")).select(
        F.col("file_path").alias("image_path"), name.alias("image_filename"), photo_message_id(name).alias("message_id"), "content"
    )
    per_photo = detected(numbered.where("message_id IS NOT NULL"), detector_factory, out_root)
    boxes = detection.explode_detections(per_photo, class_names).drop("image_path")
    write_detections_csv(boxes, f"{out_root}/detections_csv")
    raw = load_detections(spark, f"{out_root}/detections_csv", f"{out_root}/image_detections")
    materialize(facts.fct_image_detections(raw, fact), "fct_image_detections", "table", out_root)
    skipped = numbered.where("message_id IS NULL").select(
        F.col("image_path").alias("file_path"), "message_id", F.lit("skipped").alias("status"), F.lit(0).cast("long").alias("boxes")
    )
    tried = per_photo.select(
        F.col("image_path").alias("file_path"),
        "message_id",
        F.when(F.col("error").isNull(), "detected").otherwise("failed").alias("status"),
        F.size("boxes").cast("long").alias("boxes"),
    )
    return tried.unionByName(skipped)


def export_manifest_detections(
    spark: SparkSession, exports: DataFrame, photos: DataFrame, detector_factory: detection.DetectorFactory, class_names: list[str], out_root: str
) -> DataFrame:
    """Detect objects in the photos that exported messages name, and replace the JSON manifest ``out_root/manifest``.

    The manifest has one object for each message and box; it is read back and returned.
    """
    pairs = detection.photos_for_messages(exports, photos)
    per_photo = detected(detection.named_photos(pairs, photos), detector_factory, out_root)
    detection.manifest_rows(pairs, per_photo, class_names).write.mode("overwrite").json(f"{out_root}/manifest")
    return spark.read.schema(MANIFEST).json(f"{out_root}/manifest")


def detect_new_photos(
    spark: SparkSession, photos: DataFrame, detector_factory: detection.DetectorFactory, class_names: list[str], results_table: str, run: int, out_root: str
) -> DataFrame:
    """Detect objects only in photos whose bytes no earlier run detected, then replace the raw detections.

    ``photos`` has ``file_path`` (unique) and ``content``; those without a message number in their
    name are left out. ``results_table`` keeps the boxes of each content by its SHA-256, with the
    number of the ``run`` that found them: equal bytes under another name are not detected
    again. It belongs to one detector; give a new model a table of its own. Photos that the
    detector fails on are listed in ``out_root/failed_photos`` with the error and tried again by the next run.

    Replaces ``out_root/image_detections`` with the boxes of all given photos, and returns these
    rows with ``detected_in_run``.
    """
    name = base_name(F.col("file_path"))
    numbered = photos.select(
        F.col("file_path").alias("image_path"), name.alias("image_filename"), photo_message_id(name).alias("message_id"), "content"
    ).where("message_id IS NOT NULL")
    digest = F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("digest")
    named = materialize(numbered.select("image_path", "image_filename", "message_id", digest), "photo_digests", "table", out_root)

    # From here on only paths and digests are joined; bytes are read again for new contents alone.
    new = named.groupBy("digest").agg(F.min("image_path").alias("image_path"))
    if table_exists(spark, results_table):
        new = new.join(spark.read.parquet(results_table), "digest", "left_anti")
    new = materialize(new, "new_photos", "table", out_root)
    chosen = numbered.join(broadcast_if_small(new.select("image_path")), "image_path", "left_semi")
    found = inferred(chosen, detector_factory, out_root)
    found = found.join(new, "image_path").select("digest", "boxes", "error", F.lit(run).cast("int").alias("detected_in_run"))
    materialize(named.join(found.where("error IS NOT NULL"), "digest").select("image_path", "error"), "failed_photos", "table", out_root)
    found.where("error IS NULL").drop("error").write.mode("append").parquet(results_table)

    results = spark.read.schema(RESULTS).parquet(results_table)
    rows = detection.explode_detections(named.join(results, "digest"), class_names, ["detected_in_run"]).drop("image_path")
    rows = materialize(rows, "detections_by_run", "table", out_root)
    materialize(rows.drop("detected_in_run"), "image_detections", "table", out_root)
    return rows
