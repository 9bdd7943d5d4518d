"""The photo folder: '*.jpg' files directly in one folder, read with their bytes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.sources.files import read_files

PHOTO_DIR = "data/raw/photos"


def read_photos(spark: SparkSession, root: str, photo_dir: str = PHOTO_DIR) -> DataFrame:
    """One row per file named '*.jpg' (exact case) directly in ``root/photo_dir``, not in subfolders.

    Zero-byte files are included. ``file_path`` is relative to ``root``.
    """
    folder = f"{root.rstrip('/')}/{photo_dir.strip('/')}"
    files = read_files(spark, folder, "*.jpg", recursive=False, include_empty=True)
    return files.select(
        F.concat(F.lit(photo_dir.strip("/") + "/"), F.col("file_path")).alias("file_path"),
        "length",
        "content",
    )
