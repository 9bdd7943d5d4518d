"""File-name parsing: channel names of lake files and message numbers of photos."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """The part after the last '/'."""
    return F.substring_index(path, "/", -1)


def channel_from_file_name(path: Column) -> Column:
    """Channel of a lake file: its base name with every '.json' removed, nothing else changed."""
    return F.replace(base_name(path), F.lit(".json"), F.lit(""))


PHOTO_NAME = r"^(.*)_([0-9]+)\.jpg$"


def photo_message_id(name: Column) -> Column:
    """Digits after the last '_' of a '.jpg' name, as a number; NULL when the name has none.

    Leading zeros are dropped ('@a_b_007.jpg' gives 7); a number too large for a bigint is
    NULL, like a name without digits.
    """
    digits = F.regexp_extract(name, PHOTO_NAME, 2)
    return F.when(digits != "", digits.try_cast("bigint"))


def photo_channel(name: Column) -> Column:
    """Channel named by a photo: the name without extension, final '_' and digits, and one leading '@'."""
    stem = F.regexp_replace(name, r"\.[^./]*$", "")
    no_number = F.regexp_replace(stem, r"_[0-9]+$", "")
    return F.regexp_replace(no_number, r"^@", "")
