"""Exact duplicate documents, found through recipes of content-defined chunks.

Each text, with runs of white space made one space, is cut where its own bytes say so: a cut
follows every 48-byte window whose hash ends in a given bit pattern. Equal stretches of text
therefore give equal chunks wherever they stand. A chunk travels as a 64-bit key, its length
and its SHA-256 digest, never as text. Chunks are deduplicated to numbered identifiers (two
chunks share one only if key, length and digest all agree), each document becomes the ordered
list of its chunks' identifiers, and documents with equal lists are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.storage import saved
from chanmart.llm.words import NOT_SPACE, WordHasher, mix, text_bytes, text_slices

WINDOW = 48
CUT_BITS = 12
SMALLEST_CHUNK = 512
LARGEST_CHUNK = 32_768


def one_space(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of white space made one space."""
    space = ~NOT_SPACE[data]
    again = np.zeros_like(space)
    again[1:] = space[1:] & space[:-1]
    again[bounds[:-1][bounds[:-1] < len(data)]] = False
    kept = np.concatenate(([0], np.cumsum(~again)))
    return np.where(space, np.uint8(0x20), data)[~again], kept[bounds]


def chunk_ends(cuts: np.ndarray, start: int, end: int) -> list[int]:
    """Ends of the chunks of the bytes from ``start`` to ``end``, given all places where the content allows a cut."""
    ends, at = [], start
    while end - at > SMALLEST_CHUNK:
        k = int(np.searchsorted(cuts, at + SMALLEST_CHUNK))
        at = min(int(cuts[k]) if k < len(cuts) else end, at + LARGEST_CHUNK, end)
        ends.append(at)
    if at < end or not ends:
        ends.append(end)
    return ends


def _recipes(batches):
    hasher = WordHasher()
    for batch in text_slices(batches):
        data, bounds = one_space(*text_bytes(batch.column("text")))
        places = np.arange(max(0, len(data) - WINDOW + 1))
        cuts = places[hasher(data, places, places + WINDOW) >> np.uint64(64 - CUT_BITS) == 0] + WINDOW
        whole, counts, starts, ends = [], [], [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            whole.append(hashlib.sha256(data[start:end]).hexdigest())
            found = chunk_ends(cuts, start, end)
            counts.append(len(found))
            starts += [start, *found[:-1]]
            ends += found
        keys = hasher(data, np.array(starts, np.int64), np.array(ends, np.int64)).view(np.int64)
        chunks = pa.StructArray.from_arrays(
            [
                pa.array(keys),
                pa.array(np.subtract(ends, starts).astype(np.int32)),
                pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(starts, ends)], pa.binary()),
            ],
            ["key", "size", "digest"],
        )
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), chunks)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(whole), lists], ["doc_id", "text_sha256", "chunks"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Say for every document which of its exact copies stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``keep_id`` (smallest ``doc_id`` with an equal text), ``group_size``
    (rows with that text), ``kept`` and ``text_sha256`` (of the text with single spaces).
    Null texts count as empty and equal each other. Where a ``doc_id`` repeats, exactly one of
    the rows is kept; rows without a ``doc_id`` are kept only if no copy has one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    recipes = rows.mapInArrow(_recipes, "doc_id long, text_sha256 string, chunks array<struct<key:long,size:int,digest:binary>>")
    recipes = saved(recipes.withColumn("row_id", F.monotonically_increasing_id()), "chunk-recipes")

    chunks = recipes.select("row_id", F.posexplode("chunks").alias("place", "chunk")).select("row_id", "place", "chunk.*")
    identifiers = chunks.groupBy("key", "size", "digest").agg(F.min(F.struct("row_id", "place")).alias("first"))
    listed = (
        chunks.join(identifiers, ["key", "size", "digest"])
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "first"))).alias("recipe"))
        .select("row_id", F.col("recipe.first").alias("recipe"))
    )
    rows = saved(recipes.select("row_id", "doc_id", "text_sha256").join(listed, "row_id"), "chunk-lists")
    groups = rows.groupBy("recipe").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("stays"), F.count("*").alias("group_size")
    )
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("stays.row_id")).alias("kept"),
        "text_sha256",
    )
