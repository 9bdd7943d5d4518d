"""Numeric features of texts: hashed words and measures of structure, for the trained models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.words import LOWER, NOT_SPACE, WordHasher, find_words, list_array, text_bytes, text_slices

_BYTE = np.arange(256)
#: Kinds of bytes whose shares describe a text: capitals, digits, marks that prose rarely has, non-ASCII, line ends.
KINDS = (
    (_BYTE >= 0x41) & (_BYTE <= 0x5A),
    (_BYTE >= 0x30) & (_BYTE <= 0x39),
    np.isin(_BYTE, list(b"#$%&*|!<>{}[]=_~^\\/@")),
    _BYTE >= 0x80,
    _BYTE == 0x0A,
)
STRUCTURE = ("words", "word_length", "distinct", "most_frequent", "repeated", *("capitals", "digits", "marks", "non_ascii", "lines"))


def text_features(texts: pa.Array, hasher: WordHasher, bits: int):
    """Structure measures (a row for each text), then word buckets, their counts, and where each text's buckets begin."""
    data, bounds = text_bytes(texts)
    starts, ends, firsts = find_words(data, bounds, NOT_SPACE)
    n = np.diff(firsts)
    row = np.repeat(np.arange(len(n)), n)
    hashes = hasher(LOWER[data], starts, ends)
    order = np.lexsort((hashes, row))
    new = np.ones(len(row), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    at = np.flatnonzero(new)
    counts, owner = np.diff(np.append(at, len(row))), row[order][at]
    most = np.zeros(len(n))
    np.maximum.at(most, owner, counts)
    again = np.zeros(len(row), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    some, size = np.maximum(n, 1), np.maximum(np.diff(bounds), 1)
    measures = [np.log1p(n), np.bincount(row, ends - starts, len(n)) / some, np.bincount(owner, minlength=len(n)) / some, most / some, np.bincount(row, again, len(n)) / some]
    for kind in KINDS:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        measures.append((total[bounds[1:]] - total[bounds[:-1]]) / size)
    buckets = (hashes[order][at] >> np.uint64(64 - bits)).astype(np.int64)
    return np.stack(measures, axis=1), buckets, counts, np.searchsorted(owner, np.arange(len(n) + 1))


def _rows(bits):
    def rows(batches):
        hasher = WordHasher()
        for batch in text_slices(batches):
            measures, buckets, counts, firsts = text_features(batch.column("text"), hasher, bits)
            columns = [
                batch.column("label"),
                list_array(pa.array(measures.ravel()), np.arange(len(measures) + 1) * measures.shape[1]),
                list_array(pa.array(buckets.astype(np.int32)), firsts),
                list_array(pa.array(counts.astype(np.float32)), firsts),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["label", "measures", "buckets", "counts"])

    return rows


class Sample:
    """Features and labels of the labelled documents that a model is fitted on."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.labels = table.column("label").to_numpy()
        lists = {c: (table.column(c).chunk(0) if len(table) else pa.array([], pa.list_(pa.float64()))) for c in ("measures", "buckets", "counts")}
        self.measures = lists["measures"].flatten().to_numpy().reshape(-1, len(STRUCTURE))
        self.buckets = lists["buckets"].flatten().to_numpy().astype(np.int64)
        self.counts = lists["counts"].flatten().to_numpy().astype(np.float32)
        self.firsts = np.concatenate(([0], np.cumsum(lists["buckets"].value_lengths().to_numpy()))).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, bits: int, limit: int) -> Sample:
    """Features of at most about ``limit`` labelled documents, chosen evenly by a hash of their id.

    ``labels`` has ``doc_id`` and an integer ``label``; a document labelled more than once
    takes its smallest label. Rows without an id, label or document are left out.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    portions = max(1, -(-labels.count() // limit))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(portions)) == 0)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", "text")  # bounded by limit
    return Sample(rows.mapInArrow(_rows(bits), "label int, measures array<double>, buckets array<int>, counts array<float>").toArrow())
