"""Short codes for vectors: each part of a vector is named by the nearest entry of a small codebook.

Vectors are scaled to whole numbers and cut into PARTS equal parts. Every block of rows keeps,
for each part, the distinct values in lexicographic order: a trie whose levels are dimensions.
A depth-first walk adds one dimension's squared differences to all entries at a time and hands
the sums down, so values that begin alike share the work; at the leaves the nearest entry takes
the value, as often as it occurs. Only sums for each entry leave a task, so no row is ever
shuffled, whatever its part's frequency.

Results for odd rows: a vector that is null, or holds null or non-finite components, is left
out. One that cannot be cut or measured like the others (another length than the first
vector's, a length that PARTS does not divide, a component of 32,768 or more) keeps its row with a null code and error.
With fewer vectors than ENTRIES the codebooks are as short; an empty table gives an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chanmart.llm.storage import saved
from chanmart.session import settings

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Components below this leave room for the squares of 64 bits.
LARGEST = 32_768

#: Subtrees of up to twice as many leaves are walked level by level, all nodes of a level at once.
WIDTH = 2048

_TRIES = "tries array<struct<`values`: binary, `counts`: binary, `leaves`: binary>>"


@dataclass
class VectorCodes:
    """Coded vectors (``vec_id``, ``label``, ``code``, ``error``) and the codebooks, by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def build_trie(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, how often each occurs, and which of them each row is."""
    order = np.lexsort(values.T[::-1])
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    leaves = np.empty(len(values), np.int32)
    leaves[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(leaves).astype(np.int64), leaves


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each leaf and its squared distance; ties go to the lower index.

    ``values`` holds the leaves as ``build_trie`` gives them.
    """
    leaves, depths = values.shape
    nearest, distance = np.empty(leaves, np.int64), np.empty(leaves, np.int64)
    stack = [(0, leaves, 0, np.zeros(len(entries), np.int64))]
    while stack:
        start, stop, depth, above = stack.pop()
        if stop - start > 2 * WIDTH and depth < depths:
            column = values[start:stop, depth]
            heads = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
            wide = np.diff(np.append(heads, stop - start)) > WIDTH
            apart = np.append(True, wide[1:] | wide[:-1] | (np.diff(heads // WIDTH) > 0))
            ends = np.append(heads[apart][1:], stop - start)
            for head, end, alone in list(zip(heads[apart], ends, wide[apart]))[::-1]:
                added = (column[head] - entries[:, depth]) ** 2 if alone else 0
                stack.append((start + head, start + end, depth + int(alone), above + added))
            continue
        below, sums = values[start:stop], above[None]
        owner = np.zeros(stop - start, np.int64)  # each leaf's node on the level above
        new = np.zeros(stop - start, bool)
        new[:1] = True
        for level in range(depth, depths):
            new[1:] |= below[1:, level] != below[:-1, level]
            heads = np.flatnonzero(new)
            sums = sums[owner[heads]] + (below[heads, level, None] - entries[:, level]) ** 2
            owner = np.cumsum(new) - 1
        sums = sums[owner]
        nearest[start:stop] = sums.argmin(axis=1)
        distance[start:stop] = sums.min(axis=1)
    return nearest, distance


def _tries(batches):
    for batch in batches:
        values = np.floor(batch.column("embedding").flatten().to_numpy() * SCALE).astype(np.int32).reshape(batch.num_rows, -1)
        tries = [dict(zip(("values", "counts", "leaves"), (a.tobytes() for a in build_trie(part)))) for part in np.split(values, PARTS, axis=1)]
        columns = [pa.array([batch.column(c).to_pylist()], pa.list_(batch.column(c).type)) for c in ("vec_id", "label")]
        kind = pa.struct([(name, pa.binary()) for name in ("values", "counts", "leaves")])
        yield pa.RecordBatch.from_arrays([*columns, pa.array([tries], pa.list_(kind))], ["vec_id", "label", "tries"])


def _stored(trie: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.frombuffer(trie["values"], np.int32).reshape(-1, width).astype(np.int64)
    return values, np.frombuffer(trie["counts"], np.int64), np.frombuffer(trie["leaves"], np.int32)


def _entry_sums(codebooks):
    def sums(batches):
        width = codebooks.shape[2]
        counts, totals = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for tries in batch.column("tries"):
                for part, trie in enumerate(tries.as_py()):
                    values, times, _ = _stored(trie, width)
                    nearest, _ = nearest_entries(values, codebooks[part])
                    np.add.at(counts[part], nearest, times)
                    np.add.at(totals[part], nearest, values * times[:, None])
        used = np.argwhere(counts)
        columns = [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), pa.array(list(totals[counts > 0]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

    return sums


def _codes(codebooks):
    def codes(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch.column(c)[row].values for c in ("vec_id", "label"))
                code, error = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, trie in enumerate(batch.column("tries")[row].as_py()):
                    values, _, leaves = _stored(trie, codebooks.shape[2])
                    nearest, distance = nearest_entries(values, codebooks[part])
                    code[:, part] = nearest[leaves]
                    error += distance[leaves]
                digits = code.tobytes().hex()
                named = pa.array([digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], pa.string())
                yield pa.RecordBatch.from_arrays([ids, labels, named, pa.array(error)], ["vec_id", "label", "code", "error"])

    return codes


def compress_vectors(vectors: DataFrame) -> VectorCodes:
    """Fit codebooks to all vectors and code each one.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A part's codebook starts as that
    part of the vectors with the smallest ids; in each of ROUNDS rounds every entry moves to
    the mean, rounded down, of the parts nearest to it, and an entry without any stays.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(1).select(F.size("embedding")).first()
    length = first[0] if first else PARTS
    fits = (F.size("embedding") == length) & F.lit(length > 0 and length % PARTS == 0) & F.expr(f"forall(embedding, x -> abs(x) < {LARGEST})")
    starts = rows.where(fits).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    schema = StructType([rows.schema["vec_id"], rows.schema["label"]])
    rest = rows.where(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not starts:
        return VectorCodes(rest, np.zeros((PARTS, 0, 0), np.int64))
    codebooks = np.floor(np.array([row.embedding for row in starts]) * SCALE).astype(np.int64)
    codebooks = codebooks.reshape(len(starts), PARTS, -1).transpose(1, 0, 2).copy()
    label = rows.schema["label"].dataType.simpleString()
    tries = saved(rows.where(fits).mapInArrow(_tries, f"vec_id array<long>, label array<{label}>, {_TRIES}"), "vector-tries")
    # A row of ``tries`` holds a whole block of vectors.
    with settings(spark, spark__sql__execution__arrow__maxRecordsPerBatch="4"):
        for _ in range(ROUNDS):
            sums = tries.select("tries").mapInArrow(_entry_sums(codebooks), "part long, entry long, n long, total array<long>")
            totals = [F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(codebooks.shape[2])]
            for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
                codebooks[part, entry] = np.array(total) // n
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        coded = saved(tries.mapInArrow(_codes(codebooks), f"{types}, code string, error long"), "vector-codes")
    return VectorCodes(coded.unionByName(rest), codebooks)
