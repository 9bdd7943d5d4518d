"""Vector codes against a plain loop over all vectors and entries. All vectors are made up."""

import math
import random

import numpy as np

from chanmart.llm import vector_codes
from chanmart.llm.vector_codes import build_trie, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, tries int"


def plain_codes(rows):
    """Codes, errors and codebooks of the vectors, one comparison at a time."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // 8
    parts = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(8)]
    books = [[list(v) for v in part[:16]] for part in parts]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for part, book in zip(parts, books):
            taken = [nearest(book, v)[1] for v in part]
            for i in range(len(book)):
                mine = [v for v, t in zip(part, taken) if t == i]
                if mine:
                    book[i] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [[nearest(book, part[k]) for part, book in zip(parts, books)] for k in range(len(kept))]
    return {(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)}, books


def test_codes_agree_with_comparing_all_vectors(spark):
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(24)] for _ in range(5)]
    rows = [(i, [np.float32(x + pick.gauss(0, 0.2)).item() for x in pick.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # one vector makes up two fifths of all rows
    odd = [(2000, None), (2001, [0.1] * 23 + [None]), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24), (2004, [0.5] * 7), (2005, [1e9] * 24)]
    table = spark.createDataFrame([(i, v, i % 3 or None, "clash", 1) for i, v in rows + odd], SCHEMA).repartition(5)
    coded = compress_vectors(table)
    wanted, books = plain_codes(rows)
    assert coded.codebooks.tolist() == books
    found = {(r.vec_id, r.code, r.error) for r in coded.rows.collect()}
    assert found == wanted | {(2004, None, None), (2005, None, None)}


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.25] * 8, 1, "", 0), (1, [0.25] * 8, 1, "", 0)], SCHEMA)
    assert [(r.code, r.error) for r in compress_vectors(table).rows.collect()] == [("00" * 8, 0)] * 2
    assert compress_vectors(table.limit(0)).rows.count() == 0
    assert compress_vectors(table.where("vec_id > 5")).codebooks.size == 0


def test_wide_tries_are_walked_in_pieces(monkeypatch):
    """Long runs under one prefix, single values and ties, with subtrees far larger than a piece."""
    monkeypatch.setattr(vector_codes, "WIDTH", 4)
    random = np.random.default_rng(1)
    values, counts, leaves = build_trie(np.concatenate([random.integers(-3, 3, (2000, 4)), random.integers(-99, 99, (300, 4))]))
    assert (np.diff(leaves[np.lexsort(values[leaves].T[::-1])]) >= 0).all() and counts.sum() == 2300
    entries = random.integers(-5, 5, (16, 4))
    distances = ((values[:, None] - entries) ** 2).sum(axis=2)
    nearest, distance = nearest_entries(values, entries)
    assert (nearest == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
