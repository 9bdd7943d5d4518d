"""Benchmark passages inside training documents, found in a distributed positional index.

``build_index`` stores the postings of all words of all documents, in blocks of whole
documents: for each word of a block, the sorted places where it stands. ``find_phrases``
looks up the test items' word windows: in each block it takes the places of a window's rarest
word, shifts the lists of the next rarer words to the same origin, and intersects them until
either nothing or the exact occurrences are left. The same lists answer proximity: all words
of a window close to its rarest word, in any order. Documents never leave their block, so the
search shuffles nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.storage import saved
from chanmart.llm.words import ALPHANUMERIC, WordHasher, hash_words, list_array, text_slices
from chanmart.session import broadcast_if_small

WINDOW = 10
#: Words of test items that are searched for at once; more take further passes over the index.
PHRASE_WORDS = 2_000_000
#: Text bytes in a block of the index.
BLOCK_BYTES = 1 << 20
#: Places left free between the documents of a block, so that no window spans two.
GAP = 1_000

INDEX = (
    "doc_ids array<long>, n_words array<int>, starts array<int>, "
    "terms array<long>, lists array<int>, places array<int>"
)


def _postings(batches):
    hasher = WordHasher()
    for batch in text_slices(batches, limit=BLOCK_BYTES):
        hashes, firsts = hash_words(batch.column("text"), ALPHANUMERIC, hasher)
        counts = np.diff(firsts)
        starts = firsts[:-1] + GAP * np.arange(len(counts))
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        lists = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.zeros(0, np.int64)
        places = (np.arange(len(hashes)) + np.repeat(GAP * np.arange(len(counts)), counts))[order]
        columns = [
            batch.column("doc_id"),
            pa.array(counts.astype(np.int32)),
            pa.array(starts.astype(np.int32)),
            pa.array(ranked[lists].view(np.int64)),
            pa.array(np.append(lists, len(ranked)).astype(np.int32)),
            pa.array(places.astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays([list_array(c, np.array([0, len(c)])) for c in columns], [f.split()[0] for f in INDEX.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """Positional index of ``docs`` (``doc_id``, ``text``), stored in the shared folder; one row per block of documents."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return saved(rows.mapInArrow(_postings, INDEX), "phrase-index", large_rows=True)


class Phrases:
    """Windows of the test items, as rows of word numbers."""

    def __init__(self, items: pa.Table, window: int):
        words = [np.array(x, np.int64).view(np.uint64) for x in items.column("words").to_pylist()]
        self.items = items.column("item_id").to_pylist()
        self.terms, numbers = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_inverse=True)
        rows, sizes, owners, at = [], [], [], 0
        for item, own in enumerate(words):
            size = min(window, len(own))
            first = at + np.arange(len(own) - size + 1 if size else 0)
            # A shorter item's row repeats its last word, so that all rows have the same width.
            rows.append(first[:, None] + np.minimum(np.arange(window), max(size - 1, 0)))
            sizes.append(np.full(len(first), size))
            owners.append(np.full(len(first), item))
            at += len(own)
        self.windows = numbers[np.concatenate(rows)] if at else np.zeros((0, window), np.int64)
        self.sizes, self.owners = np.concatenate([*sizes, np.zeros(0, np.int64)]), np.concatenate([*owners, np.zeros(0, np.int64)])

    def search(self, terms, lists, places, near):
        """(window, its exact places, places of its rarest word with all the others near) for each window found in a block."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        found = terms[at] == self.terms
        counts = np.where(found, lists[at + 1] - lists[at], 0)[self.windows]
        for w in np.flatnonzero(counts.min(axis=1) > 0):
            size = self.sizes[w]
            order = np.argsort(counts[w, :size], kind="stable")
            posting = [places[lists[k] : lists[k + 1]] for k in at[self.windows[w, order]]]
            exact = posting[0] - order[0]
            close = posting[0] if near else posting[0][:0]
            for offset, other in zip(order[1:], posting[1:]):
                if len(exact):
                    wanted = exact + offset
                    exact = exact[other[np.minimum(np.searchsorted(other, wanted), len(other) - 1)] == wanted]
                if len(close):
                    gap = other[np.minimum(np.searchsorted(other, close - near), len(other) - 1)] - close
                    close = close[np.abs(gap) <= near]
                if not len(exact) and not len(close):
                    break
            if len(exact) or len(close):
                yield w, exact, close


def _search(items, window, near):
    def search(batches):
        own = Phrases(items.value, window)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, counts, starts, terms, lists, places = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in range(6))
                doc_ids = batch.column(0)[row].values
                hits = [np.zeros(0, np.int64)]
                pairs, close_pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                if len(terms) and len(own.windows):
                    for w, exact, close in own.search(terms.view(np.uint64), lists, places, near):
                        hits.append((exact[:, None] + np.arange(own.sizes[w])).ravel())
                        for at, kept in ((exact, pairs), (close, close_pairs)):
                            kept.append((np.searchsorted(starts, at, side="right") - 1) * len(own.items) + own.owners[w])
                hit = np.unique(np.concatenate(hits))
                owner = np.searchsorted(starts, hit, side="right") - 1
                columns = [doc_ids, pa.array(counts), list_array(pa.array((hit - starts[owner]).astype(np.int32)), np.searchsorted(owner, np.arange(len(counts) + 1)))]
                for kept in (pairs, close_pairs):
                    pair = np.unique(np.concatenate(kept))
                    columns.append(list_array(pa.array([own.items[i] for i in pair % max(1, len(own.items))], pa.string()), np.searchsorted(pair, np.arange(len(counts) + 1) * len(own.items))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "hits", "items", "near_items"])

    return search


def _item_words(batches):
    hasher = WordHasher()
    for batch in text_slices(batches):
        hashes, firsts = hash_words(batch.column("text"), ALPHANUMERIC, hasher)
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), list_array(pa.array(hashes.view(np.int64)), firsts)], ["item_id", "words"])


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, near: int = 2 * WINDOW) -> DataFrame:
    """Where the windows of ``items`` (``item_id``, ``text``) occur in the indexed documents.

    A window is ``window`` consecutive words of an item, or all words of a shorter one; words
    are runs of letters, digits and non-ASCII characters, ASCII letters in lower case. Returns
    one row per document, in no order: ``doc_id``, ``n_words``, ``hits`` (numbers of the words
    inside any exact occurrence, from 0), ``items`` (ids, as strings, of the items they belong
    to) and ``near_items`` (items with a window all of whose words stand at most ``near`` words
    from its rarest one, in any order; 0 turns this off). Null or empty texts have no words
    and match nothing. Items are sent to the executors in portions of bounded size; each
    further portion reads the index once more.
    """
    if not 0 < window <= GAP or not 0 <= near <= GAP // 2:
        raise ValueError(f"window must be in 1..{GAP} and near in 0..{GAP // 2}")
    spark = index.sparkSession
    words = saved(
        items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(_item_words, "item_id string, words array<long>"),
        "phrases",
    ).where(F.size("words") > 0)
    portions = max(1, -(-(words.agg(F.sum(F.size("words"))).first()[0] or 0) // PHRASE_WORDS))
    found = None
    for portion in range(portions):
        own = words.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(portions)) == portion).toArrow()
        part = index.mapInArrow(
            _search(spark.sparkContext.broadcast(own), window, near),
            "doc_id long, n_words int, hits array<int>, items array<string>, near_items array<string>",
        )
        if portions > 1:
            part = part.withColumn("row_id", F.monotonically_increasing_id())
        found = part if found is None else found.unionByName(part)
    if portions == 1:
        return found.select("doc_id", "n_words", "hits", F.array_distinct("items").alias("items"), F.array_distinct("near_items").alias("near_items"))
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
    return found.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *merged).drop("row_id")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats test items: one row per row of ``docs``.

    ``n_words``, ``n_hit`` (words inside occurring windows), ``n_items``, ``items_sha256``
    (SHA-256 of the sorted item ids joined by commas), ``contaminated`` and ``n_near`` (items
    with a window whose words stand close together, exact occurrences included).
    """
    found = find_phrases(build_index(docs), items, window)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near"),
    )


def uncontaminated_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no window of ``items`` occurs."""
    # The rows' own hash stands in for their id, which may be missing or repeat.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    hit = saved(find_phrases(build_index(keyed), items, window, near=0).where(F.size("hits") > 0).select(F.col("doc_id").alias("hit")).distinct(), "contaminated")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).alias("docs")
    return rows.join(broadcast_if_small(hit).alias("found"), F.xxhash64("row.doc_id", "row.text") == F.col("found.hit"), "left_anti").select("row.*")
