"""Exact set similarity join of documents on word shingles, and the groups it forms.

Two sets with a Jaccard similarity of at least t share at least t times the larger set. So
if every set's shingles are put in one fixed order, two similar sets have k common shingles
among the first ``n - ceil(t * n) + k`` of each (n: the set's size). The join is size-aware:

- Small sets list every pair of their first shingles (k = 2). Two small sets are compared
  only if they share a pair, which unrelated sets hardly ever do.
- Large sets, for which pairs would be too many, scan inverted lists of single shingles
  (k = 1); small sets within reach of a large one stand in those lists too.

The boundary between the two is where the estimated cost of both parts is least. Rare
shingles come first in the order, so long lists are avoided; the order only affects speed.

A pair is compared only where the shingles that stand before the first shared ones leave
room for enough others. Equal sets count as one. In each list every set is first compared
with the one whose shingles are the most common, as the original of a group of edited copies
is; that is linear in the list's length and joins up most of such a group. Pairs that are
still in different groups are then compared as well, so the components are those of the full
join. Before two whole sets are brought together for that, a bitmap of each is: every shingle
flips one bit, so bitmaps that differ in more bits than similar sets may in shingles rule the
pair out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanmart.llm.components import connected_components
from chanmart.llm.storage import discard, matching_rows, saved
from chanmart.llm.words import NOT_SPACE, WordHasher, hash_words, list_array, mix, text_slices
from chanmart.session import broadcast_if_small

SHINGLE = 5
PERCENT = 80
#: Shingles known to be frequent, at most. They come last in the order; any number gives the same result.
FREQUENT = 200_000
#: Documents of one partition that must share a shingle for it to be counted as frequent.
LOCALLY_FREQUENT = 4
#: Documents that must share a shingle for its list to be aggregated before it is joined, rather than read by one task.
LONG_LIST = 10_000

_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, hasher: WordHasher, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted within the text, and where each text's begin.

    A text of fewer words than ``size`` has one shingle of all its words; without words it has none.
    """
    words, firsts = hash_words(texts, NOT_SPACE, hasher)
    counts = np.diff(firsts)
    total = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        total[: len(words) - k] += words[k:] * _PLACE[k]
    row = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(words)) + size <= firsts[1:][row]
    for r in np.flatnonzero((counts > 0) & (counts < size)):
        total[firsts[r]] = (words[firsts[r] : firsts[r + 1]] * _PLACE[: counts[r]]).sum(dtype=np.uint64) + np.uint64(counts[r])
        whole[firsts[r]] = True
    shingles, row = mix(total[whole]), row[whole]
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _shared_shingles(size):
    def shared(batches):
        """Shingles that several documents of this partition have, with their number."""
        hasher, seen, counts, fresh = WordHasher(), np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged():
            # Only the new shingles are sorted; the many seen before are copied once.
            values, times = np.unique(np.concatenate([seen[:0], *fresh]), return_counts=True)
            at = np.searchsorted(seen, values)
            known = seen[np.minimum(at, len(seen) - 1)] == values if len(seen) else np.zeros(len(values), bool)
            counts[at[known]] += times[known]
            return np.insert(seen, at[~known], values[~known]), np.insert(counts, at[~known], times[~known])

        def rows():
            often = counts >= LOCALLY_FREQUENT
            return pa.RecordBatch.from_arrays([pa.array(seen[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in text_slices(batches):
            fresh.append(shingle_sets(batch.column("text"), hasher, size)[0])
            if sum(map(len, fresh)) > 300_000:
                seen, counts = merged()
                fresh.clear()
                if len(seen) > 3_000_000:
                    yield rows()
                    seen, counts = seen[:0], counts[:0]
        seen, counts = merged()
        yield rows()

    return shared


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to FREQUENT of the most frequent shingles with their counts, the most frequent last."""
    counted = saved(docs.mapInArrow(_shared_shingles(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "frequent-shingles")
    # Counts repeat a lot, so a table of how many shingles have each count is small.
    steps = counted.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).collect()
    room, least = FREQUENT, None
    for step in steps:
        room -= step["count"]
        if room < 0:
            break
        least = step["step"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    top = counted.where(F.floor(F.log2("n") * 16) >= least).toArrow()
    values, n = top.column("shingle").to_numpy(), top.column("n").to_numpy()
    order = np.lexsort((values, n))
    return values[order].view(np.uint64), n[order]


def least_shared(n, percent):
    """Smallest possible intersection of a set of n with a similar one."""
    return -(-n * percent // 100)


def bitmaps(shingles: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    """For each set a bitmap as 64-bit numbers, of which every shingle flips one bit.

    A bitmap has the next power of two of at least two bits a shingle. Bits are dealt so that
    the exclusive or of its halves is the set's bitmap of half the size.
    """
    n = np.diff(firsts)
    width = 1 << np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(width)))
    row = np.repeat(np.arange(len(n)), n)
    flipped, times = np.unique(bounds[row] * 64 + (shingles & (width[row] * 64 - 1).astype(np.uint64)).astype(np.int64), return_counts=True)
    flipped = flipped[times % 2 == 1]
    bits = np.zeros(bounds[-1] * 8, np.uint8)
    np.bitwise_or.at(bits, flipped >> 3, (1 << (flipped & 7)).astype(np.uint8))
    return list_array(pa.array(bits.view(np.int64)), bounds)


def _heads(frequent, size, percent):
    def heads(batches):
        ranked, counts = frequent.value
        counts = np.concatenate(([1], counts))
        by_value = np.argsort(ranked)
        hasher = WordHasher()
        for batch in text_slices(batches):
            shingles, firsts = shingle_sets(batch.column("text"), hasher, size)
            n = np.diff(firsts)
            row = np.repeat(np.arange(len(n)), n)
            rank = np.zeros(len(shingles), np.int64)
            if len(ranked):
                at = by_value[np.minimum(np.searchsorted(ranked, shingles, sorter=by_value), len(ranked) - 1)]
                rank = np.where(ranked[at] == shingles, at + 1, 0)
            order = np.lexsort((rank, row))  # ties keep the order of the hashes
            length = np.minimum(n, n - least_shared(n, percent) + 2)
            head = order[np.arange(len(row)) - firsts[row] < length[row]]
            owner = np.repeat(np.arange(len(n)), length)
            digests = []
            for salt in (1, 2):
                total = np.zeros(len(shingles) + 1, np.uint64)
                np.cumsum(mix(shingles + np.uint64(salt)), out=total[1:])
                digests.append(pa.array((total[firsts[1:]] - total[firsts[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(n.astype(np.int32)),
                    *digests,
                    list_array(pa.array(shingles[head].view(np.int64)), np.concatenate(([0], np.cumsum(length)))),
                    pa.array(np.bincount(owner, counts[rank[head]] < LONG_LIST, len(n)).astype(np.int32)),
                    pa.array(np.bincount(owner, counts[rank[head]], len(n)) / np.maximum(length, 1)),
                    pa.array(np.bincount(row, counts[rank], len(n)) / np.maximum(n, 1)),
                    bitmaps(shingles, firsts),
                ],
                ["doc_id", "text_key", "n", "key1", "key2", "head", "rare", "met", "common", "bits"],
            )

    return heads


def _sets(size):
    def sets(batches):
        hasher = WordHasher()
        for batch in text_slices(batches):
            shingles, firsts = shingle_sets(batch.column("text"), hasher, size)
            sets = list_array(pa.array(shingles.view(np.int64)), firsts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("set_id", "is_a", "not_b")), sets], ["set_id", "is_a", "not_b", "shingles"])

    return sets


def boundary_by_cost(sizes: list[tuple[int, int, float]], percent: int) -> int:
    """The largest set size for which pairs of shingles cost less than inverted lists.

    ``sizes`` has (size, number of sets, mean list length met by a set's single shingles). A
    small set costs one row per pair; a large one a row per shingle and the sets met in its lists.
    """
    best, least, top = 0, None, max((n for n, *_ in sizes), default=0)
    for boundary in [0, *range(4, min(top, 400) + 1, 4)]:
        cost = 0.0
        for n, sets, met in sizes:
            k = n - least_shared(n, percent)
            if n <= boundary:
                cost += sets * (k + 2) * (k + 1) / 2
            if n * 100 > boundary * percent:
                cost += sets * (k + 1) * (1 + met)
        if least is None or cost < least:
            best, least = boundary, cost
    return best


def _similar(docs: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole sets are similar."""
    roles = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("set_id"), F.lit(1).alias("left")), F.struct(F.col("b").alias("set_id"), F.lit(0).alias("left")))).alias("x"))
    roles = roles.groupBy("x.set_id").agg(F.max("x.left").alias("is_a"), F.min("x.left").alias("not_b"))
    wanted = saved(roles.join(classes.select("set_id", "source.*"), "set_id"), "wanted-sets")
    texts = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(0))).join(broadcast_if_small(wanted), ["doc_id", "text_key"])
    sets = saved(texts.select("set_id", "is_a", "not_b", "text").mapInArrow(_sets(size), "set_id long, is_a int, not_b int, shingles array<long>"), "shingle-sets")
    left = sets.where("is_a = 1").select(F.col("set_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.where("not_b = 0").select(F.col("set_id").alias("b"), F.col("shingles").alias("b_set"))
    met = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))
    together = F.size("a_set") + F.size("b_set") - F.col("shared")
    similar = saved(met.where(F.col("shared") * 100 >= together * percent).select("a", "b").distinct(), "similar-pairs")
    discard(wanted, sets)
    return similar


def _possible(classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that their bitmaps do not rule out."""
    a, b = (classes.select(F.col("set_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("bits").alias(f"{x}_bits")) for x in "ab")

    def halved(bits, other):
        # Similar sets are close in size, so one bitmap is at most twice as long as the other.
        half = F.size(other)
        folded = F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > half, folded).otherwise(F.col(bits))

    differ = F.aggregate(F.zip_with(halved("a_bits", "b_bits"), halved("b_bits", "a_bits"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    # Of sets that share s of their shingles, all but 2 s are in one only; s is least at the threshold.
    both = F.col("a_n") + F.col("b_n")
    most = both - 2 * F.ceil(both * percent / (100 + percent) - 1e-9)
    return pairs.join(a, "a").join(b, "b").where(F.coalesce(differ <= most, F.lit(True))).select("a", "b")


def _postings(classes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """The lists each set stands in: ``key``; ``long_list``, whether all shingles of the key are
    in LONG_LIST documents or more; ``skipped``, how many of the set's shingles are not shared if the key's are the first that are."""
    rare = F.col("rare")

    def entry(key, last, skipped):
        return F.struct(key.alias("key"), (last >= rare).alias("long_list"), skipped.cast("int").alias("skipped"))

    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("head") - 1),
            lambda i: F.transform(F.slice("head", i + 1, F.size("head")), lambda x, j: entry(F.xxhash64(F.get("head", i - 1), x), i - 1, i + j - 1)),
        )
    )
    singles = F.transform(F.slice("head", 1, F.greatest(F.size("head") - 1, F.lit(1))), lambda x, i: entry(x, i, i))
    nothing = F.slice(singles, 1, 0)
    small = (F.col("n") <= boundary) & (F.size("head") > 1)
    lists = F.concat(F.when(small, pairs).otherwise(nothing), F.when(F.col("n") * 100 > boundary * percent, singles).otherwise(nothing))
    return classes.select("set_id", "n", "common", F.explode(lists).alias("list")).select("set_id", "n", "common", "list.*")


def _room(a_n, a_skipped, b_n, b_skipped, percent):
    """Whether two sets can still share enough, given how many shingles of each are not shared."""
    least = F.ceil((a_n + b_n) * percent / (100 + percent) - 1e-9)
    return F.least(a_n - a_skipped, b_n - b_skipped) >= least


def similar_sets(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs of similar ``classes``."""
    sizes = classes.groupBy("n").agg(F.count("*"), F.avg("met")).collect()
    postings = _postings(classes, boundary_by_cost([tuple(x) for x in sizes], percent), percent)

    # Long lists are aggregated before they are joined back, so that none lands in one task.
    by_key = Window.partitionBy("key")
    leader = F.max(F.struct("common", "set_id", "n", "skipped"))
    short = postings.where("not long_list").withColumns({"leader": leader.over(by_key), "sets": F.count("*").over(by_key)})
    long = postings.where("long_list")
    long = long.join(long.groupBy("key").agg(leader.alias("leader"), F.count("*").alias("sets")), "key")
    shared = short.where("sets > 1").unionByName(long.where("sets > 1").select(short.columns)).drop("common", "long_list", "sets")
    shared = saved(shared, "shared-lists")

    led = shared.where(F.col("set_id") != F.col("leader.set_id")).where(_room(F.col("n"), F.col("skipped"), F.col("leader.n"), F.col("leader.skipped"), percent))
    pairs = led.select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    pairs = saved(_possible(classes, pairs, percent), "led-pairs")
    links = _similar(docs, classes, pairs, size, percent)

    # Of two sets in different groups, one at least is outside the group of the list's leader.
    group = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("own"))
    led_by = group.select(F.col("set_id").alias("leader_id"), F.col("own").alias("led"))
    members = (
        shared.withColumn("leader_id", F.col("leader.set_id"))
        .where("set_id <> leader_id")
        .join(group, "set_id", "left")
        .join(led_by, "leader_id", "left")
        .select("key", "set_id", "n", "skipped", F.coalesce("own", "set_id").alias("own"), F.coalesce("led", "leader_id").alias("led"))
        .where((F.col("n") - F.col("skipped")) * 100 >= F.col("n") * percent)
    )
    members = saved(members, "list-members")
    discard(shared, pairs)
    a, b = members.where("own <> led").alias("a"), members.alias("b")
    once = (F.col("b.own") == F.col("b.led")) | (F.col("a.set_id") < F.col("b.set_id"))
    rest = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.own") != F.col("b.own")) & once & _room(*(F.col(f"{x}.{c}") for x in "ab" for c in ("n", "skipped")), percent))
    rest = rest.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()
    rest = saved(_possible(classes, rest, percent), "rest-pairs")
    links = links.unionByName(_similar(docs, classes, rest, size, percent))
    discard(members, rest)
    return links


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group the documents that links of at least ``percent`` % Jaccard similarity connect.

    ``docs`` needs ``doc_id`` and ``text``. Words are separated by white space, ASCII letters in
    lower case; a document's set holds its distinct shingles of ``size`` words, or all its words
    as one if it has fewer. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` that links lead to; null if no linked row has one),
    ``group_id`` (unique to the group) and ``text_key`` (hash of the text). Null texts and texts without words have no shingles and link with
    nothing. Rows that repeat a ``doc_id`` are compared like any other rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))
    schema = "doc_id long, text_key long, n int, key1 long, key2 long, head array<long>, rare int, met double, common double, bits array<long>"
    heads = saved(docs.mapInArrow(_heads(frequent, size, percent), schema).withColumn("row_id", F.monotonically_increasing_id()), "shingle-heads")

    same_set = ["n", "key1", "key2"]
    classes = (
        heads.where("n > 0")
        .groupBy(same_set)
        .agg(
            F.min("row_id").alias("set_id"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_key")).alias("source"),
            *(F.first(c).alias(c) for c in ("head", "rare", "met", "common", "bits")),
        )
    )
    classes = saved(classes, "shingle-classes")
    rows = saved(heads.select("row_id", "doc_id", "text_key", *same_set), "shingle-rows")
    discard(heads)
    groups = connected_components(similar_sets(docs, classes, size, percent)).withColumnRenamed("node", "set_id")
    named = classes.select(*same_set, "set_id", "least_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = saved(named.join(lowest, "component").select(*same_set, "component", "component_id"), "shingle-groups")
    discard(classes)
    return (
        rows.join(named, same_set, "left")
        .select(
            "doc_id",
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
            F.coalesce("component", "row_id").alias("group_id"),
            "text_key",
        )
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one of each group: the smallest ``doc_id`` stays."""
    rows = similar_groups(docs).groupBy("group_id", "doc_id", "text_key").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "n")).alias("first")
    first = saved(rows.groupBy("group_id").agg(first).select("first.*"), "first-documents")
    kept = matching_rows(docs, first.where("n = 1"), "semi")
    repeated = first.where("n > 1")
    if repeated.isEmpty():
        return kept
    return kept.union(matching_rows(docs, repeated, "semi").dropDuplicates(["doc_id", "text"]))
