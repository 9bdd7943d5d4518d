"""Log probabilities of documents from a hashed maximum-entropy language model.

The softmax is factored over classes: the model predicts the next word's class from the words
before it, and a class gives its words their smoothed shares. The most frequent words are
classes of their own; the others fall into classes by their endings, which differ between
languages and kinds of text. Features of a context are the last word's class, the class of
the word before it (a skip feature) and both together (an n-gram feature), hashed into a
table of weight rows. As they depend on two classes only, the whole corpus is first counted
into at most CLASSES^2 contexts; gradients are then summed over those counts in parallel, so
every update covers every training document.

Word counts are exact at any vocabulary size: those of the most frequent words travel to the
documents, the others meet the documents' remaining words in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.quality_model import held_out, sums
from chanmart.llm.storage import saved
from chanmart.llm.words import LOWER, NOT_SPACE, WordHasher, find_words, list_array, mix, text_bytes, text_slices

CLASSES = 128
#: Classes that hold a single frequent word; the first stands for the end of a text.
SINGLE = 48
#: Frequent words whose counts are sent to all executors, at most.
FREQUENT = 100_000
FOLDS = 10
SMOOTHING = 0.1
BITS = 13
UPDATES = 24
RATE = 0.5
#: Pull of every weight to 0, in counts; it matters where a context is rare.
PRIOR = 2.0
#: The hash that stands for the end of a text.
END = np.uint64(1)


def read_words(texts: pa.Array, hasher: WordHasher):
    """Hashes and ending classes of each text's words followed by its end, and where each text's begin."""
    data, bounds = text_bytes(texts)
    starts, ends, firsts = find_words(data, bounds, NOT_SPACE)
    data = LOWER[data]
    closed = np.isin(data[ends - 1], np.frombuffer(b".,;:!?", np.uint8)) & (ends - starts > 1)
    last = ends - 1 - closed
    before = np.where(last > starts, data[np.maximum(last - 1, 0)] if len(data) else 0, 0)
    ending = data[last].astype(np.uint64) | before.astype(np.uint64) << np.uint64(8) | closed.astype(np.uint64) << np.uint64(16)
    n = np.diff(firsts)
    at = np.arange(len(starts)) + np.repeat(np.arange(len(n)), n)
    hashes, classes = np.full(len(starts) + len(n), END), np.zeros(len(starts) + len(n), np.int64)
    hashes[at] = hasher(data, starts, ends)
    classes[at] = SINGLE + mix(ending + np.uint64(1)) % np.uint64(CLASSES - SINGLE)
    return hashes, classes, firsts + np.arange(len(n) + 1)


def tallied(keys: np.ndarray, *others: np.ndarray, weights: np.ndarray | None = None):
    """Distinct keys with the sums of their weights and one value each of ``others``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys))) if weights is None else sums(weights[order], np.append(first, len(keys)))
    return keys[first], counts, *(x[order][first] for x in others)


def _count(batches):
    """Word counts of a partition, in portions of bounded size."""
    hasher, held = WordHasher(), []

    def merged():
        hashes, counts, classes = (np.concatenate(x) for x in zip(*held))
        return tallied(hashes, classes, weights=counts)

    def rows(hashes, counts, classes):
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(counts)], ["word", "ending", "n"])

    for batch in text_slices(batches):
        hashes, classes, _ = read_words(batch.column("text"), hasher)
        held.append(tallied(hashes, classes))
        if sum(len(x[0]) for x in held) > 2_000_000:
            held = [merged()]
            if len(held[0][0]) > 1_000_000:
                yield rows(*held.pop())
    if held:
        yield rows(*merged())


class Vocabulary:
    """Counts of the frequent words, and the single-word classes among them."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order].astype(np.float64)
        top = words[np.lexsort((words, -counts))]
        top = np.concatenate(([END], top[top != END][: SINGLE - 1]))
        self.single = np.full(len(words) + 1, -1)
        for number, word in enumerate(top):
            at = np.searchsorted(self.words, word)
            if at < len(words) and self.words[at] == word:
                self.single[at] = number

    def find(self, hashes: np.ndarray, classes: np.ndarray):
        """Places among the frequent words (their number if not among them), and the final classes."""
        at = np.searchsorted(self.words, hashes)
        known = np.append(self.words, np.uint64(0))[at] == hashes
        at = np.where(known & (at < len(self.words)), at, len(self.words))
        return at, np.where(self.single[at] >= 0, self.single[at], classes)


def contexts(classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Number of the two classes before each word; before a text stands its end's class."""
    last, skipped = np.zeros_like(classes), np.zeros_like(classes)
    last[1:], skipped[2:] = classes[:-1], classes[:-2]
    starts = firsts[:-1]
    last[starts] = skipped[starts] = 0
    second = starts[np.diff(firsts) > 1] + 1
    skipped[second] = 0
    return last * CLASSES + skipped


def _pairs(frequent):
    def pairs(batches):
        vocabulary, hasher, seen = Vocabulary(*frequent.value), WordHasher(), np.zeros(CLASSES**3, np.int32)
        for batch in text_slices(batches):
            hashes, classes, firsts = read_words(batch.column("text"), hasher)
            _, classes = vocabulary.find(hashes, classes)
            keys, counts = tallied(contexts(classes, firsts) * CLASSES + classes)
            seen[keys] += counts.astype(np.int32)
        keys = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array((keys // CLASSES).astype(np.int32)), pa.array((keys % CLASSES).astype(np.int32)), pa.array(seen[keys].astype(np.int64))], ["context", "class", "n"])

    return pairs


def features(context: np.ndarray) -> np.ndarray:
    """Weight rows of each context's three features."""
    last, skipped = context // CLASSES, context % CLASSES
    names = np.stack((last, CLASSES + skipped, 2 * CLASSES + context), axis=1).astype(np.uint64)
    return (mix(names + np.uint64(1)) >> np.uint64(64 - BITS)).astype(np.int64)


def probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Class probabilities in each context; the last weight row is the bias."""
    logits = weights[features(context)].sum(axis=1) + weights[-1]
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def _gradient(weights):
    def gradient(batches):
        own, total = weights.value, np.zeros(weights.value.shape)
        for batch in batches:
            context, seen = batch.column("context").to_numpy(), np.zeros((batch.num_rows, CLASSES))
            lengths = batch.column("classes").value_lengths().to_numpy()
            seen[np.repeat(np.arange(len(lengths)), lengths), batch.column("classes").flatten().to_numpy()] = batch.column("counts").flatten().to_numpy()
            error = probabilities(own, context) * seen.sum(axis=1, keepdims=True) - seen
            for column in features(context).T:
                np.add.at(total, column, error)
            total[-1] += error.sum(axis=0)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), list_array(pa.array(total[used].ravel()), np.arange(len(used) + 1) * CLASSES)], ["row", "gradient"])

    return gradient


def fit(counted: DataFrame) -> np.ndarray:
    """Weights after UPDATES AdaGrad steps over all counted contexts (``context``, ``class``, ``n``)."""
    spark = counted.sparkSession
    table = saved(counted.groupBy("context").agg(F.collect_list("class").alias("classes"), F.collect_list("n").alias("counts")), "contexts")
    shares = np.full(CLASSES, 0.5)
    for number, n in counted.groupBy("class").agg(F.sum("n")).collect():
        shares[number] += n
    total = shares.sum()
    weights, grown = np.zeros(((1 << BITS) + 1, CLASSES)), np.full(((1 << BITS) + 1, CLASSES), 1e-12)
    weights[-1] = np.log(shares / total)
    usual = weights.copy()
    for _ in range(UPDATES):
        sent = spark.sparkContext.broadcast(weights.copy())
        # At most CLASSES^2 rows in a few tasks, so the partial gradients have a fixed size.
        parts = table.coalesce(4).mapInArrow(_gradient(sent), "row long, gradient array<double>").toArrow().combine_chunks()
        step = PRIOR * (weights - usual) / total
        if len(parts):
            np.add.at(step, parts.column("row").to_numpy(), parts.column("gradient").combine_chunks().flatten().to_numpy().reshape(-1, CLASSES) / total)
        grown += step * step
        weights -= RATE * step / np.sqrt(grown)
        sent.destroy()
    return weights


def _score(frequent, model):
    def score(batches):
        vocabulary, hasher = Vocabulary(*frequent.value), WordHasher()
        weights, sizes = model.value
        table = np.log10(probabilities(weights, np.arange(CLASSES**2))) - np.log10(sizes)
        logs = np.append(np.log10(vocabulary.counts + SMOOTHING), 0.0)
        for batch in text_slices(batches):
            hashes, classes, firsts = read_words(batch.column("text"), hasher)
            at, classes = vocabulary.find(hashes, classes)
            rare = at == len(vocabulary.words)
            row = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
            order = np.lexsort((hashes[rare], row[rare]))
            words, owner = hashes[rare][order], row[rare][order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            bounds = np.searchsorted(owner[first], np.arange(batch.num_rows + 1))
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(firsts)),
                pa.array(sums((~rare).astype(np.int64), firsts)),
                pa.array(sums(logs[at], firsts)),
                pa.array(sums(table[contexts(classes, firsts), classes], firsts)),
                list_array(pa.array(words[first].view(np.int64)), bounds),
                list_array(pa.array(np.diff(np.append(first, len(words))).astype(np.int32)), bounds),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_frequent", "log_frequent", "log_classes", "rare", "times"])

    return score


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every document (``doc_id``, ``text``), learned from nine tenths of them.

    Words are separated by white space, ASCII letters in lower case; the end of a text counts as a
    token. Returns one row per input row: ``doc_id``, ``held_out`` (not learned from),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by smoothed
    word frequency alone) and ``score`` (by the model). Null texts count as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    training = rows.where(~held_out("doc_id", FOLDS)).select("text")
    counts = training.mapInArrow(_count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
    counts = saved(counts, "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # Many words share a count, so the table of how many words have each count is small.
    step = F.floor(F.log2("n") * 16)
    room, least = FREQUENT, None
    for number, words in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= words
        if room < 0:
            break
        least = number
    frequent = counts.where(step >= (1 << 40 if least is None else least)).select("word", "ending", "n").toArrow()
    words, n = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    sent = spark.sparkContext.broadcast((words, n))
    weights = fit(saved(training.mapInArrow(_pairs(sent), "context int, class int, n long").groupBy("context", "class").agg(F.sum("n").alias("n")), "class-counts"))

    # Smoothed size of each class; one unseen word is part of every class.
    sizes = np.full(CLASSES, SMOOTHING)
    for number, size in counts.groupBy("ending").agg(F.sum(F.col("n") + SMOOTHING)).collect():
        sizes[number] += size
    vocabulary = Vocabulary(words, n)
    _, final = vocabulary.find(words, frequent.column("ending").to_numpy())
    for own, ending, count in zip(final, frequent.column("ending").to_numpy(), n):
        if own != ending:
            sizes[ending] -= count + SMOOTHING
            sizes[own] += count + SMOOTHING
    model = spark.sparkContext.broadcast((weights, np.maximum(sizes, SMOOTHING)))

    schema = "doc_id long, n_tokens long, n_frequent long, log_frequent double, log_classes double, rare array<long>, times array<int>"
    scored = saved(rows.mapInArrow(_score(sent, model), schema).withColumn("row_id", F.monotonically_increasing_id()), "word-scores")
    others = scored.select("row_id", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row_id", F.col("x.rare").alias("word"), "x.times")
    seen = counts.where(step < least).select("word", "n") if least is not None else counts.select("word", "n")
    times = F.col("times")
    # Words that training never saw need no join partner: their count is 0.
    others = others.join(seen, "word").groupBy("row_id").agg(
        F.sum(times).alias("n_rare"), F.sum(times * F.log10(F.col("n") + SMOOTHING)).alias("log_rare")
    )
    n_rare = F.coalesce("n_rare", F.lit(0))
    logs = F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0)) + (F.col("n_tokens") - F.col("n_frequent") - n_rare) * F.lit(float(np.log10(SMOOTHING)))
    return scored.drop("rare", "times").join(others, "row_id", "left").select(
        "doc_id",
        held_out("doc_id", FOLDS).alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + n_rare).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (logs + F.col("log_classes")).alias("score"),
    )
