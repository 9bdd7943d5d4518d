"""Document rates that mix a corpus to target token shares of its domains.

Which domain a document belongs to is known for labelled documents only, so membership is soft:
a softmax classifier fitted on the labels gives every document a probability for each domain.
Each document then gets a non-negative rate, the number of times it should appear. The rates
make the expected tokens of every domain meet their targets as closely as possible (least
squares) while staying near one common rate. They are found by projected gradient steps. A
step needs one number per domain from the whole corpus, so documents stay where they are and
each task replays the steps' few numbers for its own documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.features import Sample, labelled_sample, text_features
from chanmart.llm.quality_model import sums
from chanmart.llm.storage import matching_rows, saved
from chanmart.llm.words import WordHasher, list_array, text_slices

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 12_000
BITS = 20
STEPS = 40
#: Weight of staying near the common rate against meeting the targets.
CLOSENESS = 0.003


class DomainClassifier:
    """Softmax over domains from hashed words and structure measures."""

    def __init__(self, words, measures, mean, spread):
        self.words, self.measures, self.mean, self.spread = words, measures, mean, spread

    def posteriors(self, measures, buckets, firsts):
        z = np.clip((measures - self.mean) / self.spread, -5, 5)
        logits = sums(self.words[buckets], firsts) + z @ self.measures[:-1] + self.measures[-1]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    @classmethod
    def fit(cls, sample: Sample, domains: int, epochs: int = 15, batch: int = 64, rate: float = 0.15, decay: float = 2e-5):
        """AdaGrad steps on the log loss over small batches, in a fixed random order."""
        random, n = np.random.default_rng(11), len(sample.labels)
        mean = sample.measures.mean(axis=0) if n else np.zeros(sample.measures.shape[1])
        spread = sample.measures.std(axis=0) + 1e-6 if n else np.ones(sample.measures.shape[1])
        model = cls(np.zeros((1 << BITS, domains), np.float32), np.zeros((len(mean) + 1, domains)), mean, spread)
        grown, grown_measures = np.full(model.words.shape, 1e-3, np.float32), np.full(model.measures.shape, 1e-3)
        for _ in range(epochs):
            shuffled = random.permutation(n)
            for start in range(0, n, batch):
                rows = shuffled[start : start + batch]
                lengths = sample.firsts[rows + 1] - sample.firsts[rows]
                firsts = np.concatenate(([0], np.cumsum(lengths)))
                buckets = sample.buckets[np.arange(firsts[-1]) + np.repeat(sample.firsts[rows] - firsts[:-1], lengths)]
                error = model.posteriors(sample.measures[rows], buckets, firsts)
                error[np.arange(len(rows)), sample.labels[rows]] -= 1
                used, inverse = np.unique(buckets, return_inverse=True)
                spread_out = np.repeat(error, lengths, axis=0) / len(rows)
                step = np.stack([np.bincount(inverse, spread_out[:, k], len(used)) for k in range(domains)], axis=1) + decay * model.words[used]
                grown[used] += step * step
                model.words[used] -= rate * step / np.sqrt(grown[used])
                z = np.column_stack((np.clip((sample.measures[rows] - mean) / spread, -5, 5), np.ones(len(rows))))
                step = z.T @ error / len(rows)
                grown_measures += step * step
                model.measures -= rate * step / np.sqrt(grown_measures)
        return model


def _posteriors(parts):
    def posteriors(batches):
        model, hasher = DomainClassifier(*parts.value), WordHasher()
        for batch in text_slices(batches):
            measures, buckets, _, firsts = text_features(batch.column("text"), hasher, BITS)
            chances = model.posteriors(measures, buckets, firsts)
            tokens = np.rint(np.expm1(measures[:, 0])).astype(np.int64)
            lists = list_array(pa.array(chances.astype(np.float64).ravel()), np.arange(len(chances) + 1) * chances.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(tokens), lists], ["doc_id", "text_key", "n_tokens", "posteriors"])

    return posteriors


def least_rates(posteriors: np.ndarray, whole: np.ndarray | None) -> np.ndarray:
    """1 for documents at least as likely in a domain of the mask ``whole`` as in any other, else 0."""
    if whole is None:
        return np.zeros(len(posteriors))
    return (posteriors.max(axis=1, initial=0, where=whole) >= posteriors.max(axis=1, initial=0, where=~whole)).astype(float)


def rates(posteriors: np.ndarray, start: float, residuals: list[np.ndarray], whole: np.ndarray | None = None) -> np.ndarray:
    """Every document's rate after the steps whose residuals are given; never below its least rate."""
    least = least_rates(posteriors, whole)
    rate = np.maximum(least, start)
    for residual in residuals:
        rate = np.maximum(least, rate - (posteriors @ residual + CLOSENESS * (rate - start)) / (1 + CLOSENESS))
    return rate


def _expected(start, residuals, whole):
    def expected(batches):
        """Expected tokens of each domain at the current rates."""
        total = None
        for batch in batches:
            chances = batch.column("posteriors").flatten().to_numpy().reshape(batch.num_rows, -1)
            own = (rates(chances, start, residuals, whole) * batch.column("n_tokens").to_numpy()) @ chances
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["domain", "tokens"])

    return expected


def _rated(start, residuals, whole):
    def rated(batches):
        for batch in batches:
            chances = batch.column("posteriors").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates(chances, start, residuals, whole))], [*batch.schema.names, "rate"])

    return rated


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], size: float = 1.0, keep_wanted: bool = False) -> DataFrame:
    """Rates at which documents should appear for domains to have their ``targets`` as shares of all tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``domain`` (a name in
    ``targets``; other rows are ignored). The mix has ``size`` times the largest number of tokens for
    which no domain has to repeat. Returns one row per input row: ``doc_id``, ``text_key`` (hash
    of the text), ``n_tokens`` (words), ``posteriors`` (in the order of ``targets``), ``rate``, and
    ``copies``: the rate rounded up or down by a fixed hash of the document, so that copies add up
    to the rates. Null texts count as empty. Without labels, all domains are equally likely.
    With ``keep_wanted``, documents that are at least as likely in a domain with a positive target as
    in any other have a rate of 1 or more, and the other documents' rates make up for it.
    """
    names = list(targets)
    wanted = np.array([max(0.0, targets[name]) for name in names])
    if not names or not wanted.sum():
        raise ValueError("at least one domain needs a positive target")
    wanted /= wanted.sum()
    number = F.create_map(*(x for k, name in enumerate(names) for x in (F.lit(name), F.lit(k))))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.get(F.array(F.try_element_at(number, F.col("domain"))), F.lit(0)).alias("label"))
    model = DomainClassifier.fit(labelled_sample(docs, known, BITS, TRAINING_DOCUMENTS), len(names))
    spark = docs.sparkSession
    parts = spark.sparkContext.broadcast((model.words, model.measures, model.mean, model.spread))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    members = saved(rows.mapInArrow(_posteriors(parts), "doc_id long, text_key long, n_tokens long, posteriors array<double>"), "domain-members")

    whole = wanted > 0 if keep_wanted else None

    def expected(start, residuals, whole=whole):
        found = np.zeros(len(names))
        for k, tokens in members.select("n_tokens", "posteriors").mapInArrow(_expected(start, residuals, whole), "domain int, tokens double").groupBy("domain").agg(F.sum("tokens")).collect():
            found[k] = tokens
        return found

    available = expected(1.0, [], None)
    some = wanted > 0
    total = size * float((available[some] / wanted[some]).min())
    start, residuals = total / max(available.sum(), 1.0), []
    if total > 0:
        for _ in range(STEPS):
            # Scaled by what is there, so that small domains move as fast as large ones.
            residuals.append((expected(start, residuals) - total * wanted) / np.maximum(available, 1.0))
    rated = members.mapInArrow(_rated(start, residuals, whole), "doc_id long, text_key long, n_tokens long, posteriors array<double>, rate double")
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text_key"), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float], size: float = 1.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the mix takes at least once.

    None is repeated, so that a mix made after deduplication stays free of duplicates. Documents
    that most likely belong to a domain with a positive target all stay, and so does every document
    if there are no labels.
    """
    return matching_rows(docs, mixing_rates(docs, labels, targets, size, keep_wanted=True).where("copies = 0"), "anti")
