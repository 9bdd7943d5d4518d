"""A quality score for documents from a factorisation machine.

Features are the hashed words of the whole text and measures of its structure. Besides a
weight, every feature has a short vector, and two features that occur together add the
product of their vectors, so the model learns pairs (a mark that is harmless in one language's
words and junk in another's) without a weight for each pair. The sum over all pairs is taken
in linear time: half of the squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chanmart.llm.features import STRUCTURE, Sample, labelled_sample, text_features
from chanmart.llm.words import WordHasher, text_slices

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 12_000
BITS = 16
FACTORS = 6
THRESHOLD = 0.3


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; empty runs are 0."""
    out = np.zeros((len(firsts) - 1, *values.shape[1:]), values.dtype)
    some = np.flatnonzero(np.diff(firsts))
    if len(some):
        out[some] = np.add.reduceat(values, firsts[some], axis=0)
    return out


class FactorisationMachine:
    """Weights and vectors of word buckets, followed by those of the structure measures."""

    def __init__(self, bias, weights, vectors, mean, spread):
        self.bias, self.weights, self.vectors, self.mean, self.spread = bias, weights, vectors, mean, spread

    def inputs(self, measures, counts, firsts):
        """Scaled measures, and word counts scaled so that each text's have length 1."""
        x = np.log1p(counts).astype(np.float32)
        norm = np.sqrt(sums(x * x, firsts))
        return np.clip((measures - self.mean) / self.spread, -5, 5).astype(np.float32), x / np.repeat(np.maximum(norm, 1e-6), np.diff(firsts))

    def logits(self, z, buckets, x, firsts):
        dense, dense_vectors = self.weights[-len(self.mean) :], self.vectors[-len(self.mean) :]
        linear = self.bias + sums(x * self.weights[buckets], firsts) + z @ dense
        products = x[:, None] * self.vectors[buckets]
        together = sums(products, firsts) + z @ dense_vectors
        squares = sums(products * products, firsts) + (z * z) @ (dense_vectors * dense_vectors)
        return linear + 0.5 * (together * together - squares).sum(axis=1), together

    @classmethod
    def fit(cls, sample: Sample, bits: int = BITS, factors: int = FACTORS, epochs: int = 12, batch: int = 64, rate: float = 0.1, decay: float = 1e-5):
        """Minimise the log loss by AdaGrad steps over small batches, in a fixed random order."""
        random = np.random.default_rng(7)
        size = (1 << bits) + len(STRUCTURE)
        n = len(sample.labels)
        share = np.clip(sample.labels.mean() if n else 0.5, 0.01, 0.99)
        mean = sample.measures.mean(axis=0) if n else np.zeros(len(STRUCTURE))
        spread = sample.measures.std(axis=0) + 1e-6 if n else np.ones(len(STRUCTURE))
        model = cls(np.float32(np.log(share / (1 - share))), np.zeros(size, np.float32), random.normal(0, 0.01, (size, factors)).astype(np.float32), mean, spread)
        z, x = model.inputs(sample.measures, sample.counts, sample.firsts)
        grown_w, grown_v = np.full(size, 1e-2, np.float32), np.full((size, factors), 1e-2, np.float32)
        for _ in range(epochs):
            shuffled = random.permutation(n)
            for start in range(0, n, batch):
                rows = shuffled[start : start + batch]
                lengths = sample.firsts[rows + 1] - sample.firsts[rows]
                firsts = np.concatenate(([0], np.cumsum(lengths)))
                at = np.arange(firsts[-1]) + np.repeat(sample.firsts[rows] - firsts[:-1], lengths)
                buckets, own, dense = sample.buckets[at], x[at], z[rows]
                logits, together = model.logits(dense, buckets, own, firsts)
                error = ((1 / (1 + np.exp(-logits)) - sample.labels[rows]) / len(rows)).astype(np.float32)
                scaled = np.repeat(error, lengths) * own
                used, inverse = np.unique(buckets, return_inverse=True)
                toward = scaled[:, None] * (np.repeat(together, lengths, axis=0) - own[:, None] * model.vectors[buckets])
                step_v = np.stack([np.bincount(inverse, toward[:, f], len(used)) for f in range(factors)], axis=1)
                tail = np.arange(size - len(STRUCTURE), size)
                own_v = model.vectors[tail]
                step_v = np.concatenate((step_v, dense.T @ (error[:, None] * together) - ((dense * dense).T @ error)[:, None] * own_v))
                step_w = np.concatenate((np.bincount(inverse, scaled, len(used)), dense.T @ error))
                index = np.concatenate((used, tail))
                for values, grown, step in ((model.weights, grown_w, step_w), (model.vectors, grown_v, step_v)):
                    step = step + decay * values[index]
                    grown[index] += step * step
                    values[index] -= rate * step / np.sqrt(grown[index])
                model.bias -= np.float32(rate * error.sum())
        return model


def _scores(parts, bits, name):
    def scores(batches):
        model, hasher = FactorisationMachine(*parts.value), WordHasher()
        for batch in text_slices(batches):
            measures, buckets, counts, firsts = text_features(batch.column("text"), hasher, bits)
            z, x = model.inputs(measures, counts, firsts)
            logits, _ = model.logits(z, buckets, x, firsts)
            yield batch.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50).astype(np.float64)))))

    return scores


def held_out(doc_id: str | Column, folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; rows without an id do not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def with_score(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``docs`` with the column ``name``: how likely, between 0 and 1, each document's quality label is 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``. The model
    is fitted on up to TRAINING_DOCUMENTS labelled documents outside the held-out fifth and sees
    nothing but their texts. Null texts count as empty and get a score too; without any labels
    every score is about 0.5.
    """
    known = labels.where(~held_out("doc_id", 5)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label"))
    model = FactorisationMachine.fit(labelled_sample(docs, known, BITS, TRAINING_DOCUMENTS))
    parts = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors, model.mean, model.spread))
    return docs.mapInArrow(_scores(parts, BITS, name), StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from THRESHOLD on) of every row of ``docs``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = with_score(rows, labels, "score")
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score reaches THRESHOLD."""
    name = "quality_score"
    while name in docs.columns:
        name += "_"
    return with_score(docs, labels, name).where(F.col(name) >= THRESHOLD).select(docs.columns)
