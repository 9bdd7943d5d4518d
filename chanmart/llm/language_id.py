"""The language of every text: averaged embeddings of hashed subwords under a linear softmax.

Subwords are runs of one to four bytes of a text, as UTF-8 with ASCII in small letters and all
other ASCII characters than letters as spaces. Embeddings and softmax are fitted together by
stochastic gradient descent on a sample of labelled texts. As averaging and softmax weights are
both linear, they are multiplied out once: scoring adds up one row of the product per subword.

A tenth of the sample is left out of the fit and calibrates the scores: a temperature that makes
them honest probabilities, and the least score at which ACCURACY of the accepted texts are
right. ``accepted`` is false below it.

Results for odd rows: null texts and texts without a letter are ``und`` with score 0; so is
every text when no text is labelled. Very long texts are scored whole, a slice at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.llm.words import LOWER, list_array, mix, text_bytes, text_slices
from chanmart.session import broadcast_if_small

#: Texts of each language that the model is fitted on, at most, give or take the hash's unevenness.
TEXTS_PER_LANGUAGE = 1_000
#: Subwords share this many embeddings, so a text of any length takes at most as many entries in the sample.
BUCKET_BITS = 14
LONGEST = 4
DIMENSIONS = 8
#: Batches that the fit takes, however few texts there are.
STEPS = 800
RATE = 5.0
BATCH = 32
#: Share of the accepted texts whose language should be right.
ACCURACY = 0.99
#: Bytes of a text that are taken at once.
SLICE = 1 << 18

UNKNOWN = "und"

_BYTE = np.arange(256)
_LETTERS = (((_BYTE | 0x20) >= 0x61) & ((_BYTE | 0x20) <= 0x7A)) & (_BYTE < 0x80)
#: Bytes as the subwords see them.
_SEEN = np.where(_LETTERS | (_BYTE >= 0x80), LOWER, 0x20).astype(np.uint64)


@dataclass
class LanguageModel:
    """Known languages, one row of softmax inputs per subword bucket, and what calibration found."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every subword within the rows that ``bounds`` cuts from ``data``."""
    seen = _SEEN[data]
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    code, buckets, rows = np.zeros(len(seen), np.uint64), [], []
    for length in range(1, min(LONGEST, len(seen)) + 1):
        code = (code[: len(seen) - length + 1] << np.uint64(8)) | seen[length - 1 :]
        within = row[: len(code)] == row[length - 1 :]
        spaced = within if length == 1 else within & ((code & np.uint64(0xFFFF)) != 0x2020)
        buckets.append((mix(code[spaced] + np.uint64(length << 40)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        rows.append(row[: len(code)][spaced])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(buckets), np.concatenate(rows)


def _pieces(data: np.ndarray, bounds: np.ndarray):
    """(First row, bytes, bounds) of runs of rows of about SLICE bytes; a longer row comes in overlapping parts."""
    at = 0
    while at < len(bounds) - 1:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE, side="right")) - 1)
        for start in range(bounds[at], max(bounds[stop], bounds[at] + 1), SLICE) if stop == at + 1 else [bounds[at]]:
            # A part also sees the bytes before it, for subwords across the cut; those within them count twice, at most once in a SLICE.
            low = max(bounds[at], start - LONGEST + 1)
            high = min(bounds[stop], start + SLICE) if stop == at + 1 else bounds[stop]
            inner = np.array([low, high]) if stop == at + 1 else bounds[at : stop + 1]
            yield at, data[low:high], inner - low
        at = stop


def _features(batches):
    """Label, distinct buckets and their shares of every text."""
    for batch in text_slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        counts = [np.zeros(1 << BUCKET_BITS, np.int64) for _ in range(batch.num_rows)] if batch.num_rows <= 8 else None
        found = []
        for first, part, inner in _pieces(data, bounds):
            buckets, rows = subwords(part, inner)
            if counts:
                for row in range(len(inner) - 1):
                    counts[first + row] += np.bincount(buckets[rows == row], minlength=1 << BUCKET_BITS)
            else:
                found.append((rows.astype(np.int64) + first) << BUCKET_BITS | buckets)
        if counts:
            key = np.concatenate([np.flatnonzero(c) + (row << BUCKET_BITS) for row, c in enumerate(counts)] or [np.zeros(0, np.int64)])
            times = np.concatenate([c[c > 0] for c in counts] or [np.zeros(0, np.int64)])
        else:
            key, times = np.unique(np.concatenate(found), return_counts=True)
        owner = key >> BUCKET_BITS
        share = times / np.maximum(np.bincount(owner, times, batch.num_rows), 1)[owner]
        firsts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        lists = [list_array(pa.array((key & ((1 << BUCKET_BITS) - 1)).astype(np.int16)), firsts), list_array(pa.array(share.astype(np.float32)), firsts)]
        yield pa.RecordBatch.from_arrays([batch.column("language"), *lists], ["language", "buckets", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(languages: np.ndarray, firsts: np.ndarray, buckets: np.ndarray, shares: np.ndarray) -> LanguageModel:
    """Fit embeddings and softmax to texts whose subword shares lie between successive ``firsts``, then calibrate."""
    known, target = np.unique(languages, return_inverse=True)
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.5, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, len(known)), np.float32), np.zeros(len(known), np.float32)
    order = random.permutation(len(target))
    held = order[: len(order) // 10]
    fitted = order[len(held) :]

    def entries(texts):
        at = np.concatenate([np.arange(firsts[t], firsts[t + 1]) for t in texts])
        return buckets[at], shares[at, None], np.concatenate(([0], np.cumsum(firsts[texts + 1] - firsts[texts])))

    epochs = -(-STEPS * BATCH // max(len(fitted), 1))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for texts in np.array_split(random.permutation(fitted), -(-len(fitted) // BATCH)):
            bucket, share, starts = entries(texts)
            mean = np.zeros((len(texts), DIMENSIONS), np.float32)
            some = np.diff(starts) > 0
            if some.any():
                mean[some] = np.add.reduceat(embeddings[bucket] * share, starts[:-1][some])
            slope = _softmax(mean @ softmax + bias)
            slope[np.arange(len(texts)), target[texts]] -= 1
            slope /= len(texts)
            back = np.repeat(slope @ softmax.T, np.diff(starts), axis=0) * share
            softmax -= rate * mean.T @ slope
            bias -= rate * 0.1 * slope.sum(axis=0)
            for column in range(DIMENSIONS):
                embeddings[:, column] -= rate * np.bincount(bucket, back[:, column], len(embeddings))
    model = LanguageModel(known.tolist(), embeddings @ softmax, bias)
    if len(held):
        inputs = np.stack([shares[firsts[t] : firsts[t + 1]] @ model.weights[buckets[firsts[t] : firsts[t + 1]]] + bias for t in held])
        right = target[held]
        # One text more than seen may be wrong, so that a sample without errors doesn't make every score 1.
        wanted = np.full(inputs.shape, 1 / (len(held) + 2) / len(known))
        wanted[np.arange(len(held)), right] += 1 - 1 / (len(held) + 2)
        losses = {t: -(wanted * np.log(_softmax(inputs / t) + 1e-30)).sum() for t in np.geomspace(1 / 64, 8, 61)}
        model.temperature = float(min(losses, key=losses.get))
        scores = _softmax(inputs / model.temperature)
        top = np.argsort(-scores.max(axis=1))
        correct = np.cumsum(scores[top].argmax(axis=1) == right[top]) / np.arange(1, len(top) + 1)
        enough = np.flatnonzero(correct >= ACCURACY)
        model.least = float(scores[top[enough[-1]]].max()) if len(enough) else 1.0
    return model


def train(texts: DataFrame) -> LanguageModel | None:
    """Fit a model to ``doc_id``, ``text`` and ``language``; None if no row has all three.

    Of each language about TEXTS_PER_LANGUAGE texts are taken at most, evenly by a hash of their ids.
    """
    rows = texts.where("doc_id is not null and text is not null and language is not null")
    portions = rows.groupBy("language").agg(F.ceil(F.count("*") / TEXTS_PER_LANGUAGE).alias("portions"))
    portion = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.col("portions"))
    chosen = rows.select("doc_id", "language").join(broadcast_if_small(portions), "language").where(portion == 0)
    chosen = broadcast_if_small(chosen.select("doc_id", "language").distinct())
    sample = rows.select("doc_id", "language", "text").join(chosen, ["doc_id", "language"]).select("language", "text")
    table = sample.mapInArrow(_features, "language string, buckets array<smallint>, shares array<float>").toArrow().combine_chunks()
    if not len(table):
        return None
    buckets, shares = (table.column(c).chunk(0) for c in ("buckets", "shares"))
    firsts = np.concatenate(([0], np.cumsum(buckets.value_lengths().to_numpy()))).astype(np.int64)
    languages = np.array(table.column("language").to_pylist(), dtype=str)
    return fit(languages, firsts, buckets.flatten().to_numpy().astype(np.int64), shares.flatten().to_numpy())


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _scores(model):
    def scores(batches):
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in text_slices(batches):
            column = batch.column("text")
            data, bounds = text_bytes(column)
            total, count = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows)
            for first, part, inner in _pieces(data, bounds):
                buckets, rows = subwords(part, inner)
                size = len(inner) - 1
                count[first : first + size] += np.bincount(rows, minlength=size)
                for language in range(len(model.languages)):
                    total[first : first + size, language] += np.bincount(rows, model.weights[buckets, language], size)
            chances = _softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
            letters = np.concatenate(([0], np.cumsum(_LETTERS[data])))[bounds]
            letters = letters[1:] > letters[:-1]
            for row in np.flatnonzero(~letters):
                letters[row] = has_letter(column[row].as_py())
            best = np.where(letters, chances.argmax(axis=1), len(model.languages))
            score = np.where(letters, chances.max(axis=1), 0.0)
            found = [pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= model.least))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "language", "score", "accepted"])

    return scores


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``language``, ``score`` and ``accepted`` for every row of ``docs`` (``doc_id``, ``text``)."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return rows.mapInArrow(_scores(model), "doc_id long, language string, score double, accepted boolean")
