"""Language identification on made-up words: held-out accuracy, odd rows, and scores against a plain sum."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chanmart.llm import language_id

SOUNDS = {"aa": ["ka", "ko", "ri", "ma", "tö"], "bb": ["str", "ung", "ei", "sch", "en"], "cc": ["мо", "ва", "ка", "ри", "то"]}


def text_of(language, pick, words):
    return " ".join("".join(pick.choices(SOUNDS[language], k=3)) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    rows = [(i, text_of(language := list(SOUNDS)[i % 3], pick, pick.randint(3, 40)), language, "clash") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, language string, score string")


@pytest.fixture(scope="module")
def model(docs):
    return language_id.train(docs.where("doc_id % 4 <> 0"))


def test_held_out_texts_are_recognised(docs, model):
    found = language_id.identify(docs, model).withColumnRenamed("language", "found").drop("score")
    held = found.join(docs, "doc_id").where("doc_id % 4 = 0")
    assert held.where("found = language").count() >= 0.98 * held.count()
    assert held.where("accepted").count() >= 0.9 * held.count()


def test_odd_texts(spark, docs, model):
    pick = random.Random(9)
    rows = [(1, None), (2, ""), (3, " 12 -- ½ 🙂"), (4, text_of("bb", pick, 200_000)), (4, "É")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.language) for r in language_id.identify(table, model).collect()]
    assert sorted(found)[:3] == [(1, "und"), (2, "und"), (3, "und")]
    assert (4, "bb") in found and (4, "und") not in found
    assert language_id.identify(table.limit(0), model).count() == 0
    assert language_id.train(docs.limit(0)) is None
    assert {r.language for r in language_id.identify(table, None).collect()} == {"und"}


def test_scores_are_those_of_the_averaged_embeddings(model):
    """Slices, long texts and neighbours in a batch don't change a text's score."""
    pick = random.Random(1)
    texts = ["Ab 1 cd", "", "x", None, text_of("aa", pick, 90_000), "zz"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    found = pa.Table.from_batches(language_id._scores(model)([batch]))["score"].to_pylist()
    for text, score in zip(texts, found):
        seen = [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in (text or "").lower().encode()]
        runs = [seen[i : i + n] for n in range(1, 5) for i in range(len(seen) - n + 1) if n == 1 or seen[i + n - 2 : i + n] != [32, 32]]
        codes = np.array([int.from_bytes(bytes(run), "big") + (len(run) << 40) for run in runs], np.uint64)
        buckets = (language_id.mix(codes) >> np.uint64(64 - language_id.BUCKET_BITS)).astype(np.int64)
        mean = model.weights[buckets].mean(axis=0) if runs else 0
        chances = language_id._softmax(((mean + model.bias) / model.temperature)[None])
        assert abs((chances.max() if text else 0) - score) < 1e-3
