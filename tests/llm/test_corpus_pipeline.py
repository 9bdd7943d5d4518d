"""The whole pipeline over a small folder of tables."""

import corpus_pipeline
from chanmart.llm.queries import tokenizer_file
from tokenizers import Tokenizer


def test_every_stage_narrows_the_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 4


def test_run_writes_tokens_of_what_it_keeps(spark, sf0001):
    found = {row.doc_id: row.n_tokens for row in corpus_pipeline.run(spark, sf0001).collect()}
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert found and found == {i: len(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids) + 1 for i in found}
