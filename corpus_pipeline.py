"""From raw documents to training files.

Each stage is a function of (spark, docs, folder of the tables) that returns what it keeps of
``docs``; ``run`` writes every stage's result before the next one reads it, so a lost executor
never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanmart.llm import jaccard_join, phrase_index, quality_model, source_mixing, token_planes
from chanmart.llm.queries import label_domains, tokenizer_file
from chanmart.llm.storage import saved
from chanmart.session import new_work_dir, read_table

#: After the quality stage the corpus should hold good documents only. A tenth more tokens are
#: asked for than there are, so that no good document is left out.
TARGETS = {"good": 1.0, "toxic": 0.0}
SIZE = 1.1


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_model.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return jaccard_join.distinct_documents(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return phrase_index.uncontaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a mix with the target shares needs."""
    return source_mixing.mixed_documents(docs, label_domains(read_table(spark, sf_dir, "labels")), TARGETS, SIZE)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; returns each document's place in them, its number of ids and their checksum."""
    return token_planes.token_digests(token_planes.write_tokens(docs, new_work_dir(spark, "tokens"), tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_to_targets),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
