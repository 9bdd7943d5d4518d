"""The operators of this package applied to the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.llm import exact_dedup, html_text, jaccard_join, language_id, language_model, license_scan, phrase_index, quality_model, secret_scan, source_mixing, token_planes, vector_codes
from chanmart.session import broadcast_if_small, new_work_dir, read_table

#: Shares of all tokens that the labelled domains should have in the mixed corpus.
TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of labelled documents: toxic, else poor or good by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(read_table(spark, sf_dir, "pages"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity of 0.8 or more."""
    return jaccard_join.similar_groups(read_table(spark, sf_dir, "documents"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_notices(read_table(spark, sf_dir, "documents"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token files, read back: where each one's ids start, how many there are, and their checksum."""
    manifest = token_planes.write_tokens(read_table(spark, sf_dir, "documents"), new_work_dir(spark, "tokens"), tokenizer_file())
    return token_planes.token_digests(manifest)


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return phrase_index.benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of each document's exact copies stays."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should appear for the labelled domains to have their TARGETS."""
    return source_mixing.mixing_rates(read_table(spark, sf_dir, "documents"), label_domains(read_table(spark, sf_dir, "labels")), TARGETS)


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a language model learned from the others."""
    return language_model.text_scores(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_model.quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def coded_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a checksum of the codebooks.

    Embeddings that are null or not finite are left out.
    """
    coded = vector_codes.compress_vectors(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    totals = coded.rows.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    rows = coded.rows.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("same_label")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def text_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from two thirds of the documents with a known one."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("language")))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")
