"""Runnable jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark`` and
``embeddings`` as Parquet. Each job applies one operator of this package to
the whole table and returns one row per document (or vector).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside.llm import (
    bpe,
    collocations,
    decontaminate,
    language_model,
    languages,
    licenses,
    near_duplicates,
    near_vectors,
    quality,
    secrets,
    sharding,
    toxicity,
)
from wayside.sources.tables import Tables


def interleaved_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of equal row counts with the same mixture of sources."""
    dealt = sharding.interleave(Tables(spark, tables_dir).documents, shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return licenses.license_scan(Tables(spark, tables_dir).documents)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, as counts and span lists."""
    found = secrets.find_secrets(Tables(spark, tables_dir).documents)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans", "n_linked")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    tables = Tables(spark, tables_dir)
    found = decontaminate.find_benchmark_text(tables.documents.select("doc_id", "text"), tables.benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """JSON text of a tokenizer, from ``folder`` or else the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    both = bpe.encode(Tables(spark, tables_dir).documents, tokenizer_definition(), digest=True)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       "decoded_sha256")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word shingles agree to four fifths, with one kept of each."""
    return near_duplicates.group_near_duplicates(Tables(spark, tables_dir).documents)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    tables = Tables(spark, tables_dir)
    return quality.score_quality(tables.documents, tables.labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    tables = Tables(spark, tables_dir)
    return toxicity.score_toxicity(tables.documents, tables.labels)


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, with one kept of each."""
    return near_vectors.group_near_vectors(Tables(spark, tables_dir).embeddings)


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learnt from six sevenths of them."""
    return language_model.score_texts(Tables(spark, tables_dir).documents)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most firmly."""
    return collocations.find_collocations(Tables(spark, tables_dir).documents)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    return languages.name_languages(Tables(spark, tables_dir).documents)
