"""From raw documents to training tokens.

The stages drop toxic documents and near duplicates, cut benchmark text, mask
credentials and encode what is left. Each stage is stored and read again
before the next one, so a restart or a lost executor never goes back further
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside.llm import bpe, decontaminate, near_duplicates, secrets, toxicity
from wayside.llm.jobs import tokenizer_definition
from wayside.llm.storage import stored
from wayside.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those scored as toxic."""
    return toxicity.drop_toxic(docs, Tables(spark, tables_dir).labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that agrees in four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark."""
    return decontaminate.cut_benchmark_text(docs, Tables(spark, tables_dir).benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    return secrets.mask_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, four bytes an id, their number, and a digest of the text they decode to."""
    both = bpe.encode(docs, tokenizer_definition(), digest=True)
    return both.select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"), "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", cut_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = Tables(spark, tables_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
