"""Shards of equal row counts that all carry the corpus's mixture of sources.

Rows are shuffled within their source by a seeded hash, and each gets its
fractional rank there: the first of 1,000 rows stands near 0, the last near 1.
Sorted by that fraction, the sources interleave in proportion to their sizes,
so cutting the sequence into equal runs gives every shard the same mixture.

A rank over a whole source, or over all rows, would need one sorted task.
Both rankings are therefore split: rows fall into many small buckets by hash
(then by fraction), each bucket is numbered on its own, and the running total
of the bucket counts is added. Only those counts are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayside.llm.storage import stored

#: Rows that one ranking bucket holds on average.
BUCKET_ROWS = 2_000


def _unit(*columns: Column) -> Column:
    """A repeatable number in [0, 1) from the hash of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def interleave(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """``docs(doc_id, text, source)`` dealt into ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id, source, size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32, shard`` (from 0) and ``slot`` (0, 1, 2 ... within the
    shard). A NULL text counts as no bytes, a NULL source is a source of its
    own, repeated rows are dealt one by one, and an empty table gives an
    empty result. Other columns of ``docs`` are ignored.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = stored(docs.select(
        "doc_id", "source",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        _unit(F.lit(seed), F.col("doc_id"), F.crc32(text)).alias("_draw"),
        F.xxhash64(F.lit(seed), F.col("source"), F.col("source").isNull()).alias("_stratum"),
    ), "shard-rows")
    total = rows.count()
    buckets = max(16, -(-total // BUCKET_ROWS))

    rows = rows.withColumn("_bucket", F.floor(F.col("_draw") * buckets))
    in_source = Window.partitionBy("_stratum")
    before = in_source.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_stratum", "_bucket").agg(F.count("*").alias("_n"))
               .select("_stratum", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(in_source).alias("_source_rows")))
    order = ["_draw", "doc_id", "text_crc32", "size"]
    rank = F.row_number().over(Window.partitionBy("_stratum", "_bucket").orderBy(*order)) - 1
    # The phase keeps sources of one or two rows from all standing at the same place.
    phase = _unit(F.lit(seed + 1), F.col("_stratum"))
    ranked = (rows.withColumn("_rank", rank).join(offsets, ["_stratum", "_bucket"])
              .withColumn("_fraction", (F.col("_before") + F.col("_rank") + phase) / F.col("_source_rows"))
              .withColumn("_slice", F.least(F.floor(F.col("_fraction") * buckets), F.lit(buckets - 1)))
              .select("doc_id", "source", "size", "text_crc32", "_stratum", "_draw", "_fraction", "_slice"))
    ranked = stored(ranked, "shard-fractions")

    slices = ranked.groupBy("_slice").agg(F.count("*").alias("_n"))
    starts = slices.select("_slice", F.coalesce(
        F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy("_fraction", "_stratum", *order)) - 1
    placed = (ranked.withColumn("_within", within).join(starts, "_slice")
              .withColumn("_place", F.col("_start") + F.col("_within"))
              .withColumn("shard", F.expr(f"int(_place * {shards} div {max(total, 1)})")))
    first_place = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.select("doc_id", "source", "size", "text_crc32", "shard",
                         (F.col("_place") - first_place).alias("slot"))
