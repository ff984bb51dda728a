"""Streaming monitor of the change feed: rows, keys and new keys landed per day.

Each micro-batch is reduced to one row per landing day and key (with the
row count and whether the key is new to the stored records) and appended to
a state table as snapshot ``batch id + 1``, so replays are skipped. Distinct
counts cannot be merged from per-batch counts, but per-(day, key) rows can:
the report is one aggregation over the state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside.functions.periods import utc_date
from wayside.streaming.landing import landed_schema, landing_reader
from wayside.sources.store import SnapshotTable, committed_snapshots


def _day_keys(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    per_key = (batch.groupBy(utc_date("_landed_at").alias("landed_date"), "_uid")
               .agg(F.count(F.lit(1)).alias("rows")))
    flagged = per_key.join(stored_keys.withColumn("_known", F.lit(True)), "_uid", "left")
    return flagged.select("landed_date", "_uid", "rows", F.col("_known").isNull().alias("is_new"))


def landed_changes_per_day(spark: SparkSession, source: str, pattern: str | None, stored: DataFrame,
                           state_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over everything landed under ``source`` and return the per-day report."""
    schema = landed_schema(spark, source, pattern)
    stream = landing_reader(spark, schema, pattern, max_files_per_trigger).parquet(source)
    keys = stored.select("_uid").distinct()
    state = SnapshotTable(spark, state_root)

    def record(batch: DataFrame, batch_id: int) -> None:
        if state.has_version(batch_id + 1):
            return
        state.write(_day_keys(batch.select("_uid", "_landed_at"), keys), version=batch_id + 1)

    (stream.writeStream.foreachBatch(record)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True)
     .start()
     .awaitTermination())
    parts = [p for _, p in committed_snapshots(spark, state_root)]
    if not parts:
        return spark.createDataFrame([], "landed_date date, rows bigint, keys bigint, new_keys bigint")
    rows = spark.read.parquet(*parts)
    return (rows.groupBy("landed_date")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.countDistinct("_uid").alias("keys"),
                 F.countDistinct(F.when(F.col("is_new"), F.col("_uid"))).alias("new_keys")))
