"""Streaming form of the map-service load: landed responses merged fetch day by fetch day.

Each micro-batch is split into fetch days (UTC date of ``fetched_at``).
Within a day, a response landed twice counts once and an invalid body is
quarantined; every point keeps its latest fetched row (then the region of
greater ordinal, then the later element). Applying days in order replaces a
point's stored rows with its row from the last day that returned it, which is
the point's latest fetched row over all days of the micro-batch: one
replace-merge per micro-batch gives the day-by-day result. A stored row that
ranks higher by the same rule stays, so it makes no difference how a day is
split over micro-batches.

Each micro-batch keeps its responses' days and base timestamps. Once all landed
files are merged, one sync-log row per non-empty day records that day's
greatest non-empty base timestamp, with its last fetch time as run time.
Snapshots and parts are numbered by micro-batch, so replays write only what is
missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside import schemas
from wayside.functions.periods import utc_date
from wayside.streaming.landing import landed_schema, landing_reader
from wayside.operators.upsert import replace_by_key
from wayside.operators.regions import region_ordinals
from wayside.plans.ingest import latest_point_rows, osm_rows
from wayside.sources.payloads import STATUS_INVALID, distinct_payloads, flatten_payloads, parse_payloads
from wayside.sources.store import AppendLog, SnapshotTable


def _winners(points: DataFrame, stored: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """The points that no stored row outranks by fetch time, then region ordinal."""
    ordinals = region_ordinals(region_boxes)
    rank = F.struct("fetched_at", "ordinal")
    held = (stored.join(ordinals, "voivodeship", "left").groupBy("osm_id").agg(F.max(rank).alias("_held")))
    ranked = points.join(ordinals, "voivodeship", "left").join(held, "osm_id", "left")
    return ranked.where(F.col("_held").isNull() | (rank >= F.col("_held"))).select(*points.columns)


def upsert_osm_payload_stream(spark: SparkSession, source: str, pattern: str | None, region_boxes: DataFrame,
                              target: SnapshotTable, sync_log: AppendLog, quarantine: SnapshotTable,
                              responses: AppendLog, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Merge the responses landed under ``source`` into ``target``; returns the table after the last batch.

    ``responses`` keeps each micro-batch's fetch days and base timestamps.
    ``max_files_per_trigger`` bounds a micro-batch when a backlog of landed
    files is waiting.
    """
    schema = landed_schema(spark, source, pattern)
    stream = landing_reader(spark, schema, pattern, max_files_per_trigger).parquet(source)
    columns = schemas.OSM_OBJECTS.fieldNames()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if responses.has_version(version):
            return
        parsed = parse_payloads(distinct_payloads(batch)).persist()
        bad = parsed.where(F.col("status") == STATUS_INVALID).select("voivodeship", "fetched_at", "status")
        if not bad.isEmpty() and not quarantine.has_version(version):
            quarantine.write(bad, version=version)
        points = latest_point_rows(osm_rows(flatten_payloads(parsed)), region_boxes).persist()
        if not target.has_version(version) and not points.isEmpty():
            current = target.read()
            if current is not None:
                points = _winners(points, current, region_boxes).persist()
            target.write(replace_by_key(current.select(*columns) if current is not None else None, points, "osm_id"),
                         version=version)
        responses.append(parsed.where(F.col("status") != STATUS_INVALID).select(
            utc_date("fetched_at").alias("day"), "fetched_at", F.nullif("base_timestamp", F.lit("")).alias("base_timestamp"),
            F.coalesce(F.size("_elements"), F.lit(0)).alias("elements")), version=version)
        parsed.unpersist()
        points.unpersist()

    (stream.writeStream.foreachBatch(apply_batch)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True)
     .start()
     .awaitTermination())
    _log_days(responses, sync_log)
    return target.read()


def _log_days(responses: AppendLog, sync_log: AppendLog) -> None:
    """One sync-log row for every non-empty fetch day that has none yet."""
    seen = responses.read()
    if seen is None:
        return
    days = (seen.groupBy("day").agg(F.max("base_timestamp").alias("osm_base_timestamp"),
                                    F.max("fetched_at").alias("run_at"), F.sum("elements").alias("elements"))
            .where((F.col("elements") > 0) & F.col("osm_base_timestamp").isNotNull()))
    if sync_log.exists():
        days = days.join(sync_log.read().select(utc_date("run_at").alias("day")).distinct(), "day", "left_anti")
    rows = days.select("osm_base_timestamp", "run_at")
    if not rows.isEmpty():
        sync_log.append(rows)
