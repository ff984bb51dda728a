"""Incremental loads of the stored tables.

Record loads (app records, census records) read the stored table's high
watermark, extract the source rows newer than it, conform them to the stored
schema, stage them and merge them by key with the version rule of
``operators.upsert.apply_versions``. A missing or empty stored table means a
full load that creates the table from the batch.

Map-point loads take landed service responses (or the map's node table),
reduce them to one row per point, replace those points in the stored table
and then append the new cursor to the sync log. The cursor is written only
after the merge: a stop in between replays an idempotent merge.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayside import schemas
from wayside.operators.regions import assign_regions, broadcast_if_small, enabled_boxes, region_ordinals
from wayside.operators.upsert import DEFAULT_BROADCAST_KEYS, apply_versions, changed_rows, latest_per_key, replace_by_key
from wayside.operators.watermark import high_watermark, iso_instant, last_cursor_value, newer_than
from wayside.sources.payloads import (
    STATUS_INVALID,
    distinct_payloads,
    flatten_payloads,
    next_cursor,
    parse_payloads,
)
from wayside.sources.store import AppendLog, SnapshotTable

# Run-mode labels of the map load summary (Polish): incremental, and full
# (first run).
MODE_INCREMENTAL = "INKREMENTALNY"
MODE_FULL = "PEŁNY (pierwszy run)"
WAYSIDE_KINDS = ("wayside_cross", "wayside_shrine")


@dataclass(frozen=True)
class RecordSpec:
    """How one record collection is loaded."""

    schema: T.StructType
    text_columns: tuple[str, ...]
    key: str = "_uid"
    version: str = "_updatedAt"
    immutable: tuple[str, ...] = ("_createdAt",)
    landed: str | None = "_landed_at"
    dropped: tuple[str, ...] = schemas.DROPPED_COLUMNS


OBJECTS_SPEC = RecordSpec(schemas.OBJECTS, schemas.OBJECTS_TEXT_COLUMNS)
CENSUS_SPEC = RecordSpec(schemas.CENSUS, schemas.CENSUS_TEXT_COLUMNS)


@dataclass
class LoadResult:
    """Outcome of one load: the stored table after it, and what the run did."""

    table: DataFrame | None
    batch_rows: int
    mode: str
    staged: bool
    steps: list[str] = field(default_factory=list)
    elements: int = 0          # elements of a map load's responses, before any reduction
    cursor: str | None = None  # what a map load appended to the sync log


def stage_batch(batch: DataFrame, spec: RecordSpec) -> DataFrame:
    """The extract as written to staging: dropped columns removed, stored columns conformed.

    Columns beyond the stored schema (such as the landing time of a change
    feed) are kept after the stored ones.
    """
    src = batch.drop(*spec.dropped)
    extra = [src.schema[c] for c in src.columns if c not in spec.schema.fieldNames()]
    return schemas.conform(src, T.StructType(spec.schema.fields + extra), json_columns=spec.text_columns)


def extract_changes(source: DataFrame, target: DataFrame | None, spec: RecordSpec) -> DataFrame:
    """Source rows newer than the stored table's watermark, conformed for staging."""
    return stage_batch(newer_than(source, high_watermark(target, spec.version), spec.version), spec)


def reduce_batch(staged: DataFrame, spec: RecordSpec, step: Column | None = None) -> DataFrame:
    """One row per key (and step): latest landing, then greatest version; stored columns only."""
    order = ([F.col(spec.landed)] if spec.landed and spec.landed in staged.columns else []) + [F.col(spec.version)]
    keys = [spec.key] if step is None else [spec.key, "_batch_step"]
    rows = staged if step is None else staged.withColumn("_batch_step", step)
    best = latest_per_key(rows, keys, order)
    return best.select(*spec.schema.fieldNames(), *(["_batch_step"] if step is not None else []))


def load_records(source: DataFrame, target: SnapshotTable, staging: SnapshotTable, spec: RecordSpec,
                 version: int | None = None) -> LoadResult:
    """Incremental load of one record collection into ``target``, written as a whole table.

    Reads the watermark, extracts and conforms the batch, writes it to
    staging (replacing the previous staging table), then creates the target
    from the batch when it is missing or empty, or merges the batch by key.
    An empty batch skips staging and merge. ``version`` numbers the written
    table (default: the next number).
    """
    current = target.read()
    exists = current is not None and not current.isEmpty()
    batch = extract_changes(source, current if exists else None, spec)
    n = batch.count()
    steps = ["watermark", "extract"]
    if n == 0:
        stored = current.select(*spec.schema.fieldNames()) if current is not None else None
        return LoadResult(stored, 0, "incremental" if exists else "full", False, steps + ["skip"])
    staging.write(batch)
    staged = staging.read()
    if exists:
        reduced = reduce_batch(staged, spec)
        merged = apply_versions(schemas.conform(current, spec.schema), reduced, spec.key, spec.version,
                                spec.immutable)
        target.write(merged, version)
        return LoadResult(target.read(), n, "incremental", True, steps + ["stage", "merge"])
    # Only a change feed holds several versions of a key; a state table is copied as it is.
    feed = spec.landed in staged.columns
    target.write(reduce_batch(staged, spec) if feed else staged.select(*spec.schema.fieldNames()), version)
    return LoadResult(target.read(), n, "full", True, steps + ["stage", "create"])


def load_record_changes(source: DataFrame, target: SnapshotTable, staging: SnapshotTable, spec: RecordSpec,
                        version: int) -> int:
    """``load_records`` for a series of loads: stores the changed rows only and returns the batch's size.

    What a series writes then grows with its changes, not with the table. A
    merge only replaces rows by newer ones, so rows that were replaced
    never lie above the watermark and need not be told apart to find it.
    """
    stored = target.read_with_replaced()
    watermark = high_watermark(stored, spec.version)
    if watermark is None and (stored is None or stored.isEmpty()):
        return load_records(source, target, staging, spec, version).batch_rows
    batch = stage_batch(newer_than(source, watermark, spec.version), spec)
    n = batch.count()
    if n:
        staging.write(batch)
        staged = staging.read()
        target.write_changes(merged_changes(stored, staged, reduce_batch(staged, spec), n, spec), version)
    return n


def merged_changes(stored: DataFrame, landed: DataFrame, versions: DataFrame, n_landed: int, spec: RecordSpec,
                   step: str | None = None) -> DataFrame:
    """What merging ``versions``, reduced from ``n_landed`` landed rows, changes in the ``stored`` rows."""
    keys = landed.select(spec.key).distinct()
    known = schemas.conform(stored, T.StructType([*spec.schema.fields, stored.schema["_version"]]))
    touched = known.join(F.broadcast(keys) if n_landed <= DEFAULT_BROADCAST_KEYS else keys, spec.key, "left_semi")
    return changed_rows(touched, versions, spec.key, spec.version, spec.immutable, step)


def osm_rows(flat: DataFrame) -> DataFrame:
    """Flattened elements as stored map-point rows (11 columns plus ``_pos``)."""
    return flat.select(
        F.col("id").alias("osm_id"), F.col("type").alias("osm_type"), F.col("historic").alias("historic_type"),
        "lat", "lon", "name", "material", "start_date", "description", "voivodeship", "fetched_at", "_pos")


def latest_point_rows(rows: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """One row per osm_id: latest fetch, then greater region ordinal, then later element."""
    ordinals = broadcast_if_small(region_ordinals(region_boxes).withColumnRenamed("ordinal", "_ordinal"))
    ranked = rows.join(ordinals, "voivodeship", "left")
    best = latest_per_key(ranked, ["osm_id"], [F.col("fetched_at"), F.col("_ordinal"), F.col("_pos")])
    return best.select(*schemas.OSM_OBJECTS.fieldNames())


@dataclass
class PayloadBatch:
    """Landed responses prepared for a load."""

    parsed: DataFrame      # one row per distinct payload, with status and base timestamp
    elements: DataFrame    # one row per element of a valid body (before any reduction)
    batch: DataFrame       # one row per osm_id, stored columns


def payload_batch(payloads: DataFrame, region_boxes: DataFrame) -> PayloadBatch:
    """Deduplicate, parse and flatten landed responses and reduce them to one row per point."""
    parsed = parse_payloads(distinct_payloads(payloads))
    elements = osm_rows(flatten_payloads(parsed))
    return PayloadBatch(parsed, elements, latest_point_rows(elements, region_boxes))


def load_osm_payloads(payloads: DataFrame, region_boxes: DataFrame, target: SnapshotTable, sync_log: AppendLog,
                      staging: SnapshotTable, quarantine: SnapshotTable | None, run_at: dt.datetime,
                      append_cursor: bool = True, version: int | None = None) -> LoadResult:
    """Load landed responses into the stored map points and record the new cursor.

    Invalid bodies go to ``quarantine``; the batch goes to staging; stored
    rows of every point in the batch are replaced; then one sync-log row
    (greatest non-empty base timestamp, ``run_at``) is appended, unless
    ``append_cursor`` is False (a stop between merge and cursor). An empty
    batch leaves staging as it is, and merges and appends nothing. ``version``
    numbers the written table and log row (default: the next numbers).
    """
    parsed = parse_payloads(distinct_payloads(payloads)).persist()
    try:
        return _load_parsed(parsed, region_boxes, target, sync_log, staging, quarantine, run_at, append_cursor, version)
    finally:
        parsed.unpersist()


def _load_parsed(parsed: DataFrame, region_boxes: DataFrame, target: SnapshotTable, sync_log: AppendLog,
                 staging: SnapshotTable, quarantine: SnapshotTable | None, run_at: dt.datetime,
                 append_cursor: bool, version: int | None) -> LoadResult:
    steps = []
    if quarantine is not None:
        bad = parsed.where(F.col("status") == STATUS_INVALID).select("voivodeship", "fetched_at", "status")
        if not bad.isEmpty():
            quarantine.write(bad)
            steps.append("quarantine")
    current = target.read()
    mode = MODE_INCREMENTAL if sync_log.exists() and not sync_log.read().isEmpty() else MODE_FULL
    elements = parsed.agg(F.coalesce(F.sum(F.size("_elements")), F.lit(0)).alias("n")).first()["n"]
    if elements == 0:
        return LoadResult(current, 0, mode, False, steps + ["skip"])
    staging.write(latest_point_rows(osm_rows(flatten_payloads(parsed)), region_boxes))
    batch = staging.read()
    n = batch.count()
    steps.append("stage")
    merged = replace_by_key(current.select(*schemas.OSM_OBJECTS.fieldNames()) if current is not None else None,
                            batch, "osm_id")
    target.write(merged, version)
    steps.append("merge" if current is not None else "create")
    cursor = next_cursor(parsed).first()["next_cursor"] if append_cursor else None
    if cursor is not None:
        append_sync_row(sync_log, batch.sparkSession, cursor, run_at, version)
        steps.append("cursor")
    return LoadResult(target.read(), n, mode, True, steps, elements, cursor)


def append_sync_row(sync_log: AppendLog, spark, cursor: str, run_at: dt.datetime, version: int | None = None) -> None:
    """Append one ``(osm_base_timestamp, run_at)`` row to the sync log, unless part ``version`` is there already."""
    if version is not None and sync_log.has_version(version):
        return
    row = spark.createDataFrame([(cursor, _utc_text(run_at))], "osm_base_timestamp string, run_at string")
    sync_log.append(row.select("osm_base_timestamp", F.col("run_at").cast("timestamp").alias("run_at")), version)


def _utc_text(t: dt.datetime) -> str:
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"


def wayside_nodes(nodes: DataFrame, cursor: str | None, kinds: tuple[str, ...] = WAYSIDE_KINDS) -> DataFrame:
    """Distinct map nodes tagged as wayside crosses or shrines, edited after the cursor.

    Node rows equal in id are copies, so one row per id is kept. With no
    cursor every wayside node is selected.
    """
    sel = nodes.where((F.col("type") == "node") & F.try_element_at("tags", F.lit("historic")).isin(*kinds))
    if cursor is not None:
        sel = sel.where(F.col("edited_at") > iso_instant(F.lit(cursor)))
    return sel.dropDuplicates(["id"])


def node_batch(nodes: DataFrame, region_boxes: DataFrame, cursor: str | None, run_at: dt.datetime) -> DataFrame:
    """Wayside nodes inside an enabled box as stored rows, one per point.

    A point in two enabled boxes is labelled with the box of greater
    ordinal; ``fetched_at`` is the run time.
    """
    pts = wayside_nodes(nodes, cursor).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    assigned = assign_regions(pts, enabled_boxes(region_boxes))
    def tag(k: str) -> Column:
        return F.try_element_at("tags", F.lit(k))

    rows = assigned.select(
        F.col("id").alias("osm_id"), F.col("type").alias("osm_type"), tag("historic").alias("historic_type"),
        "lat", "lon", tag("name").alias("name"), tag("material").alias("material"),
        tag("start_date").alias("start_date"), tag("description").alias("description"),
        "voivodeship", F.lit(_utc_text(run_at)).cast("timestamp").alias("fetched_at"),
        "ordinal", "edited_at")
    best = latest_per_key(rows, ["osm_id"], [F.col("ordinal")])
    return best


def load_osm_nodes(nodes: DataFrame, region_boxes: DataFrame, target: SnapshotTable, sync_log: AppendLog,
                   staging: SnapshotTable, run_at: dt.datetime) -> LoadResult:
    """Load wayside nodes edited after the last cursor into the stored map points.

    The cursor recorded for the run is the latest edit time of the batch, as
    ISO-8601 UTC text.
    """
    log = sync_log.read() if sync_log.exists() else None
    cursor = last_cursor_value(log)
    mode = MODE_INCREMENTAL if cursor is not None else MODE_FULL
    rows = node_batch(nodes, region_boxes, cursor, run_at)
    if rows.isEmpty():
        return LoadResult(target.read(), 0, mode, False, ["skip"])
    staging.write(rows.select(*schemas.OSM_OBJECTS.fieldNames(), "edited_at"))
    staged = staging.read()
    n = staged.count()
    current = target.read()
    batch = staged.select(*schemas.OSM_OBJECTS.fieldNames())
    merged = replace_by_key(current.select(*schemas.OSM_OBJECTS.fieldNames()) if current is not None else None,
                            batch, "osm_id")
    target.write(merged)
    in_utc = F.to_utc_timestamp(F.max("edited_at"), F.current_timezone())
    latest = staged.agg(F.date_format(in_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("c")).first()["c"]
    append_sync_row(sync_log, nodes.sparkSession, latest, run_at)
    return LoadResult(target.read(), n, mode, True, ["stage", "merge", "cursor"])


def ingest_summary(parsed: DataFrame, region_boxes: DataFrame, stored: DataFrame | None,
                   sync_log: DataFrame | None, run_date: str) -> DataFrame:
    """Run summary of a payload load: one row per enabled region, zeros included.

    Columns: run_date, mode, newer_since (the previous cursor), staging_count
    (elements of all counted payloads), raw_count (stored rows after the
    merge), voivodeship, region_count (elements of that region's payloads).
    Elements are counted before any per-point reduction.
    """
    cursor = last_cursor_value(sync_log)
    mode = MODE_INCREMENTAL if cursor is not None else MODE_FULL
    n = F.when(F.col("_elements").isNotNull(), F.size("_elements")).otherwise(F.lit(0))
    counted = parsed.select("voivodeship", n.alias("_n"))
    per_region = counted.groupBy("voivodeship").agg(F.sum("_n").cast("long").alias("region_count"))
    total = counted.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("t")).first()["t"]
    raw = stored.count() if stored is not None else None
    boxes = enabled_boxes(region_boxes).select("voivodeship", "ordinal")
    return (boxes.join(per_region, "voivodeship", "left")
            .select(F.lit(run_date).alias("run_date"), F.lit(mode).alias("mode"),
                    F.lit(cursor).cast("string").alias("newer_since"),
                    F.lit(total).cast("long").alias("staging_count"),
                    F.lit(raw).cast("long").alias("raw_count"),
                    "voivodeship",
                    F.coalesce(F.col("region_count"), F.lit(0)).cast("long").alias("region_count")))
