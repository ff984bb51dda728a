"""Runnable jobs: each reads the stored tables of one folder and returns its result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``, where
``tables_dir`` holds one Parquet table per name (``objects.parquet``,
``census.parquet``, ``osm_objects.parquet`` ...). Jobs that write tables put
them in a fresh folder under the session's checkpoint folder (see
``wayside.session``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside import schemas
from wayside.operators import regions
from wayside.operators.upsert import apply_versions
from wayside.operators.watermark import last_cursor, last_cursor_value
from wayside.plans import (
    daily,
    deletes,
    history,
    ingest,
    links,
    marts,
    missed_edits,
    models,
    osm_audit,
    people,
    record_types,
    reports,
    timeline_changes,
)
from wayside.session import work_folder
from wayside.sources.payloads import (
    distinct_payloads,
    flatten_payloads,
    next_cursor,
    parse_payloads,
    validate_payloads,
)
from wayside.sources.store import AppendLog, SnapshotTable
from wayside.sources.tables import Tables
from wayside.streaming import monitor, object_stream, payload_stream
from wayside.streaming.landing import table_source

# Region reported by the single-region map layer and coverage audit.
MAP_REGION = "gorzanskie"
# Date of the duplicate report run that the summary describes.
DUPLICATE_RUN_DATE = "2026-07-01"


def clean_osm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored map points with safe coordinates."""
    return models.clean_osm(Tables(spark, tables_dir).osm_objects)


def shrines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shrine and cross records."""
    return models.shrines(Tables(spark, tables_dir).objects)


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person mention of the app records."""
    return models.persons(Tables(spark, tables_dir).objects)


def death_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person mentions with a plausible death year, with decade and century."""
    return models.death_periods(models.persons(Tables(spark, tables_dir).objects))


def death_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per death decade and age band."""
    t = Tables(spark, tables_dir)
    return models.death_timeline(models.death_periods(models.persons(t.objects)))


def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-type shrine pairs within 50 m."""
    return models.duplicate_candidates(models.shrines(Tables(spark, tables_dir).objects))


def map_pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map layer of one region plus every app shrine."""
    t = Tables(spark, tables_dir)
    return models.map_pins(models.clean_osm(t.osm_objects), models.shrines(t.objects), MAP_REGION)


def map_pins_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map layer of every enabled region plus every app shrine."""
    t = Tables(spark, tables_dir)
    return models.map_pins_all_regions(models.clean_osm(t.osm_objects), models.shrines(t.objects), t.region_boxes)


def user_record_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per creator and record type, long form."""
    t = Tables(spark, tables_dir)
    return models.user_record_stats(t.objects, t.census)


def user_record_stats_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per creator, one column per record type."""
    t = Tables(spark, tables_dir)
    return models.user_record_stats_wide(models.user_record_stats(t.objects, t.census))


# ---------------------------------------------------------------------------
# Record loads
# ---------------------------------------------------------------------------

def _objects_seeded(spark: SparkSession, tables_dir: str, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/objects", seed=Tables(spark, tables_dir).path("objects"))


def high_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest update time held by each stored app table."""
    t = Tables(spark, tables_dir)
    parts = [t.read(name).agg(F.max("_updatedAt").alias("watermark")).select(F.lit(name).alias("table_name"),
                                                                             "watermark")
             for name in ("objects", "census")]
    return parts[0].unionByName(parts[1])


def extract_changed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed rows newer than the stored watermark, as written to staging."""
    t = Tables(spark, tables_dir)
    folder = work_folder(spark, "extract_changed_objects")
    batch = ingest.extract_changes(t.object_changes, t.objects, ingest.OBJECTS_SPEC)
    if batch.isEmpty():
        return batch
    staging = SnapshotTable(spark, f"{folder}/staging_objects")
    staging.write(batch)
    return staging.read()


def upsert_changed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole change feed merged into the stored records by version difference."""
    t = Tables(spark, tables_dir)
    staged = ingest.stage_batch(t.object_changes, ingest.OBJECTS_SPEC)
    reduced = ingest.reduce_batch(staged, ingest.OBJECTS_SPEC)
    return apply_versions(t.objects.select(*schemas.OBJECTS.fieldNames()), reduced)


def _load_objects(spark: SparkSession, tables_dir: str, folder: str) -> ingest.LoadResult:
    t = Tables(spark, tables_dir)
    return ingest.load_records(t.object_changes, _objects_seeded(spark, tables_dir, folder),
                               SnapshotTable(spark, f"{folder}/staging_objects"), ingest.OBJECTS_SPEC)


def _load_census(spark: SparkSession, tables_dir: str, folder: str) -> ingest.LoadResult:
    t = Tables(spark, tables_dir)
    return ingest.load_records(t.census, SnapshotTable(spark, f"{folder}/census"),
                               SnapshotTable(spark, f"{folder}/staging_census"), ingest.CENSUS_SPEC)


def ingest_objects_incremental(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Daily incremental load of the app records from the change feed.

    With a ``store`` folder, the load continues from the table that an
    earlier run left there.
    """
    return _load_objects(spark, tables_dir, store or work_folder(spark, "ingest_objects")).table


def run_daily_object_loads(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One record load per landing day of the change feed, each from the table of the day before."""
    folder = store or work_folder(spark, "daily_objects")
    return daily.load_object_days(Tables(spark, tables_dir).object_changes, _objects_seeded(spark, tables_dir, folder),
                                  SnapshotTable(spark, f"{folder}/staging_objects"))


def ingest_census_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the census records: the stored table is created from the batch."""
    return _load_census(spark, tables_dir, work_folder(spark, "ingest_census")).table


def daily_record_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both app collections loaded as independent chains, with batch and stored totals.

    The two loads run as concurrent Spark jobs; a failure of one does not
    undo the other, and is raised after both have finished.
    """
    folder = work_folder(spark, "daily_record_import")

    def run(load):
        res = load(spark, tables_dir, folder)
        return res.batch_rows, res.table.count() if res.table is not None else 0

    chains = {"objects": _load_objects, "census": _load_census}
    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        futures = {name: pool.submit(run, load) for name, load in chains.items()}
    errors = {name: f.exception() for name, f in futures.items() if f.exception() is not None}
    if errors:
        raise RuntimeError("; ".join(f"{name} load failed: {err}" for name, err in errors.items()))
    rows = [(name, *futures[name].result()) for name in chains]
    return spark.createDataFrame(rows, "table_name string, batch_rows bigint, stored_rows bigint")


def late_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed rows the strict watermark test skips, per landing day and reason."""
    t = Tables(spark, tables_dir)
    return reports.late_change_audit(t.objects, t.object_changes)


def prune_app_records(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stored app and census records that no longer exist at the source, removed from their tables.

    With a ``store`` folder, the tables that an earlier run left there are pruned.
    """
    t = Tables(spark, tables_dir)
    folder = store or work_folder(spark, "prune_app_records")
    logs = []
    for name in ("objects", "census"):
        removed = SnapshotTable(spark, f"{folder}/removed_{name}")
        deletes.prune_deleted(SnapshotTable(spark, f"{folder}/{name}", seed=t.path(name)), t.key_exports, name, removed)
        logs.append(removed.read())
    return logs[0].unionByName(logs[1])


# ---------------------------------------------------------------------------
# Map-service loads
# ---------------------------------------------------------------------------

# Stored map points are written in one folder per region, so a region's map
# layer reads only its own folder.
OSM_PARTITIONS = ("voivodeship",)

# Run time of the map loads (their cursor row's run_at and the node load's fetch time).
OSM_RUN_AT = dt.datetime(2026, 7, 1, 3, 0, 0, tzinfo=dt.timezone.utc)
OSM_RUN_DATE = "2026-07-01"


def _osm_stores(spark: SparkSession, tables_dir: str, folder: str, seeded: bool = True):
    t = Tables(spark, tables_dir)
    target = SnapshotTable(spark, f"{folder}/osm_objects", seed=t.path("osm_objects") if seeded else None,
                           schema=schemas.OSM_OBJECTS, partition_by=OSM_PARTITIONS)
    log = AppendLog(spark, f"{folder}/sync_log", seed=t.path("sync_log") if seeded else None)
    return target, log, SnapshotTable(spark, f"{folder}/staging_osm"), SnapshotTable(spark, f"{folder}/quarantine")


def flatten_osm_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of the landed responses."""
    parsed = parse_payloads(distinct_payloads(Tables(spark, tables_dir).osm_payloads))
    return flatten_payloads(parsed).drop("_pos")


def validate_osm_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, element count and base timestamp per payload; broken ones quarantined."""
    checked = validate_payloads(Tables(spark, tables_dir).osm_payloads)
    bad = checked.where(F.col("status") != "ok")
    if not bad.isEmpty():
        SnapshotTable(spark, f"{work_folder(spark, 'validate_osm_payloads')}/quarantine").write(bad)
    return checked


def next_osm_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest base timestamp over the landed responses."""
    return next_cursor(parse_payloads(distinct_payloads(Tables(spark, tables_dir).osm_payloads)))


def last_sync_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor recorded by the latest map load."""
    return last_cursor(Tables(spark, tables_dir).sync_log.distinct())


def _cursor(spark: SparkSession, tables_dir: str) -> str | None:
    return last_cursor_value(Tables(spark, tables_dir).sync_log)


def filter_wayside_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wayside crosses and shrines edited after the last cursor."""
    t = Tables(spark, tables_dir)
    return ingest.wayside_nodes(t.osm_nodes, _cursor(spark, tables_dir)).select(
        "id", "type", "lat", "lon", "tags", "edited_at")


def _assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pts = ingest.wayside_nodes(t.osm_nodes, _cursor(spark, tables_dir))
    pts = pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return regions.assign_regions(pts, regions.enabled_boxes(t.region_boxes))


def assign_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected map points per enabled fetch region containing them."""
    return _assigned(spark, tables_dir).select("id", "lat", "lon", "voivodeship", "ordinal")


def count_nodes_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected map points per enabled fetch region, zeros included."""
    t = Tables(spark, tables_dir)
    return regions.count_by_region(_assigned(spark, tables_dir), regions.enabled_boxes(t.region_boxes), "node_count")


def bootstrap_osm_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First map load: the stored map points and sync log are created from the responses."""
    t = Tables(spark, tables_dir)
    target, log, staging, quarantine = _osm_stores(spark, tables_dir, work_folder(spark, "bootstrap_osm"), False)
    res = ingest.load_osm_payloads(t.osm_payloads, t.region_boxes, target, log, staging, quarantine, OSM_RUN_AT)
    return res.table


def run_daily_osm_loads(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One map load per fetch day, each from the points and cursor of the day before; one summary row per run."""
    t = Tables(spark, tables_dir)
    folder = store or work_folder(spark, "daily_osm")
    return daily.load_osm_days(t.osm_payloads, t.region_boxes, *_osm_stores(spark, tables_dir, folder),
                               AppendLog(spark, f"{folder}/runs"))


def ingest_osm_payloads(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Daily load of the landed responses into the stored map points.

    With a ``store`` folder, the load continues from the points and cursor
    that an earlier run left there.
    """
    t = Tables(spark, tables_dir)
    target, log, staging, quarantine = _osm_stores(spark, tables_dir, store or work_folder(spark, "ingest_osm_payloads"))
    return ingest.load_osm_payloads(t.osm_payloads, t.region_boxes, target, log, staging, quarantine,
                                    OSM_RUN_AT).table


def ingest_osm_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of wayside nodes edited after the last cursor into the stored map points."""
    t = Tables(spark, tables_dir)
    target, log, staging, _ = _osm_stores(spark, tables_dir, work_folder(spark, "ingest_osm_nodes"))
    return ingest.load_osm_nodes(t.osm_nodes, t.region_boxes, target, log, staging, OSM_RUN_AT).table


def osm_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of the daily payload load, one row per enabled region."""
    t = Tables(spark, tables_dir)
    target, log, staging, quarantine = _osm_stores(spark, tables_dir, work_folder(spark, "osm_ingest_summary"))
    before = log.read()
    res = ingest.load_osm_payloads(t.osm_payloads, t.region_boxes, target, log, staging, quarantine, OSM_RUN_AT)
    parsed = ingest.payload_batch(t.osm_payloads, t.region_boxes).parsed
    return ingest.ingest_summary(parsed, t.region_boxes, res.table, before, OSM_RUN_DATE)


def rerun_osm_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A payload load stopped between merge and cursor, then run again to completion."""
    t = Tables(spark, tables_dir)
    target, log, staging, quarantine = _osm_stores(spark, tables_dir, work_folder(spark, "rerun_osm_ingest"))
    rows_before = log.read().count()
    ingest.load_osm_payloads(t.osm_payloads, t.region_boxes, target, log, staging, quarantine, OSM_RUN_AT,
                             append_cursor=False)
    res = ingest.load_osm_payloads(t.osm_payloads, t.region_boxes, target, log, staging, quarantine, OSM_RUN_AT)
    added = log.read().count() - rows_before
    if res.batch_rows and added != 1:
        raise RuntimeError(f"the rerun appended {added} cursor rows instead of one")
    return res.table


def prune_osm_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored map points still tagged as wayside points on the map; the rest removed."""
    t = Tables(spark, tables_dir)
    pruned = osm_audit.prune(t.osm_objects, t.osm_nodes)
    table = SnapshotTable(spark, f"{work_folder(spark, 'prune_osm_objects')}/osm_objects",
                          schema=schemas.OSM_OBJECTS, partition_by=OSM_PARTITIONS)
    table.write(pruned)
    return table.read()


def dedupe_osm_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored map points reduced to one row per point."""
    t = Tables(spark, tables_dir)
    repaired = osm_audit.dedupe(t.osm_objects, t.region_boxes)
    table = SnapshotTable(spark, f"{work_folder(spark, 'dedupe_osm_objects')}/osm_objects",
                          schema=schemas.OSM_OBJECTS, partition_by=OSM_PARTITIONS)
    table.write(repaired)
    return table.read()


def stale_osm_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored map points removed, retagged or changed on the map since they were loaded."""
    t = Tables(spark, tables_dir)
    return osm_audit.stale(t.osm_objects, t.osm_nodes)


def sync_cursor_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor history with the previous cursor and a flag for cursors that moved back."""
    return osm_audit.cursor_history(Tables(spark, tables_dir).sync_log)


def missed_edit_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of edit time that no map fetch covered, per enabled region."""
    t = Tables(spark, tables_dir)
    return missed_edits.missed_edit_windows(t.osm_payloads, t.sync_log, t.region_boxes, t.osm_nodes)


def osm_counts_by_region_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored map points per region and historic type."""
    return osm_audit.counts_by_region_type(Tables(spark, tables_dir).osm_objects)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _periods(t: Tables) -> DataFrame:
    return models.death_periods(models.persons(t.objects))


def death_timeline_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar decade and age band with its death count, zeros included."""
    t = Tables(spark, tables_dir)
    return reports.death_timeline_calendar(models.death_counts(_periods(t)), models.calendar_years(spark))


def deaths_by_century(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per century of death."""
    return reports.deaths_by_century(_periods(Tables(spark, tables_dir)))


def age_at_death_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age at death statistics per death decade."""
    return reports.age_at_death_by_decade(_periods(Tables(spark, tables_dir)))


def top_surnames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most mentioned surnames."""
    return reports.top_surnames(models.persons(Tables(spark, tables_dir).objects))


def person_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts over the person mentions."""
    return reports.person_quality_counts(models.persons(Tables(spark, tables_dir).objects))


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts over the app records."""
    return reports.record_quality_report(Tables(spark, tables_dir).objects)


def quarantine_bad_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App records in two tables: clean ones as they are, and the ids of quarantined ones with each record's issues."""
    t = Tables(spark, tables_dir)
    folder = work_folder(spark, "quarantine_bad_objects")
    checked = reports.with_reasons(t.objects)
    SnapshotTable(spark, f"{folder}/clean").write(checked.where(F.size("reasons") == 0).select(*t.objects.columns))
    quarantine = SnapshotTable(spark, f"{folder}/quarantine")
    quarantine.write(checked.where(F.size("reasons") > 0).select("_uid", "reasons"))
    return quarantine.read()


def user_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created per user and month."""
    t = Tables(spark, tables_dir)
    return reports.user_activity_by_month(t.objects, t.census)


def persons_by_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and person mentions per record type."""
    return reports.persons_by_record_type(Tables(spark, tables_dir).objects, models.mentions_in_record())


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users with the most records."""
    t = Tables(spark, tables_dir)
    return reports.top_contributors(t.objects, t.census)


def approx_age_quantiles_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age at death per decade."""
    return reports.approx_age_quantiles_by_decade(_periods(Tables(spark, tables_dir)))


def approx_distinct_surnames_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct surnames per death decade."""
    return reports.approx_distinct_surnames_by_decade(_periods(Tables(spark, tables_dir)))


def approx_distinct_creators_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate active creators per month of record creation."""
    return reports.approx_distinct_creators_by_month(Tables(spark, tables_dir).objects)


def census_by_region_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census records per region and decade."""
    return reports.census_by_region_decade(Tables(spark, tables_dir).census)


def shrines_by_type_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrine records per type and decade of their year."""
    return reports.shrines_by_type_decade(models.shrines(Tables(spark, tables_dir).objects))


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTML rows of the duplicate pairs, nearest first; the pair total is written beside them."""
    pairs = models.duplicate_candidates(models.shrines(Tables(spark, tables_dir).objects))
    folder = work_folder(spark, "duplicate_report")
    rows = SnapshotTable(spark, f"{folder}/rows")
    rows.write(reports.duplicate_report(pairs))
    report = rows.read()
    total = report.count()
    SnapshotTable(spark, f"{folder}/summary").write(
        spark.createDataFrame([(total,)], "pair_count bigint"))
    return report.orderBy("distance_m", "record_uid_a", "record_uid_b")


def duplicate_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run date and pair total of the duplicate report, written as a table of their own."""
    bands = reports.duplicate_summary_by_band(
        models.duplicate_positions(models.shrines(Tables(spark, tables_dir).objects)))
    total = bands.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pair_count"))
    summary = SnapshotTable(spark, f"{work_folder(spark, 'duplicate_report_summary')}/summary")
    summary.write(total.select(F.lit(DUPLICATE_RUN_DATE).alias("run_date"), "pair_count"))
    return summary.read()


def calendar_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year from the first to the last recorded death, with its decade and century."""
    return models.death_years(models.death_periods(models.persons(Tables(spark, tables_dir).objects)))


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every app record, with when it applied and what it changed."""
    t = Tables(spark, tables_dir)
    return history.record_history(t.objects, t.object_changes)


def duplicate_summary_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate pairs and records per type and distance band."""
    return reports.duplicate_summary_by_band(
        models.duplicate_positions(models.shrines(Tables(spark, tables_dir).objects)))


def stacked_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions shared exactly by three or more shrine records."""
    return reports.stacked_positions(models.shrines(Tables(spark, tables_dir).objects, keep=("CreateUserID",)))


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate shrine records grouped into connected clusters."""
    return links.duplicate_clusters(models.shrines(Tables(spark, tables_dir).objects))


def _region_box(t: Tables, region: str):
    row = t.region_boxes.where(F.col("voivodeship") == region).select("south", "west", "north", "east").first()
    if row is None:
        raise ValueError(f"no fetch region named {region!r}")
    return row


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App and map points of one region with no counterpart of the other source within 50 m."""
    t = Tables(spark, tables_dir)
    box = _region_box(t, MAP_REGION)
    app = (models.shrines(t.objects)
           .where(F.col("lat").between(box["south"], box["north"]) & F.col("lon").between(box["west"], box["east"]))
           .select("record_uid", "lat", "lon"))
    osm = links.one_per_point(t.osm_objects.where(F.col("voivodeship") == MAP_REGION))
    return links.coverage_gaps(app, osm)


def nearest_osm_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app shrine's nearest map point within 50 m."""
    t = Tables(spark, tables_dir)
    app = models.duplicate_points(models.shrines(t.objects)).select("record_uid", "lat", "lon")
    return links.nearest_match(app, links.one_per_point(t.osm_objects))


def nearest_counterparts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shrine point of either source with the nearest point of the other."""
    t = Tables(spark, tables_dir)
    app = models.duplicate_points(models.shrines(t.objects)).select("record_uid", "lat", "lon")
    return links.nearest_counterparts(app, links.one_per_point(t.osm_objects))


def app_vs_osm_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point density of both sources on a 0.1-degree grid."""
    t = Tables(spark, tables_dir)
    app = models.duplicate_points(models.shrines(t.objects))
    return links.density_grid(app, links.one_per_point(t.osm_objects))


def rebuild_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model rebuilt from the stored tables and published, with rows per model."""
    return marts.rebuild_marts(Tables(spark, tables_dir), work_folder(spark, "marts"), MAP_REGION)


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------

def run_object_stream(spark: SparkSession, tables_dir: str, source: str, pattern: str | None, folder: str,
                      max_files_per_trigger: int | None = None, after_write=None) -> object_stream.StreamRun:
    """The change-feed stream from ``source`` into a copy of the stored records under ``folder``."""
    return object_stream.upsert_object_stream(
        spark, source, pattern, _objects_seeded(spark, tables_dir, folder), f"{folder}/checkpoint",
        AppendLog(spark, f"{folder}/landed_rows"), max_files_per_trigger=max_files_per_trigger,
        after_write=after_write)


def upsert_object_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed change feed applied as a stream, landing day after landing day."""
    source, pattern = table_source(spark, Tables(spark, tables_dir).path("object_changes"))
    return run_object_stream(spark, tables_dir, source, pattern, work_folder(spark, "object_stream")).table


def death_timeline_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per decade and age band over the records after the change feed is applied."""
    records = upsert_object_stream(spark, tables_dir)
    return models.death_timeline(models.death_periods(models.persons(records)))


def landed_changes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys and new keys of the change feed per landing day, from a stream."""
    t = Tables(spark, tables_dir)
    folder = work_folder(spark, "landed_changes")
    source, pattern = table_source(spark, t.path("object_changes"))
    return monitor.landed_changes_per_day(spark, source, pattern, t.objects, f"{folder}/state", f"{folder}/checkpoint")


def upsert_osm_payload_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses merged into the stored map points as a stream, fetch day by fetch day."""
    t = Tables(spark, tables_dir)
    folder = work_folder(spark, "osm_payload_stream")
    target = SnapshotTable(spark, f"{folder}/osm_objects", seed=t.path("osm_objects"),
                           schema=schemas.OSM_OBJECTS, partition_by=OSM_PARTITIONS)
    log = AppendLog(spark, f"{folder}/sync_log")
    source, pattern = table_source(spark, t.path("osm_payloads"))
    return payload_stream.upsert_osm_payload_stream(spark, source, pattern, t.region_boxes,
                                                    target, log,
                                                    SnapshotTable(spark, f"{folder}/quarantine"),
                                                    AppendLog(spark, f"{folder}/responses"),
                                                    f"{folder}/checkpoint")


def score_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-candidate pairs scored by closeness, text similarity and shared creator."""
    t = Tables(spark, tables_dir)
    pairs = models.duplicate_candidates(models.shrines(t.objects))
    creators = t.objects.select(F.col("_uid").alias("record_uid"), "CreateUserID")
    return reports.score_duplicate_pairs(pairs, creators)


def link_census_to_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census household members who are also mentioned in app records."""
    t = Tables(spark, tables_dir)
    return people.link_census_to_persons(t.census, models.persons(t.objects))


def distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person mention with the person it is about."""
    return people.distinct_people(models.persons(Tables(spark, tables_dir).objects, position="person_no"))


def predict_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest type of every imported record."""
    return record_types.predict_record_types(Tables(spark, tables_dir).imported_records)


def death_timeline_changes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landing day of the change feed changed in the death timeline."""
    t = Tables(spark, tables_dir)
    folder = work_folder(spark, "death_timeline_changes")
    return timeline_changes.timeline_changes(t.objects, t.object_changes, SnapshotTable(spark, f"{folder}/moved"),
                                             SnapshotTable(spark, f"{folder}/counts"))
