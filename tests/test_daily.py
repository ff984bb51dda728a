"""Loads that continue from the tables of the run before, and what loads write."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wayside import jobs, schemas
from wayside.functions.periods import utc_date
from wayside.plans.daily import EPOCH, load_object_days, load_osm_days
from wayside.plans.ingest import OBJECTS_SPEC, load_osm_payloads, load_records
from wayside.sources.store import AppendLog, SnapshotTable


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_record_days_continue_after_a_stop(spark, sf0001, tmp_path):
    whole = jobs.run_daily_object_loads(spark, sf0001)
    changes = spark.read.parquet(os.path.join(sf0001, "object_changes.parquet"))
    first_days = os.path.join(tmp_path, "tables")
    days = [row[0] for row in changes.select(utc_date("_landed_at")).distinct().orderBy(1).collect()]
    changes.where(utc_date("_landed_at") <= F.lit(days[len(days) // 2])).write.parquet(f"{first_days}/object_changes.parquet")
    spark.read.parquet(os.path.join(sf0001, "objects.parquet")).write.parquet(f"{first_days}/objects.parquet")
    store = os.path.join(tmp_path, "store")
    jobs.run_daily_object_loads(spark, first_days, store)
    stored = SnapshotTable(spark, f"{store}/objects").latest_version()
    assert sorted_rows(jobs.run_daily_object_loads(spark, sf0001, store)) == sorted_rows(whole)
    assert SnapshotTable(spark, f"{store}/objects").latest_version() > stored


def test_map_days_append_a_cursor_after_each_merge(spark, sf0001, tmp_path):
    runs = jobs.run_daily_osm_loads(spark, sf0001, str(tmp_path)).orderBy("run_date").collect()
    log = AppendLog(spark, f"{tmp_path}/sync_log").read().orderBy("run_at").collect()
    assert [row["osm_base_timestamp"] for row in log] == [run["next_cursor"] for run in runs if run["next_cursor"]]
    cursors = [run["next_cursor"] for run in runs]
    for before, run in zip(cursors, runs[1:], strict=False):
        assert before is None or run["newer_since"] == before
    assert sorted_rows(jobs.run_daily_osm_loads(spark, sf0001, str(tmp_path))) == sorted(map(tuple, runs), key=repr)
    points = SnapshotTable(spark, f"{tmp_path}/osm_objects").read()
    assert points.count() == runs[-1]["raw_count"]


def test_a_load_without_news_keeps_columns_and_staging(spark, sf0001, tmp_path):
    objects = spark.read.parquet(os.path.join(sf0001, "objects.parquet"))
    target = SnapshotTable(spark, f"{tmp_path}/objects", seed=os.path.join(sf0001, "objects.parquet"))
    staging = SnapshotTable(spark, f"{tmp_path}/staging")
    old = objects.where("_updatedAt is null").withColumn("_landed_at", F.current_timestamp())
    result = load_records(old, target, staging, OBJECTS_SPEC)
    assert (result.batch_rows, result.table.columns, staging.exists()) == (0, OBJECTS_SPEC.schema.fieldNames(), False)


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("objects", "object_changes"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted_rows(jobs.upsert_object_stream(spark, str(tmp_path))) == sorted_rows(jobs.upsert_object_stream(spark, sf0001))


def test_a_map_day_stopped_before_its_summary_counts_once(spark, tmp_path):
    body = '{"osm3s":{"timestamp_osm_base":"2026-06-02T01:00:00Z"},"elements":[{"type":"node","id":1,"lat":50.0,"lon":20.0}]}'
    payloads = spark.sql(f"select 'north' as voivodeship, timestamp'2026-06-02 02:00:00' as fetched_at, '{body}' as body")
    boxes = spark.sql("select 1L as ordinal, 'north' as voivodeship, 49.0D as south, 19.0D as west, 51.0D as north, 21.0D as east, true as enabled")
    target = SnapshotTable(spark, f"{tmp_path}/points", schema=schemas.OSM_OBJECTS, partition_by=("voivodeship",))
    log, runs = AppendLog(spark, f"{tmp_path}/sync_log"), AppendLog(spark, f"{tmp_path}/runs")
    staging, quarantine = SnapshotTable(spark, f"{tmp_path}/staging"), SnapshotTable(spark, f"{tmp_path}/quarantine")
    day = dt.date(2026, 6, 2)
    load_osm_payloads(payloads, boxes, target, log, staging, quarantine, dt.datetime(2026, 6, 2, 2), version=(day - EPOCH).days)
    summary = load_osm_days(payloads, boxes, target, log, staging, quarantine, runs).collect()
    assert [tuple(row) for row in summary] == [(day, None, 1, 1, "2026-06-02T01:00:00Z")]
    assert log.read().count() == 1


def test_a_record_day_stores_only_the_rows_it_changes(spark, tmp_path):
    # Records and changes are made up for the test.
    columns = "_id bigint, _uid string, _createdAt timestamp_ntz, _updatedAt timestamp_ntz, Place string"
    old, stamp = dt.datetime(2025, 1, 1), lambda day: dt.datetime(2026, 6, day)
    spark.createDataFrame([(i, uid, old, stamp(1), uid) for i, uid in enumerate("abc")], columns).write.parquet(f"{tmp_path}/seed")
    changes = spark.createDataFrame(
        [(0, "a", stamp(2), stamp(2), "a2", stamp(2)), (3, "d", stamp(2), stamp(2), "d2", stamp(2)),
         (0, "a", stamp(3), stamp(3), "a3", stamp(3)), (1, "b", stamp(3), stamp(1), "late", stamp(3))], f"{columns}, _landed_at timestamp")
    target = SnapshotTable(spark, f"{tmp_path}/objects", seed=f"{tmp_path}/seed")
    stored = load_object_days(changes, target, SnapshotTable(spark, f"{tmp_path}/staging")).collect()
    assert sorted((row["_uid"], row["Place"], row["_createdAt"]) for row in stored) == [
        ("a", "a3", old), ("b", "b", old), ("c", "c", old), ("d", "d2", stamp(2))]
    assert [spark.read.parquet(path).count() for _, path in target.versions()] == [2, 1]
