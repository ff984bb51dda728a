"""Record and map-point loads: first load, increments, empty batches, reruns."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from wayside import jobs, schemas
from wayside.plans import ingest
from wayside.sources.store import AppendLog, SnapshotTable

SOURCE = ("_id bigint, _uid string, _createdAt timestamp_ntz, _updatedAt timestamp_ntz, Place string, "
          "Persons string, GeoLocalization string")


def t(day, hour=0):
    return dt.datetime(2026, 7, day, hour)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"wayside-{name}-")


def test_first_load_increment_empty_and_rerun(spark):
    root = fresh("records")
    target = SnapshotTable(spark, f"{root}/objects")
    staging = SnapshotTable(spark, f"{root}/staging")
    spec = ingest.RecordSpec(schemas.OBJECTS, schemas.OBJECTS_TEXT_COLUMNS, landed=None)
    src1 = spark.createDataFrame([(1, "a", t(1), t(1), "x", "[]", "g"), (2, "b", t(1), t(2), "y", None, "g")], SOURCE)
    first = ingest.load_records(src1, target, staging, spec)
    assert first.mode == "full" and first.batch_rows == 2
    assert first.table.columns == schemas.OBJECTS.fieldNames()
    src2 = src1.unionByName(spark.createDataFrame(
        [(1, "a", t(5), t(3), "x2", "[]", "g"), (3, "c", t(3), t(3), "z", None, "g"),
         (2, "b", t(1), t(2), "late", None, "g")], SOURCE))
    second = ingest.load_records(src2, target, staging, spec)
    assert second.mode == "incremental" and second.batch_rows == 2
    got = {r["_uid"]: (r["_createdAt"], r["_updatedAt"], r["Place"]) for r in second.table.collect()}
    assert got == {"a": (t(1), t(3), "x2"), "b": (t(1), t(2), "y"), "c": (t(3), t(3), "z")}
    staged_versions = staging.latest_version()
    third = ingest.load_records(src2, target, staging, spec)
    assert third.batch_rows == 0 and not third.staged
    assert staging.latest_version() == staged_versions
    assert sorted(map(tuple, third.table.collect())) == sorted(map(tuple, second.table.collect()))


def test_census_bootstrap_copies_the_batch(spark, sf001):
    out = jobs.ingest_census_bootstrap(spark, sf001)
    census = spark.read.parquet(os.path.join(sf001, "census.parquet"))
    assert out.columns == census.columns
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, census.collect()))


def test_rerun_of_payload_load_converges(spark, sf001):
    once = jobs.ingest_osm_payloads(spark, sf001)
    rerun = jobs.rerun_osm_ingest(spark, sf001)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, rerun.collect()))


def test_payload_load_appends_one_cursor_after_merge(spark, sf001):
    root = fresh("osm")
    tdir = sf001
    target = SnapshotTable(spark, f"{root}/osm", seed=os.path.join(tdir, "osm_objects.parquet"))
    log = AppendLog(spark, f"{root}/log", seed=os.path.join(tdir, "sync_log.parquet"))
    before = log.read().count()
    payloads = spark.read.parquet(os.path.join(tdir, "osm_payloads.parquet"))
    boxes = spark.read.parquet(os.path.join(tdir, "region_boxes.parquet"))
    run_at = dt.datetime(2026, 7, 1, 3, tzinfo=dt.timezone.utc)
    res = ingest.load_osm_payloads(payloads, boxes, target, log, SnapshotTable(spark, f"{root}/stg"),
                                   SnapshotTable(spark, f"{root}/q"), run_at)
    assert res.steps[-2:] == ["merge", "cursor"]
    assert log.read().count() == before + 1
    latest = log.read().orderBy(F.col("run_at").desc()).first()
    valid = []
    for r in payloads.collect():
        try:
            valid.append(json.loads(r["body"]).get("osm3s", {}).get("timestamp_osm_base") or "")
        except ValueError:
            continue
    assert latest["osm_base_timestamp"] == max(v for v in valid if v)
    assert res.table.groupBy("osm_id", "voivodeship").count().where("count > 1").count() == 0
