"""Streams: the change-feed stream equals the batch application of every landing day, and survives restarts."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq


from wayside import jobs
from wayside.sources.store import AppendLog, SnapshotTable
from wayside.streaming import payload_stream

UTC = dt.timezone.utc


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def _change(uid, landed_day, updated, place, hour=2):
    landed = dt.datetime(2026, 7, landed_day, hour, 0, tzinfo=UTC)
    upd = None if updated is None else dt.datetime(2026, 6, updated, 12, 0)
    return (1, uid, dt.datetime(2026, 1, 1), upd, place, landed)


def test_payload_stream_equals_payload_load(spark, sf001):
    streamed = jobs.upsert_osm_payload_stream(spark, sf001)
    loaded = jobs.ingest_osm_payloads(spark, sf001)
    assert rows(streamed) == rows(loaded)


def test_landed_changes_per_day(spark, sf001):
    got = {r["landed_date"]: (r["rows"], r["keys"], r["new_keys"]) for r in
           jobs.landed_changes_per_day(spark, sf001).collect()}
    changes = pq.read_table(os.path.join(sf001, "object_changes.parquet"), columns=["_uid", "_landed_at"]).to_pandas()
    known = set(pq.read_table(os.path.join(sf001, "objects.parquet"), columns=["_uid"]).to_pandas()["_uid"])
    changes["day"] = changes["_landed_at"].dt.tz_convert("UTC").dt.date
    want = {}
    for day, g in changes.groupby("day"):
        keys = set(g["_uid"])
        want[day] = (len(g), len(keys), len(keys - known))
    assert got == want


def test_split_landing_days_give_the_same_records(spark, sf0001, tmp_path):
    changes = spark.read.parquet(os.path.join(sf0001, "object_changes.parquet"))
    # Both files hold rows of every landing day.
    changes.where("crc32(_uid) % 2 = 0").coalesce(1).write.parquet(f"{tmp_path}/landing/1")
    changes.where("crc32(_uid) % 2 = 1 or month(_landed_at) = 7").coalesce(1).write.parquet(f"{tmp_path}/landing/2")
    split = jobs.run_object_stream(spark, sf0001, f"{tmp_path}/landing/*", "*.parquet", f"{tmp_path}/store",
                                   max_files_per_trigger=1)
    assert len(split.batches) == 2
    assert rows(split.table) == rows(jobs.upsert_object_stream(spark, sf0001))


def test_split_fetch_days_give_the_same_points_and_log(spark, sf0001, tmp_path):
    boxes = spark.read.parquet(os.path.join(sf0001, "region_boxes.parquet"))
    payloads = spark.read.parquet(os.path.join(sf0001, "osm_payloads.parquet"))
    regions = sorted(r[0] for r in payloads.select("voivodeship").distinct().collect())
    for region in regions:
        for folder in ("whole", "split"):
            (payloads.where(payloads["voivodeship"] == region).coalesce(1)
             .write.parquet(f"{tmp_path}/{folder}/{region}"))

    def run(folder, files):
        store = f"{tmp_path}/{folder}-store"
        log = AppendLog(spark, f"{store}/log")
        target = SnapshotTable(spark, f"{store}/points", seed=os.path.join(sf0001, "osm_objects.parquet"))
        table = payload_stream.upsert_osm_payload_stream(
            spark, f"{tmp_path}/{folder}/*", "*.parquet", boxes, target, log, SnapshotTable(spark, f"{store}/bad"),
            AppendLog(spark, f"{store}/responses"), f"{store}/checkpoint", files)
        return rows(table), rows(log.read())

    assert run("split", 1) == run("whole", 10)
