"""Loads over successive days, each continuing from what the run before stored.

A day's tables are numbered by the day, so a series that stopped can be
started again on the same folder: days already stored are passed over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayside import schemas
from wayside.functions.periods import utc_date
from wayside.operators.watermark import last_cursor_value
from wayside.plans import ingest
from wayside.sources.store import AppendLog, SnapshotTable

EPOCH = dt.date(1970, 1, 1)


def landed_days(rows: DataFrame, landed: str) -> list[dt.date]:
    """The UTC dates on which ``rows`` landed, in order."""
    days = rows.select(utc_date(landed).alias("day")).where(F.col("day").isNotNull()).distinct()
    return sorted(row["day"] for row in days.collect())


def on_day(landed: str, day: dt.date) -> Column:
    """Rows of one UTC date, as bounds that reach the scan."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (F.col(landed) >= F.lit(start)) & (F.col(landed) < F.lit(start + dt.timedelta(days=1)))


def load_object_days(changes: DataFrame, target: SnapshotTable, staging: SnapshotTable,
                     spec: ingest.RecordSpec = ingest.OBJECTS_SPEC) -> DataFrame:
    """One record load per landing day; returns the stored records after the last one.

    Each day adds its changed rows to the stored table, which reads as the merged one.
    """
    for day in landed_days(changes, spec.landed):
        number = (day - EPOCH).days
        if (target.latest_version() or 0) < number:
            ingest.load_record_changes(changes.where(on_day(spec.landed, day)), target, staging, spec, number)
    return target.read().select(*spec.schema.fieldNames())


def load_osm_days(payloads: DataFrame, region_boxes: DataFrame, target: SnapshotTable, sync_log: AppendLog,
                  staging: SnapshotTable, quarantine: SnapshotTable, runs: AppendLog) -> DataFrame:
    """One map load per fetch day, with a summary row per run appended to ``runs`` and returned."""
    for day in landed_days(payloads, "fetched_at"):
        number = (day - EPOCH).days
        if runs.has_version(number):
            continue
        rows = payloads.where(on_day("fetched_at", day))
        newer_since = last_cursor_value(sync_log.read(before=number))
        latest = rows.agg(F.unix_micros(F.max("fetched_at")).alias("t")).first()["t"]
        run_at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
        result = ingest.load_osm_payloads(rows, region_boxes, target, sync_log, staging, quarantine, run_at, version=number)
        stored = result.table.count() if result.table is not None else 0
        runs.append(payloads.sparkSession.createDataFrame(
            [(day, newer_since, result.elements, stored, result.cursor)], schemas.LOAD_RUNS), number)
    return runs.read()
