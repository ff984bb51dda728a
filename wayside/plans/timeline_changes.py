"""Keeps the counts of deaths current from the change feed, without counting all records again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayside.operators.upsert import taken_versions
from wayside.plans import models
from wayside.plans.ingest import OBJECTS_SPEC, stage_batch
from wayside.sources.store import SnapshotTable
from wayside.streaming.object_stream import day_versions

CELL = ("decade_year", "age_bucket_code")
PERSON_COLUMNS = ("_uid", "Address", "GeoLat", "GeoLon", "Persons")


def day_numbers(day: str) -> F.Column:
    """Days since 1970-01-01 as a date."""
    return F.date_from_unix_date(F.col(day).cast("int"))


def timeline_changes(objects: DataFrame, changes: DataFrame, moved: SnapshotTable, counts: SnapshotTable) -> DataFrame:
    """Cells of the death timeline that each landing day changed, with their counts before and after.

    Only records in the change feed are read again: a version that a day
    replaces (written to ``moved`` with the day and -1) is taken off the
    counts, and the one it brings (with 1) is added. The counts as they stand
    after each landing day are written to ``counts``, in one folder a day.
    """
    versions = day_versions(stage_batch(changes, OBJECTS_SPEC))
    held = taken_versions(objects, versions, PERSON_COLUMNS)
    turns = F.array(F.struct(F.col("_from").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("_until").alias("day"), F.lit(-1).alias("sign")))
    moved.write(held.select(*PERSON_COLUMNS, F.inline(turns)).where("day is not null"))
    keep = ("day", "sign")
    periods = models.death_periods(models.persons(moved.read(), keep=keep), keep=keep)
    steps = (models.death_counts(periods, by=("day",), count=F.sum("sign")).where("persons_count != 0")
             .select("day", *CELL, F.col("persons_count").alias("change")))
    start = models.death_counts(models.death_periods(models.persons(objects))).select(
        F.lit(None).cast("long").alias("day"), *CELL, F.col("persons_count").alias("change"))
    cell = Window.partitionBy(*CELL).orderBy("day")
    states = (start.unionByName(steps).withColumn("persons_after", F.sum("change").over(cell))
              .withColumn("until", F.lead("day").over(cell)))
    _write_counts(states, versions.select(F.col("_batch_step").alias("landed")).distinct(), counts)
    return states.where("day is not null").select(
        day_numbers("day").alias("landed_date"), *CELL, (F.col("persons_after") - F.col("change")).alias("persons_before"), "persons_after")


def _write_counts(states: DataFrame, days: DataFrame, counts: SnapshotTable) -> None:
    """All cells as they stand after each of ``days``; both tables are small, with a row for each day at most."""
    ends = days.agg(F.min("landed").alias("first"), F.max("landed").alias("last")).first()
    span = F.sequence(F.coalesce("day", F.lit(ends["first"])), F.coalesce(F.col("until") - 1, F.lit(ends["last"])))
    if ends["first"] is not None:
        after = states.where("persons_after > 0 and coalesce(until, 9999999) > {}".format(ends["first"])).withColumn("landed", F.explode(span))
        counts.write(after.join(days, "landed", "left_semi").select(
            *CELL, F.col("persons_after").alias("persons_count"), day_numbers("landed").alias("landed_date")).repartition("landed_date"))
