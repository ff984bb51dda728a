"""Finds map edits that no fetch covered, so that they can be fetched again.

A fetch asks for edits after the cursor of the run before and gets those up to
its own base timestamp. Its region misses a span when the response was broken,
or when the cursor ran ahead of the region's own base timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayside.functions.periods import utc_date
from wayside.operators.regions import assign_regions, enabled_boxes
from wayside.operators.watermark import last_cursor
from wayside.plans.ingest import wayside_nodes
from wayside.sources.payloads import STATUS_INVALID, STATUS_OK, distinct_payloads, parse_payloads

#: Stands for "no lower bound".
ALWAYS = "0001-01-01 00:00:00"


def instant(text: Column | str) -> Column:
    """An ISO-8601 time as a timestamp; NULL for anything else."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}"), text.try_cast("timestamp"))


def run_cursors(parsed: DataFrame, sync_log: DataFrame) -> DataFrame:
    """``day, since, next_since``: the cursor that each fetch day starts from, and the one it leaves.

    A day's cursor is the greatest base timestamp of its valid bodies; a day
    without elements or base timestamps leaves the cursor as it is. There is
    one row per fetch day, so they are put in order in one task.
    """
    base = F.when(F.col("status") != STATUS_INVALID, F.nullif("base_timestamp", F.lit("")))
    days = parsed.groupBy("day").agg(F.max("fetched_at").alias("run_at"), F.sum(F.size("_elements")).alias("elements"), F.max(base).alias("cursor"))
    logged = last_cursor(sync_log).select(F.lit(None).cast("date").alias("day"), "run_at", F.col("osm_base_timestamp").alias("cursor"))
    runs = days.select("day", "run_at", F.when(F.col("elements") > 0, F.col("cursor")).alias("cursor")).unionByName(logged)
    # A run counts as the latest only if its run time is later than that of the log's rows.
    order = Window.orderBy(F.col("day").asc_nulls_first())
    later = runs.withColumn("logged_at", F.first("run_at").over(order)).withColumn(
        "cursor", F.when(F.col("day").isNull() | (F.col("run_at") >= F.col("logged_at")), F.col("cursor")))
    return later.select("day", F.last("cursor", True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("since"),
                        F.last("cursor", True).over(order).alias("next_since")).where("day is not null")


def missed_edit_windows(payloads: DataFrame, sync_log: DataFrame, region_boxes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Spans of edit time that no fetch of an enabled region covered, and how many wayside points were edited in each.

    Returns ``voivodeship, missed_from, missed_to, missed_points``: edits after
    ``missed_from`` (NULL: from the beginning) up to and including
    ``missed_to``. What counts lies between the first run's cursor and the
    one that a further run would start from.
    """
    parsed = parse_payloads(distinct_payloads(payloads)).withColumn("day", utc_date("fetched_at"))
    runs = run_cursors(parsed, sync_log).select(
        "day", F.coalesce(instant("since"), F.lit(ALWAYS).cast("timestamp")).alias("since"), instant("next_since").alias("next_since"))
    bounds = runs.agg(F.unix_micros(F.min_by("since", "day")).alias("first"), F.unix_micros(F.max_by("next_since", "day")).alias("end")).first()
    first, end = (F.timestamp_micros(F.lit(bounds[name]).cast("long")) for name in ("first", "end"))
    boxes = enabled_boxes(region_boxes)
    fetched = (parsed.where(F.col("status") == STATUS_OK).join(runs, "day")
               .select("voivodeship", F.col("since").alias("covered_from"), instant("base_timestamp").alias("covered_to")).where("covered_to > covered_from"))
    # An empty span at the end closes the last gap.
    ends = boxes.select("voivodeship", end.alias("covered_from"), end.alias("covered_to"))
    before = Window.partitionBy("voivodeship").orderBy("covered_from", "covered_to").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (fetched.unionByName(ends).withColumn("reached", F.max("covered_to").over(before)).join(boxes.select("voivodeship"), "voivodeship", "left_semi")
            .select("voivodeship", F.greatest("reached", first).alias("missed_from"), F.least("covered_from", end).alias("missed_to"))
            .where("missed_to > missed_from"))
    points = (assign_regions(wayside_nodes(nodes, None).where("lat is not null and lon is not null"), boxes)
              .select(F.col("voivodeship").alias("region"), "id", "edited_at"))
    inside = (F.col("region") == F.col("voivodeship")) & (F.col("edited_at") > F.col("missed_from")) & (F.col("edited_at") <= F.col("missed_to"))
    return (gaps.join(points, inside, "left").groupBy("voivodeship", "missed_from", "missed_to")
            .agg(F.count("id").alias("missed_points"))
            .select("voivodeship", F.when(F.col("missed_from") > F.lit(ALWAYS).cast("timestamp"), F.col("missed_from")).alias("missed_from"),
                    "missed_to", "missed_points"))
