"""Fetch regions: containment of points in bounding boxes and per-region counts.

The region list is configuration (one row per administrative region), but no
join here depends on it being short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BOXES = 10_000


def enabled_boxes(region_boxes: DataFrame) -> DataFrame:
    """The enabled regions: ordinal, voivodeship, south, west, north, east."""
    return (region_boxes.where(F.col("enabled"))
            .select(F.col("ordinal").cast("long").alias("ordinal"), "voivodeship",
                    "south", "west", "north", "east"))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_BOXES) -> DataFrame:
    """``df`` marked for broadcast when its counted size is at most ``max_rows``; else as it is.

    Region lists are configuration, but their size is still checked before
    every executor is sent a copy; a larger list joins by shuffle instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def assign_regions(points: DataFrame, boxes: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row per point and containing box (edges included), with the box's voivodeship and ordinal.

    Points outside every box are dropped; a point in two overlapping boxes
    gives two rows. Boxes are listed under every one-degree cell they touch,
    so points meet them in an equi-join that works for any number of boxes.
    """
    def degrees(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(low), F.floor(high)))

    b = (boxes.where((F.col("south") <= F.col("north")) & (F.col("west") <= F.col("east")))
         .select(F.col("ordinal").alias("_ordinal"), F.col("voivodeship").alias("_region"),
                 "south", "west", "north", "east")
         .withColumn("_row", degrees("south", "north")).withColumn("_column", degrees("west", "east")))
    cells = points.withColumn("_row", F.floor(lat)).withColumn("_column", F.floor(lon))
    inside = (F.col(lat).between(F.col("south"), F.col("north"))
              & F.col(lon).between(F.col("west"), F.col("east")))
    return (cells.join(b, ["_row", "_column"]).where(inside)
            .drop("south", "west", "north", "east", "_row", "_column")
            .withColumnRenamed("_region", "voivodeship")
            .withColumnRenamed("_ordinal", "ordinal"))


def count_by_region(assigned: DataFrame, boxes: DataFrame, count_col: str = "node_count") -> DataFrame:
    """Rows per configured region, zero for regions with none."""
    counts = assigned.groupBy("voivodeship").agg(F.count(F.lit(1)).alias(count_col))
    return (boxes.select("voivodeship", "ordinal")
            .join(counts, "voivodeship", "left")
            .select("voivodeship", "ordinal", F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)))


def region_ordinals(region_boxes: DataFrame) -> DataFrame:
    """Region name to list ordinal, for tie-breaking between overlapping regions."""
    return region_boxes.select("voivodeship", F.col("ordinal").cast("long").alias("ordinal"))
