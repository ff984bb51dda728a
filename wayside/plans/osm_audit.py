"""Repairs and audits of the stored map points against the map and the load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayside import schemas
from wayside.operators.regions import broadcast_if_small, region_ordinals
from wayside.operators.upsert import latest_per_key
from wayside.plans.ingest import WAYSIDE_KINDS

COMPARED_FIELDS = ("lat", "lon", "name", "material", "start_date", "description")


def current_wayside_keys(nodes: DataFrame, kinds: tuple[str, ...] = WAYSIDE_KINDS) -> DataFrame:
    """The map's full current key set: ids of nodes tagged as wayside points."""
    historic = F.try_element_at("tags", F.lit("historic"))
    return nodes.where((F.col("type") == "node") & historic.isin(*kinds)).select(
        F.col("id").alias("osm_id")).distinct()


def prune(osm_objects: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored rows whose point is still a wayside point on the map; stored repeats stay.

    Deletes are only safe against the full key set; an incremental node batch
    would remove every unchanged point.
    """
    return osm_objects.join(current_wayside_keys(nodes), "osm_id", "left_semi").select(
        *schemas.OSM_OBJECTS.fieldNames())


def dedupe(osm_objects: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """One row per osm_id: latest fetch, then the region of greater ordinal."""
    ordinals = broadcast_if_small(region_ordinals(region_boxes).withColumnRenamed("ordinal", "_ordinal"))
    ranked = osm_objects.join(ordinals, "voivodeship", "left")
    return latest_per_key(ranked, ["osm_id"], [F.col("fetched_at"), F.col("_ordinal")]).select(
        *schemas.OSM_OBJECTS.fieldNames())


def stale(osm_objects: DataFrame, nodes: DataFrame, kinds: tuple[str, ...] = WAYSIDE_KINDS) -> DataFrame:
    """Stored points that the map has removed, retagged or changed: ``osm_id, status``.

    Node rows equal in id are copies, so one per id is the current state.
    A point is 'changed' when any of its stored rows differs from the node in
    position or in the name, material, start date or description tags
    (NULL equals NULL).
    """
    def tag(k: str):
        return F.try_element_at(F.col("_tags"), F.lit(k))

    current = nodes.dropDuplicates(["id"]).select(
        F.col("id").alias("_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
        F.col("tags").alias("_tags"))
    joined = osm_objects.join(current, F.col("osm_id") == F.col("_id"), "left")
    node_value = {"lat": F.col("_lat"), "lon": F.col("_lon")}
    differs = None
    for c in COMPARED_FIELDS:
        d = ~F.col(c).eqNullSafe(node_value.get(c, tag(c)))
        differs = d if differs is None else differs | d
    flagged = joined.select(
        "osm_id",
        F.col("_id").isNull().alias("_removed"),
        (F.col("_id").isNotNull() & ~F.coalesce(tag("historic").isin(*kinds), F.lit(False))).alias("_retagged"),
        differs.alias("_changed"))
    per_point = flagged.groupBy("osm_id").agg(
        F.max("_removed").alias("removed"), F.max("_retagged").alias("retagged"), F.max("_changed").alias("changed"))
    status = (F.when(F.col("removed"), F.lit("removed"))
              .when(F.col("retagged"), F.lit("retagged"))
              .when(F.col("changed"), F.lit("changed")))
    return per_point.select("osm_id", status.alias("status")).where(F.col("status").isNotNull())


def cursor_history(sync_log: DataFrame) -> DataFrame:
    """Each distinct recorded run with the previous run's cursor and a moved-back flag.

    The log holds one row per load run (a few hundred a year), so ordering it
    in a single partition is bounded.
    """
    runs = sync_log.select("run_at", "osm_base_timestamp").distinct()
    w = Window.orderBy("run_at", "osm_base_timestamp")
    prev = F.lag("osm_base_timestamp").over(w)
    return (runs.withColumn("previous_cursor", prev)
            .withColumn("moved_back", F.coalesce(F.col("osm_base_timestamp") < F.col("previous_cursor"),
                                                 F.lit(False)))
            .select("run_at", "osm_base_timestamp", "previous_cursor", "moved_back"))


def counts_by_region_type(osm_objects: DataFrame) -> DataFrame:
    """Distinct stored points per region and historic type."""
    return (osm_objects.groupBy("voivodeship", "historic_type")
            .agg(F.countDistinct("osm_id").alias("points")))
