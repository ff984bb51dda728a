"""Links between the two point sources and among app records: matches, gaps, clusters and density.

Questions that only need to know whether a point has a partner nearby, or
which partner is nearest, depend on positions, not on records. They are
answered on distinct positions and mapped back to the records by an equi-join
on the exact coordinates, so a pile of records at one spot costs one
position, not a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.functions import valid_coords
from wayside.functions.geo import EARTH_RADIUS_M
from wayside.operators.components import connected_components
from wayside.operators.nearest import nearest_targets
from wayside.operators.radius_join import radius_join
from wayside.plans.models import DUPLICATE_RADIUS_M, duplicate_pairs, duplicate_points, duplicate_positions
from wayside.session import checkpoint_root


def one_per_point(osm_objects: DataFrame) -> DataFrame:
    """Stored map points with valid coordinates, one row per osm_id.

    Stored repeats of a point agree on its coordinates, so any of them
    stands for the point.
    """
    return (osm_objects.where(valid_coords("lat", "lon"))
            .groupBy("osm_id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon")))


def _positions(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(F.col("lat").alias(f"{prefix}_lat"), F.col("lon").alias(f"{prefix}_lon")).distinct()


def coverage_gaps(app_points: DataFrame, map_points: DataFrame, radius_m: float = DUPLICATE_RADIUS_M,
                  earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Points of either source with no point of the other source within ``radius_m``.

    ``app_points`` has record_uid, lat, lon and ``map_points`` osm_id, lat,
    lon. Output: pin_source, source_record_id, lat, lon.
    """
    pairs = radius_join(_positions(app_points, "a"), _positions(map_points, "b"), radius_m,
                        "a_lat", "a_lon", "b_lat", "b_lon", earth_radius_m=earth_radius_m)
    matched_a = pairs.select(F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon")).distinct()
    matched_b = pairs.select(F.col("b_lat").alias("lat"), F.col("b_lon").alias("lon")).distinct()
    app_gaps = (app_points.join(matched_a, ["lat", "lon"], "left_anti")
                .select(F.lit("app").alias("pin_source"), F.col("record_uid").alias("source_record_id"),
                        "lat", "lon"))
    map_gaps = (map_points.join(matched_b, ["lat", "lon"], "left_anti")
                .select(F.lit("osm").alias("pin_source"), F.col("osm_id").cast("string").alias("source_record_id"),
                        "lat", "lon"))
    return app_gaps.unionByName(map_gaps)


def nearest_match(app_points: DataFrame, map_points: DataFrame, radius_m: float = DUPLICATE_RADIUS_M,
                  earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Each app point's nearest map point within ``radius_m`` (ties by smaller osm_id).

    Map points at one position collapse to their smallest osm_id, which wins
    any tie there. Output: record_uid, osm_id, distance_m (unrounded); app
    points with no map point in range are absent.
    """
    map_pos = (map_points.groupBy(F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
               .agg(F.min("osm_id").alias("b_id")))
    pairs = radius_join(_positions(app_points, "a"), map_pos, radius_m, "a_lat", "a_lon", "b_lat", "b_lon",
                        distance_col="d", earth_radius_m=earth_radius_m)
    best = (pairs.groupBy(F.col("a_lat").alias("lat"), F.col("a_lon").alias("lon"))
            .agg(F.min(F.struct("d", "b_id")).alias("_best")))
    return (app_points.join(best, ["lat", "lon"], "inner")
            .select("record_uid", F.col("_best.b_id").alias("osm_id"), F.col("_best.d").alias("distance_m")))


def nearest_counterparts(app_points: DataFrame, map_points: DataFrame) -> DataFrame:
    """For every point of either source the nearest point of the other, however far away.

    ``app_points`` has record_uid, lat, lon and ``map_points`` osm_id, lat,
    lon. Output: pin_source, source_record_id, nearest_id, distance_m; the
    last two are NULL if the other source has no points. Of equally near
    points the smallest id wins (map points by number).
    """
    checkpoint_root(app_points.sparkSession)
    none = F.lit(None)
    points = (app_points.select(F.lit("app").alias("pin_source"), "lat", "lon", none.cast("long").alias("number"), F.col("record_uid").alias("text"))
              .unionByName(map_points.select(F.lit("osm").alias("pin_source"), "lat", "lon", F.col("osm_id").alias("number"),
                                             F.col("osm_id").cast("string").alias("text"))))
    positions = points.groupBy("pin_source", "lat", "lon").agg(F.min(F.struct("number", "text")).alias("id")).checkpoint()
    other = F.when(F.col("pin_source") == "app", "osm").otherwise("app")
    nearest = nearest_targets(positions.select(other.alias("among"), "lat", "lon"),
                              positions.select(F.col("pin_source").alias("among"), "lat", "lon", "id"))
    return (points.withColumn("among", other).join(nearest, ["among", "lat", "lon"], "left")
            .select("pin_source", F.col("text").alias("source_record_id"), F.col("id.text").alias("nearest_id"), "distance_m"))


def duplicate_clusters(shrines_df: DataFrame) -> DataFrame:
    """Records linked through chains of duplicate pairs, grouped into components.

    Output per record in any pair: record_uid, cluster_id (smallest
    record_uid of its component), cluster_size and the shared type. Records at
    one position are linked through its smallest record_uid, so only positions
    are searched and joined.
    """
    checkpoint_root(shrines_df.sparkSession)
    positions = duplicate_positions(shrines_df).checkpoint()
    pairs = duplicate_pairs(positions.drop("records"))
    groups = (connected_components(pairs, "record_uid_a", "record_uid_b")
              .select(F.col("vertex").alias("record_uid"), F.col("component")))
    placed = (positions.join(groups, "record_uid", "left")
              .where((F.col("records") > 1) | F.col("component").isNotNull())
              .withColumn("cluster_id", F.coalesce("component", "record_uid")))
    sizes = placed.groupBy("cluster_id").agg(F.sum("records").alias("cluster_size"))
    named = placed.join(sizes, "cluster_id").select("custom_document_type_id", "lat", "lon", "cluster_id", "cluster_size")
    return (duplicate_points(shrines_df).select("record_uid", "custom_document_type_id", "lat", "lon")
            .join(named, ["custom_document_type_id", "lat", "lon"])
            .select("record_uid", "cluster_id", "cluster_size", F.col("custom_document_type_id").alias("type_id")))


def density_grid(app_points: DataFrame, map_points: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Points of each source per grid cell of ``1 / cells_per_degree`` degrees.

    Both sources are tagged and unioned, then counted in one aggregation.
    """
    def tagged(df: DataFrame, app: int) -> DataFrame:
        return df.select(F.floor(F.col("lat") * cells_per_degree).alias("cell_lat10"),
                         F.floor(F.col("lon") * cells_per_degree).alias("cell_lon10"),
                         F.lit(app).alias("_app"), F.lit(1 - app).alias("_osm"))
    rows = tagged(app_points, 1).unionByName(tagged(map_points, 0))
    return (rows.groupBy("cell_lat10", "cell_lon10")
            .agg(F.sum("_app").cast("long").alias("app_points"), F.sum("_osm").cast("long").alias("osm_points")))
