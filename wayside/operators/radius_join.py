"""Distance joins: all pairs of points within a radius, as an equi-join on grid cells.

Spark has no spatial join, and a plain join on the type key would compare
every pair of points of one type. Instead each point is placed in a cube of
an Earth-centred grid (x, y, z in metres), so the grid has no seam at the
antimeridian and no singularity at the poles:

1. Cubes have side ``2q`` with ``q`` a hair above the radius.
2. The left side is repeated for every cube that its ``±q`` box touches (at
   most eight); the right side keeps its own cube only.
3. The two sides are equi-joined on the keys and the cube, and the exact
   great-circle distance filters the candidates.

A chord is never longer than its arc, so every pair within the radius shares
a cube: no pair is missed, and because the right side sits in one cube no
pair is produced twice.

Positions where many points pile up (a default position entered by mistake)
make one cube hot, and the pairs there are genuinely quadratic. Cubes whose
right-side count exceeds ``hot_cell_rows`` are salted: their left rows are
spread over ``ceil(count / hot_cell_rows)`` buckets and their right rows are
repeated into each bucket, so the pair work of one cube runs in many tasks.
The list of hot cubes has at most ``rows / hot_cell_rows`` entries; it is
broadcast only when its counted size is under ``broadcast_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayside.functions.geo import EARTH_RADIUS_M, distance_m, ecef

DEFAULT_HOT_CELL_ROWS = 5_000
DEFAULT_BROADCAST_ROWS = 200_000
_CELL = ("_cx", "_cy", "_cz")


def _with_xyz(df: DataFrame, lat: str, lon: str, earth_radius_m: float) -> DataFrame:
    x, y, z = ecef(lat, lon, earth_radius_m)
    return df.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def _own_cell(df: DataFrame, side: float) -> DataFrame:
    return df.select(
        "*",
        *[F.floor(F.col(f"_{a}") / side).alias(f"_c{a}") for a in "xyz"],
    ).drop("_x", "_y", "_z")


def _touched_cells(df: DataFrame, side: float, q: float) -> DataFrame:
    for a in "xyz":
        v = F.col(f"_{a}")
        cells = F.array_distinct(F.array(F.floor((v - q) / side), F.floor((v + q) / side)))
        df = df.withColumn(f"_c{a}", F.explode(cells))
    return df.drop("_x", "_y", "_z")


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    on: list[tuple[str, str]] | None = None,
    condition: Column | None = None,
    left_id: str | None = None,
    distance_col: str = "distance",
    earth_radius_m: float = EARTH_RADIUS_M,
    hot_cell_rows: int = DEFAULT_HOT_CELL_ROWS,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """All (left, right) row pairs whose points lie within ``radius_m`` metres.

    Column names of the two sides must not overlap. ``on`` lists extra
    equality keys as ``(left_col, right_col)`` pairs and ``condition`` an
    extra filter over both sides (for example ``a_id < b_id``). Rows with a
    NULL coordinate never match. ``left_id`` names a column that spreads a
    hot cube's left rows over its salt buckets; it should be unique per
    row (default: a hash of all left columns). The result has both sides' columns plus
    ``distance_col``, the unrounded distance in metres.
    """
    on = on or []
    q = radius_m * (1 + 1e-6)
    side = 2 * q
    a = _touched_cells(_with_xyz(left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull()),
                                 left_lat, left_lon, earth_radius_m), side, q)
    b = _own_cell(_with_xyz(right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull()),
                            right_lat, right_lon, earth_radius_m), side)

    b_keys = [r for _, r in on] + list(_CELL)
    hot = (b.groupBy(*b_keys).count()
           .where(F.col("count") > hot_cell_rows)
           .select(*b_keys, F.ceil(F.col("count") / hot_cell_rows).cast("int").alias("_salts")))
    n_hot = hot.count()
    if n_hot:
        hot_side = F.broadcast(hot) if n_hot <= broadcast_rows else hot
        salt_key = F.col(left_id) if left_id else F.struct(*[F.col(f"`{c}`") for c in left.columns])
        a_hot = hot_side.select(*[F.col(r).alias(f"_h_{r}") for r in b_keys], "_salts")
        a = (a.join(a_hot, [F.col(lc) == F.col(f"_h_{r}") for lc, r in zip([lc for lc, _ in on] + list(_CELL), b_keys)],
                    "left")
             .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                         .otherwise(F.pmod(F.xxhash64(salt_key), F.col("_salts"))))
             .drop("_salts", *[f"_h_{r}" for r in b_keys]))
        b = (b.join(hot_side, b_keys, "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
             .drop("_salts"))
        cell_keys = list(_CELL) + ["_salt"]
    else:
        cell_keys = list(_CELL)

    b = b.select(*[c for c in b.columns if c not in cell_keys],
                 *[F.col(c).alias(f"_r{c}") for c in cell_keys])
    cond = [F.col(c) == F.col(f"_r{c}") for c in cell_keys]
    cond += [F.col(lc) == F.col(rc) for lc, rc in on]
    joined = a.join(b, cond, "inner")
    if condition is not None:
        joined = joined.where(condition)
    d = distance_m(left_lat, left_lon, right_lat, right_lon, earth_radius_m)
    return (joined.withColumn(distance_col, d)
            .where(F.col(distance_col) <= F.lit(radius_m))
            .drop(*cell_keys, *[f"_r{c}" for c in cell_keys]))

