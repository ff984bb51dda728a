"""Nearest neighbours on the sphere at any distance.

A join within a radius cannot find a neighbour of unknown distance without
pairing everything in reach. Here the targets are sorted along a curve that
keeps neighbours together, and cut into parts. A few targets of every part are
known to all tasks. The nearest of them bounds how far a query has to look, so
it only goes to the parts whose bounding box lies within that distance: mostly
one, however the points lie. Earth-centred coordinates have no border at the
poles or the antimeridian.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayside.functions.geo import EARTH_RADIUS_M, distance_m, ecef
from wayside.session import work_folder
from wayside.sources.store import materialize

#: Targets of a part, and queries compared with it at once.
PART_ROWS = 50_000
#: One target in so many is known to all tasks. It bounds the search and leaves no target out.
SEEN_EVERY = 1_024
#: Targets so much farther than the nearest, in metres, count as equally near.
TIE_M = 0.001
AXES = ("x", "y", "z")
#: Halvings of each axis along the curve; the last cubes measure 12 m.
CURVE_BITS = 20
#: Targets measured one by one, and distances held at once.
LEAF_ROWS, BLOCK = 64, 1_000_000


def _curve(radius_m: float) -> Column:
    """Position on a curve through nested cubes: the bits of the three axes in turn."""
    cells = [F.floor((F.col(a) / radius_m + 1) * (2 ** (CURVE_BITS - 1) - 1)) for a in AXES]
    return F.aggregate(F.sequence(F.lit(0), F.lit(CURVE_BITS - 1)), F.lit(0).cast("long"), lambda bits, bit: sum(
        (F.call_function("shiftleft", F.call_function("shiftright", cell, bit).bitwiseAND(F.lit(1)), 3 * bit + i)
         for i, cell in enumerate(cells)), bits))


def _outside(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each point from a box."""
    return np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(1))


def _halves(at: np.ndarray, rows: np.ndarray) -> tuple:
    """The points ``rows`` as a box that is halved until few are left: ``low, high, rows, halves``."""
    own = at[rows]
    low, high = own.min(0), own.max(0)
    if len(rows) <= LEAF_ROWS:
        return low, high, rows, ()
    half = len(rows) // 2
    rows = rows[np.argpartition(own[:, np.argmax(high - low)], half)]
    return low, high, rows, (_halves(at, rows[:half]), _halves(at, rows[half:]))


def nearest_pairs(queries: np.ndarray, targets: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of each query and its targets up to ``slack`` farther than the nearest; and each query's least distance."""
    least = np.full(len(queries), np.inf)
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def visit(rows: np.ndarray, box: tuple) -> None:
        low, high, inside, halves = box
        rows = rows[_outside(queries[rows], low, high) <= least[rows] + slack]
        if not len(rows):
            return
        if halves:
            first, second = halves
            closer = _outside(queries[rows], *first[:2]) <= _outside(queries[rows], *second[:2])
            for some, half in ((closer, first), (~closer, second), (closer, second), (~closer, first)):
                visit(rows[some], half)
            return
        for some in np.array_split(rows, len(rows) * len(inside) // BLOCK + 1):
            apart = np.sqrt(sum((queries[some, a][:, None] - targets[inside, a]) ** 2 for a in range(len(AXES))))
            least[some] = np.minimum(least[some], apart.min(1))
            query, target = np.nonzero(apart <= least[some][:, None] + slack)
            found.append((some[query], inside[target], apart[query, target]))

    if len(targets):
        visit(np.arange(len(queries)), _halves(targets, np.arange(len(targets))))
    query, target, apart = (np.concatenate(column) for column in zip(*found, strict=True))
    near = apart <= least[query] + slack
    return query[near], target[near], least


def _at(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([np.asarray(rows.column(a)) for a in AXES], axis=1)


def _parts_in_reach(targets: DataFrame, seen_every: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that repeats each query for every part that may hold its nearest target."""
    at = F.array(*AXES)
    boxes = targets.groupBy("among", "part").agg(
        *[F.array(*[how(a) for a in AXES]).alias(name) for name, how in (("low", F.min), ("high", F.max))],
        F.min(at).alias("one")).collect()
    seen = targets.where(F.pmod(F.xxhash64("lat", "lon"), F.lit(seen_every)) == 0).select("among", at.alias("one")).collect()
    known = {}
    for among in {box["among"] for box in boxes}:
        own = [box for box in boxes if box["among"] == among]
        known[among] = (np.array([row["one"] for row in (*own, *seen) if row["among"] == among]),
                        [(box["part"], np.array(box["low"]), np.array(box["high"])) for box in own])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for among, (some, parts) in known.items():
                own = batch.filter(pc.equal(batch.column("among"), among))
                places = _at(own)
                reach = nearest_pairs(places, some, 0.0)[2] + 2 * TIE_M
                for part, low, high in parts:
                    near = own.take(pa.array(np.flatnonzero(_outside(places, low, high) <= reach)))
                    if near.num_rows:
                        yield near.append_column("part", pa.array(np.full(near.num_rows, part, np.int32)))

    return run


def _match(queries: pa.Table, targets: pa.Table) -> pa.Table:
    """Each query with the targets of one part that may be its nearest."""
    query, target, _ = nearest_pairs(_at(queries), _at(targets), 2 * TIE_M)
    own, other = queries.select(["among", "lat", "lon"]).take(pa.array(query)), targets.take(pa.array(target))
    return pa.table([*own.columns, *(other.column(c) for c in ("lat", "lon", "id"))],
                    names=["among", "lat", "lon", "_lat", "_lon", "id"])


def nearest_targets(queries: DataFrame, targets: DataFrame, radius_m: float = EARTH_RADIUS_M,
                    part_rows: int = PART_ROWS, seen_every: int = SEEN_EVERY) -> DataFrame:
    """For each query the nearest target of its group: ``among, lat, lon, id, distance_m``.

    ``queries`` has distinct ``among, lat, lon`` and ``targets`` also ``id``,
    of any type that can be ordered; of equally near targets the smallest id
    wins. Coordinates must be valid. A query whose group has no targets is
    left out. There are few groups. A part that many queries look into is
    compared with ``part_rows`` of them at a time.
    """
    folder = work_folder(queries.sparkSession, "nearest_targets")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumns(dict(zip(AXES, ecef("lat", "lon", radius_m), strict=True)))

    n_parts = -(-targets.count() // part_rows) or 1
    parts = materialize(placed(targets).withColumn("curve", _curve(radius_m))
                        .repartitionByRange(n_parts, "among", "curve").drop("curve")
                        .withColumn("part", F.spark_partition_id()), "parts", "table", folder)
    asked = placed(queries)
    asked = materialize(asked.mapInArrow(_parts_in_reach(parts, seen_every), f"{_ddl(asked)}, part int"), "asked", "table", folder)
    part = ["among", "part"]
    shares = F.broadcast(asked.groupBy(*part).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("shares")))
    key = [*part, "share"]
    asked = asked.join(shares, part).withColumn("share", F.pmod(F.xxhash64("lat", "lon"), "shares").cast("int")).drop("shares")
    parts = parts.join(shares, part).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    pairs = asked.groupBy(*key).cogroup(parts.groupBy(*key)).applyInArrow(
        _match, f"{_ddl(queries.select('among', 'lat', 'lon'))}, _lat double, _lon double, {_ddl(targets.select('id'))}")
    query = ["among", "lat", "lon"]
    pairs = (pairs.select(*query, "id", distance_m("lat", "lon", "_lat", "_lon", radius_m).alias("distance_m"))
             .withColumn("least", F.min("distance_m").over(Window.partitionBy(*query)))
             .where(F.col("distance_m") < F.col("least") + TIE_M))
    return (pairs.groupBy(*query).agg(F.min(F.struct("id", "distance_m")).alias("best"))
            .select(*query, "best.*"))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
