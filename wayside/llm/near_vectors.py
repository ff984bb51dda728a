"""Near-duplicate vectors through lists of shared nearest pivots.

Some vectors serve as pivots. Every vector is described by its nearest
pivots in order, and posted under each of them. Vectors that point the same
way see the same pivots nearby: those that share at least ``SHARED`` are
candidates, and their cosine decides. Where all vectors point in much the same
direction, a single pivot may stay, and sharing that one is enough. Equal
vectors go on as one row. Vectors of each length have pivots of their own.

A pivot's list is compared in blocks of matrix products; what leaves a task
are link counts and a spanning forest of the links, never all pairs. Long
lists are dealt into chunks, and each pair of chunks is its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.llm.links import forest, in_chunks
from wayside.llm.storage import stored
from wayside.operators.components import connected_components

#: Nearest pivots of a vector, how many of them a candidate pair shares, and the most pivots.
NEAREST, SHARED, MOST_PIVOTS = 12, 2, 8_192
LIST_VECTORS = 2_000


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, dimension, unit``: doubles of length 1 as bytes; NULL for vectors without a direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch.column("embedding").to_pylist():
                row = np.array(values or [0.0], np.float64)  # None becomes NaN
                length = np.linalg.norm(row / max(np.abs(row).max(), 1e-300)) if np.isfinite(row).all() and row.any() else 0
                units.append((row / np.abs(row).max() / length).tobytes() if length else None)
            sizes = [unit and len(unit) // 8 for unit in units]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(sizes, pa.int32()),
                                              pa.array(units, pa.binary())], ["vec_id", "dimension", "unit"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, dimension int, unit binary")


def describe(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``classes`` with ``pivots``: the numbers of each vector's nearest pivots of its length, nearest first."""
    firsts = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist(), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in pc.unique(batch.column("dimension")).to_pylist():
                alike = batch.filter(pc.equal(batch.column("dimension"), dimension))
                own = pivots[dimension]
                nearest = min(NEAREST, len(own))
                for at in range(0, alike.num_rows, 2_000):
                    part = alike.slice(at, 2_000)
                    closeness = rows_of(part.column("unit")) @ own.T
                    found = np.argpartition(-closeness, nearest - 1, axis=1)[:, :nearest]
                    order = np.take_along_axis(-closeness, found, axis=1).argsort(axis=1)
                    lists = (np.take_along_axis(found, order, axis=1) + firsts[dimension]).astype(np.int32)
                    yield part.append_column("pivots", pa.array(list(lists), pa.list_(pa.int32())))

    fields = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(run, f"{fields}, pivots array<int>")


def draw_pivots(classes: DataFrame) -> dict[int, np.ndarray]:
    """Pivots by length of vector: about four times the root of their number, drawn by hash."""
    totals = classes.groupBy("dimension").count()
    wanted = F.least(F.lit(MOST_PIVOTS), F.greatest(F.lit(16), 4 * F.sqrt("count")))
    drawn = (classes.join(F.broadcast(totals), "dimension").withColumn("draw", F.pmod(F.xxhash64("unit"), F.lit(1 << 30)))
             .where(F.col("draw") * F.col("count") < wanted * (1 << 30))
             .select("dimension", "unit", "draw").toArrow().sort_by([("dimension", "ascending"), ("draw", "ascending")]))
    return {dimension: apart(rows_of(drawn.filter(pc.equal(drawn.column("dimension"), dimension)).column("unit")))
            for dimension in pc.unique(drawn.column("dimension")).to_pylist()}


def apart(pivots: np.ndarray, cosine: float = 0.7) -> np.ndarray:
    """The pivots without those close to an earlier one, which a dense group of vectors would each rank differently."""
    close = np.tril(pivots @ pivots.T >= cosine, -1)
    kept = np.ones(len(pivots), bool)
    for row in range(len(pivots)):
        kept[row] = not (close[row] & kept).any()
    return pivots[kept]


def rows_of(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors as the rows of a matrix."""
    found = units.to_pylist()
    return np.frombuffer(b"".join(found), np.float64).reshape(len(found), -1)


def link_lists(described: DataFrame, cosine: float) -> DataFrame:
    """``node, links, other`` from every pivot's list.

    Rows without ``other`` count the vectors linked with ``node``; the others
    are a spanning forest of the links. A pair counts in the list of its
    first common pivot only.
    """
    postings = described.select("node", "copies", "unit", "pivots", F.explode("pivots").alias("pivot"))
    sizes = postings.groupBy("pivot").agg(F.ceil(F.count("*") / LIST_VECTORS).alias("parts"))
    dealt = in_chunks(postings.join(sizes, "pivot"), F.col("parts"), F.col("node"))

    def compare(rows: pa.Table) -> pa.Table:
        pivot = rows.column("pivot")[0].as_py()
        units, nodes = rows_of(rows.column("unit")), rows.column("node")
        copies, own = rows.column("copies").to_numpy(), rows.column("own").to_numpy()
        lists = np.array(rows.column("pivots").to_pylist())
        names, places = np.unique(lists, return_inverse=True)
        shared = min(SHARED, lists.shape[1])
        seen = np.zeros((len(lists), len(names)), np.float32)
        np.put_along_axis(seen, places.reshape(lists.shape), 1, axis=1)
        earlier = seen[:, names < pivot]
        linked = np.zeros((len(lists), len(lists)), bool)
        across = rows.column("first")[0] != rows.column("second")[0]
        for at in range(0, len(lists), 500):
            part = slice(at, at + 500)
            linked[part] = ((seen[part] @ seen.T >= shared) & (earlier[part] @ earlier.T == 0)
                            & (units[part] @ units.T >= cosine))
            if across:
                linked[part] &= own[part, None] != own
        np.fill_diagonal(linked, False)
        counts = linked @ copies
        full = np.flatnonzero(counts)
        pairs = np.array(forest(len(lists), linked.__getitem__), np.int64).reshape(-1, 2)
        place = pa.array(np.concatenate([full, pairs[:, 0]]))
        others = pa.chunked_array([pa.nulls(len(full), nodes.type), *nodes.take(pa.array(pairs[:, 1])).chunks])
        return pa.table({"node": nodes.take(place), "links": np.concatenate([counts[full], np.zeros(len(pairs), np.int64)]),
                         "other": others})

    kind = described.schema["node"].dataType.simpleString()
    return dealt.groupBy("pivot", "first", "second").applyInArrow(compare, f"node {kind}, links long, other {kind}")


def group_near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of vectors in ``vectors(vec_id, embedding)`` that links of at least ``cosine`` join.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` of the group) and ``kept`` (whether it is that one).
    Links found are exact; a few near the limit may be missed, as candidates
    come from shared pivots. Vectors are compared with those of their own
    length; NULL, zero ones and those that hold NULL or non-finite numbers are
    linked with nothing. Pivots are about ``MOST_PIVOTS`` vectors of a length
    at most; every vector is indexed. Other columns are ignored.
    """
    units = stored(unit_vectors(vectors), "unit-vectors")
    usable = F.col("unit").isNotNull() & F.col("vec_id").isNotNull()
    classes = stored(units.where(usable).groupBy("dimension", "unit")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    pivots = draw_pivots(classes)
    if not pivots:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))

    found = stored(link_lists(describe(classes, pivots), cosine), "vector-links")
    links = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null"), "node", "other")
    named = (classes.join(links, "node", "left")
             .join(groups.withColumnsRenamed({"vertex": "node", "component": "group"}), "node", "left")
             .select("unit", F.lit(True).alias("usable"), F.coalesce("group", "node").alias("group"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    component = F.coalesce("group", "vec_id")
    return (units.withColumn("usable", usable).join(named, ["unit", "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
