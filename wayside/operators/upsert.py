"""Keyed merges of change batches into stored tables.

Two merge rules are supported:

``apply_versions`` (records): a stored key is replaced by its batch row,
except for immutable columns, only when both version stamps are non-NULL
and differ; other stored rows stay, new keys are inserted and nothing is
deleted. An older version does replace a newer one, since only difference
counts.

``replace_by_key`` (map points): every stored row whose key is in the batch
is replaced by the batch row.

``apply_versions`` also applies several batches in order in a single pass.
Under its rule the state's stamp after a batch always equals the last
non-NULL stamp seen so far, so a version is taken exactly when its stamp is
non-NULL and differs from the previous non-NULL stamp of the key's sequence
(stored row first). That turns the sequential fold into window functions over
at most one row per key and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_KEYS = 200_000


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Exact repeats collapse; ties on ``order`` go to the greatest remaining
    values, so the choice is deterministic. NULL sorts lowest. The reduction
    is a max aggregation, so each task pre-reduces its rows before the
    shuffle and a key with many versions never gathers in one place.
    """
    cols = rows.columns
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f"`{c}`") for c in cols])
    best = rows.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best.`{c}`").alias(c) for c in cols])


def _mark_taken(rows: DataFrame, key: str, version: str) -> DataFrame:
    """``rows`` with ``_taken``: whether the merge rule takes the version when its ``_step`` comes."""
    ordered = Window.partitionBy(key).orderBy("_step")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    u = F.col(version)
    return (rows
            .withColumn("_rn", F.row_number().over(ordered))
            .withColumn("_anchor_u", F.first(u).over(whole))
            .withColumn("_prev_u", F.last(u, ignorenulls=True).over(before))
            .withColumn("_taken", (F.col("_rn") == 1)
                        | (F.col("_anchor_u").isNotNull() & u.isNotNull() & (u != F.col("_prev_u")))))


def taken_versions(target: DataFrame, versions: DataFrame, columns: Sequence[str], key: str = "_uid",
                   version: str = "_updatedAt", step: str = "_batch_step") -> DataFrame:
    """What the keys of ``versions`` hold over time under the record rule, as ``columns, _from, _until``.

    A row holds after step ``_from`` (NULL: stored before the first) and up to
    the step before ``_until`` (NULL: still held after the last).
    """
    wanted = list(dict.fromkeys([key, version, *columns]))
    stored = target.join(versions.select(key).distinct(), key, "left_semi").select(*wanted, F.lit(None).cast("long").alias("_step"))
    landed = versions.select(*wanted, F.col(step).cast("long").alias("_step"))
    taken = _mark_taken(stored.unionByName(landed), key, version).where("_taken")
    return taken.select(*columns, F.col("_step").alias("_from"),
                        F.lead("_step").over(Window.partitionBy(key).orderBy("_step")).alias("_until"))


def _fold(rows: DataFrame, key: str, version: str, immutable: Sequence[str], cols: Sequence[str]) -> DataFrame:
    ordered = Window.partitionBy(key).orderBy("_step")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (_mark_taken(rows, key, version)
              .withColumn("_last", F.max(F.when(F.col("_taken"), F.col("_step"))).over(whole))
              .select("*", *[F.first(c).over(whole).alias(f"_keep_{c}") for c in immutable]))
    return (marked.where(F.col("_step") == F.col("_last"))
            .select(*[(F.col(f"_keep_{c}") if c in immutable else F.col(f"`{c}`")).alias(c) for c in cols]))


def apply_versions(target: DataFrame | None, versions: DataFrame, key: str = "_uid", version: str = "_updatedAt",
                   immutable: Sequence[str] = ("_createdAt",), step: str | None = None,
                   broadcast_keys: int = DEFAULT_BROADCAST_KEYS, key_count: int | None = None) -> DataFrame:
    """Merge ``versions`` into ``target`` under the record rule (see module doc).

    ``versions`` holds at most one row per key and ``step`` (batches applied
    in ascending ``step`` order; one batch when ``step`` is None) and the
    target's columns. The result has one row per key and the target's
    columns in order. When the batch touches at most ``broadcast_keys``
    keys, its key set is broadcast and untouched stored rows pass through
    without a shuffle; otherwise stored and batch rows are co-partitioned by
    key. ``key_count`` passes the number of distinct batch keys when the
    caller already knows it.
    """
    cols = target.columns if target is not None else [c for c in versions.columns if c != step]
    v = versions.select(*[F.col(f"`{c}`") for c in cols],
                        (F.col(step) if step else F.lit(1)).cast("long").alias("_step"))
    if target is None:
        return _fold(v, key, version, immutable, cols)
    t = target.select(*[F.col(f"`{c}`") for c in cols], F.lit(0).cast("long").alias("_step"))
    batch_keys = versions.select(key).distinct()
    n_keys = batch_keys.count() if key_count is None else key_count
    if n_keys <= broadcast_keys:
        k = F.broadcast(batch_keys)
        untouched = target.select(*cols).join(k, key, "left_anti").select(*cols)
        touched = t.join(k, key, "left_semi").select(*t.columns)
        return untouched.unionByName(_fold(touched.unionByName(v), key, version, immutable, cols))
    return _fold(t.unionByName(v), key, version, immutable, cols)


def changed_rows(stored: DataFrame, versions: DataFrame, key: str = "_uid", version: str = "_updatedAt",
                 immutable: Sequence[str] = ("_createdAt",), step: str | None = None) -> DataFrame:
    """The rows that ``apply_versions`` replaces or inserts, as they stand after the last step.

    ``stored`` holds the stored rows of the keys in ``versions``, with those
    replaced earlier; the greatest ``_version`` of a key holds. Only the key,
    the version and the immutable columns are read, so a large table is never
    moved as a whole.
    """
    cols = [c for c in versions.columns if c != step]
    landed = versions.select(*[F.col(f"`{c}`") for c in cols], (F.col(step) if step else F.lit(1)).cast("long").alias("_step"))
    before = latest_per_key(stored.select(key, version, *immutable, "_version"), [key], [F.col("_version")])
    before = before.select(key, version, *immutable, F.lit(0).cast("long").alias("_step"))
    folded = _fold(landed.unionByName(before, allowMissingColumns=True), key, version, immutable, [*cols, "_step"])
    return folded.where(F.col("_step") != 0).select(*[F.col(f"`{c}`") for c in cols])


def replace_by_key(target: DataFrame | None, batch: DataFrame, key: str = "osm_id",
                   broadcast_keys: int = DEFAULT_BROADCAST_KEYS) -> DataFrame:
    """Every stored row whose ``key`` is in ``batch`` is replaced by the batch row.

    Stored rows with other keys stay, repeats included. The batch must hold
    one row per key. Its key set is broadcast when it has at most
    ``broadcast_keys`` keys.
    """
    if target is None:
        return batch
    cols = target.columns
    keys = batch.select(key).distinct()
    n_keys = keys.count()
    k = F.broadcast(keys) if n_keys <= broadcast_keys else keys
    return target.join(k, key, "left_anti").select(*cols).unionByName(batch.select(*cols))

