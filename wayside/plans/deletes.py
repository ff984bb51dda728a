"""Removes stored records that were deleted at the source.

A load only sees records that still exist, so deletions show as keys missing
from the source's full key list. Stored and listed keys are first compared by
digests of key ranges; only ranges that differ are then compared key by key,
so a day with few deletions moves few keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayside.operators.regions import broadcast_if_small
from wayside.sources.store import SnapshotTable

#: Ranges that keys are dealt into by their hash; the list of differing ones is broadcast.
KEY_RANGES = 1 << 16
MAX_BROADCAST_KEYS = 200_000


def latest_complete_export(key_exports: DataFrame, collection: str) -> str | None:
    """Time of the latest export of ``collection`` that is complete, as text; None without one.

    An export is complete if it lists any key and every file holds as many as were written to it.
    """
    files = key_exports.where(F.col("collection") == collection).select(
        "exported_at", "key_count", F.coalesce(F.size("keys"), F.lit(0)).alias("arrived"))
    exports = files.groupBy("exported_at").agg(
        F.sum("arrived").alias("listed"), F.bool_and(F.col("arrived") == F.col("key_count")).alias("whole"))
    return exports.where((F.col("listed") > 0) & F.col("whole")).agg(F.max("exported_at").cast("string").alias("at")).first()["at"]


def key_range(key: Column | str) -> Column:
    """The range of a key: one of ``KEY_RANGES``, chosen by hash."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_RANGES)).cast("int")


def range_digests(keys: DataFrame) -> DataFrame:
    """``range`` and a digest of its keys: their number and two checksums that ignore order."""
    key = F.col("key")
    return keys.groupBy(key_range("key").alias("range")).agg(F.struct(
        F.count(key).alias("keys"), F.bit_xor(F.xxhash64(key)).alias("all"),
        F.bit_xor(F.xxhash64(key, F.lit(1))).alias("again")).alias("digest"))


def missing_keys(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """The ``key`` values of ``stored`` that ``listed`` lacks. Repeats in ``listed`` make no difference."""
    one = range_digests(stored).withColumnRenamed("digest", "one")
    other = range_digests(listed).withColumnRenamed("digest", "other")
    # At most KEY_RANGES rows.
    differing = F.broadcast(one.join(other, "range", "left").where(~F.col("one").eqNullSafe(F.col("other"))).select("range"))

    def doubtful(keys: DataFrame) -> DataFrame:
        return keys.withColumn("range", key_range("key")).join(differing, "range", "left_semi").select("key")

    return doubtful(stored).join(doubtful(listed), "key", "left_anti")


def prune_deleted(table: SnapshotTable, key_exports: DataFrame, collection: str, removed: SnapshotTable) -> None:
    """Remove from ``table`` the records missing from the latest complete export of ``collection``.

    Records created after the export stay. The removed rows are written to
    ``removed`` first, then the table without them. Without a complete export
    nothing is removed, and the table stays as it is.
    """
    stored = table.read()
    exported_at = latest_complete_export(key_exports, collection)
    cut_off = F.lit(exported_at).cast("timestamp_ntz")
    listed = (key_exports.where((F.col("collection") == collection) & (F.col("exported_at") == cut_off))
              .select(F.explode("keys").alias("key")))
    older = stored.where(F.col("_createdAt") <= cut_off)
    gone = missing_keys(older.select(F.col("_uid").alias("key")), listed).withColumnRenamed("key", "_uid")
    removed.write(older.join(gone, "_uid", "left_semi").select(
        F.lit(collection).alias("collection"), F.col("_uid").alias("record_uid"), F.col("_createdAt").alias("created_at"),
        F.col("CreateUserID").alias("create_user_id"), cut_off.alias("exported_at")))
    if exported_at is not None:
        keys = broadcast_if_small(removed.read().select(F.col("record_uid").alias("_uid")), MAX_BROADCAST_KEYS)
        table.write(stored.join(keys, "_uid", "left_anti").select(*stored.columns))
