"""Extracts from the operational database over JDBC.

The app's collections live in a relational database. A full extract reads a
table in parallel slices of its numeric row id; an incremental extract adds
the watermark predicate, which Spark pushes into the database's WHERE clause
so only new versions cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayside.operators.watermark import newer_than


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str = "_id",
              properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest row id of ``table``, computed by the database; None when empty."""
    row = (spark.read.jdbc(url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) b",
                           properties=properties or {})
           .first())
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def extract_full(spark: SparkSession, url: str, table: str, id_column: str = "_id", partitions: int = 64,
                 properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Every row and column of ``table``, read as ``partitions`` parallel slices of ``id_column``.

    The slice bounds come from the table's own id range; an empty table is
    read as one slice.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    bounds = id_bounds(spark, url, table, id_column, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=id_column, properties=props, **slice_options(*bounds, partitions))


def slice_options(lo: int, hi: int, partitions: int) -> dict[str, int]:
    """Bounds and slice count of a partitioned read over ids ``lo..hi``.

    Never more slices than ids, at least one; the upper bound is exclusive,
    so the largest id falls inside the last slice.
    """
    return {"lowerBound": lo, "upperBound": hi + 1, "numPartitions": max(1, min(partitions, hi - lo + 1))}


def extract_incremental(source: DataFrame, watermark: str | None, column: str = "_updatedAt",
                        data_type: str = "timestamp_ntz") -> DataFrame:
    """Rows of ``source`` strictly newer than the watermark; all rows without one.

    On a JDBC source the comparison with a literal is pushed down to the
    database; on Parquet it prunes row groups by their statistics.
    """
    return newer_than(source, watermark, column, data_type)
