"""Load cursors: the stored table's high watermark and the map loads' sync cursor.

Cursors are read into the driver as one scalar each, so that the extract can
filter with a literal that Spark pushes into the scan (Parquet row-group
statistics, a JDBC WHERE clause).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_watermark(df: DataFrame | None, column: str = "_updatedAt") -> str | None:
    """Greatest non-NULL value of ``column`` as text; None for a missing or empty table."""
    if df is None:
        return None
    return df.agg(F.max(column).cast("string").alias("w")).first()["w"]


def watermark_literal(watermark: str, data_type: str = "timestamp_ntz") -> Column:
    """The watermark text as a typed literal."""
    return F.lit(watermark).cast(data_type)


def newer_than(df: DataFrame, watermark: str | None, column: str = "_updatedAt",
               data_type: str = "timestamp_ntz") -> DataFrame:
    """Rows strictly newer than the watermark; all rows when there is none.

    NULL stamps never pass once a watermark exists, and rows at the
    watermark are left out: late rows are missed by design.
    """
    if watermark is None:
        return df
    return df.where(F.col(column) > watermark_literal(watermark, data_type))


def last_cursor(sync_log: DataFrame | None) -> DataFrame | None:
    """The cursor row of the latest run (not the greatest cursor), or None."""
    if sync_log is None:
        return None
    return (sync_log.select("osm_base_timestamp", "run_at")
            .orderBy(F.col("run_at").desc(), F.col("osm_base_timestamp").desc())
            .limit(1))


def last_cursor_value(sync_log: DataFrame | None) -> str | None:
    """Text of the latest run's cursor; None when there is no recorded run."""
    row = None if sync_log is None else last_cursor(sync_log).first()
    return None if row is None else row["osm_base_timestamp"]


def iso_instant(text: Column) -> Column:
    """An ISO-8601 cursor such as ``2026-05-30T02:57:40Z`` as a timestamp; unreadable text is an error.

    A NULL would silently select nothing in a comparison.
    """
    message = F.concat(F.lit("unreadable cursor: "), F.coalesce(text, F.lit("NULL")))
    return F.coalesce(text.try_cast("timestamp"), F.raise_error(message).cast("timestamp"))
