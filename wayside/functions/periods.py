"""Integer year arithmetic: decades, centuries and their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Separator of decade labels: an en dash (U+2013), as in '1940–1949'.
EN_DASH = "–"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_start(y: Column | str) -> Column:
    """Year rounded down to a multiple of ten: 1947 gives 1940, -5 gives -10."""
    y = _col(y)
    return y - F.pmod(y, F.lit(10))


def century_start(y: Column | str) -> Column:
    """Year rounded down to a multiple of a hundred: 1999 gives 1900."""
    y = _col(y)
    return y - F.pmod(y, F.lit(100))


def century_end(y: Column | str) -> Column:
    """Last year of the Gregorian century: 1900 gives 1900, 1901 gives 2000.

    Computed as ``((y - 1) div 100) * 100 + 100`` for positive years.
    """
    return century_start(_col(y) - 1) + 100


def decade_label(y: Column | str) -> Column:
    """``'1940–1949'`` for any year of that decade."""
    d = decade_start(y)
    return F.concat(d.cast("string"), F.lit(EN_DASH), (d + 9).cast("string"))


def calendar_years(spark: SparkSession, first: int = 1600, last: int = 2030) -> DataFrame:
    """Year dimension, both ends included: calendar_year, decade_start, century_start, decade_label."""
    return with_periods(spark.range(first, last + 1).select(F.col("id").alias("calendar_year")))


def with_periods(years: DataFrame) -> DataFrame:
    """``calendar_year`` with decade_start, century_start and decade_label."""
    return years.select(
        "calendar_year",
        decade_start("calendar_year").alias("decade_start"),
        century_start("calendar_year").alias("century_start"),
        decade_label("calendar_year").alias("decade_label"),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a date or local timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")
