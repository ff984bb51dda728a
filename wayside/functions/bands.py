"""Banding of numbers into labelled, ordered buckets.

A band list is a sequence of ``Band`` rows in ascending order; each value
falls into the first band whose ``upper`` bound it does not exceed, and the
last band (``upper=None``) takes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    upper: float | None
    code: str
    sort: int
    label: str


# Age bands of the death timeline, with Polish labels: children and youth,
# adults 18-44, adults 45-64, seniors. Labels use an en dash (U+2013).
AGE_BANDS = (
    Band(17, "0-17", 1, "Dzieci i młodzież (0–17 lat)"),
    Band(44, "18-44", 2, "Dorośli (18–44 lata)"),
    Band(64, "45-64", 3, "Dorośli (45–64 lata)"),
    Band(None, "65_plus", 4, "Seniorzy (65+ lat)"),
)

# Distance bands of duplicate candidates, in metres.
DISTANCE_BANDS = (
    Band(5, "0-5m", 1, "0-5m"),
    Band(10, "5-10m", 2, "5-10m"),
    Band(25, "10-25m", 3, "10-25m"),
    Band(None, "25-50m", 4, "25-50m"),
)


def _band_of(value: Column, bands: tuple[Band, ...], attr: str) -> Column:
    expr = None
    for b in bands:
        out = F.lit(getattr(b, attr))
        if b.upper is None:
            return out if expr is None else expr.otherwise(out)
        cond = value <= F.lit(b.upper)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr


def band_code(value: Column, bands: tuple[Band, ...]) -> Column:
    """Code of the band holding ``value``; NULL value gives NULL."""
    return F.when(value.isNotNull(), _band_of(value, bands, "code"))


def band_sort(value: Column, bands: tuple[Band, ...]) -> Column:
    """Sort order (1, 2, ...) of the band holding ``value``."""
    return F.when(value.isNotNull(), _band_of(value, bands, "sort").cast("long"))


def band_label(value: Column, bands: tuple[Band, ...]) -> Column:
    """Display label of the band holding ``value``."""
    return F.when(value.isNotNull(), _band_of(value, bands, "label"))
