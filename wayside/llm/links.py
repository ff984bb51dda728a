"""Pairwise comparison inside large groups, without emitting a group's pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forest(count: int, partners: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the rows 0 to ``count`` - 1 as all their pairs would.

    ``partners(row)`` marks the rows linked with one row. It is asked once per
    row, and only rows not yet merged are followed.
    """
    alone = np.ones(count, bool)
    links = []
    for first in range(count):
        if not alone[first]:
            continue
        alone[first] = False
        reached = [first]
        while reached and alone.any():
            row = reached.pop()
            found = np.flatnonzero(partners(row) & alone)
            alone[found] = False
            links += [(row, other) for other in found.tolist()]
            reached += found.tolist()
    return links


def in_chunks(rows: DataFrame, chunks: Column, key: Column) -> DataFrame:
    """``rows`` once for every pair of chunks that they belong to, with the pair as ``first, second``.

    ``own`` is the row's chunk. Two rows of one chunk meet in every pair that
    holds it, rows of different chunks in exactly one.
    """
    own = F.pmod(F.xxhash64(key), F.col("_chunks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda other: F.struct(
        F.least("own", other).alias("first"), F.greatest("own", other).alias("second")))
    return (rows.withColumn("_chunks", chunks.cast("int")).withColumn("own", own)
            .withColumn("_pair", F.explode(others)).select("*", "_pair.first", "_pair.second")
            .drop("_chunks", "_pair"))
