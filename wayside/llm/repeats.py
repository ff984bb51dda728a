"""Finds stretches of a text in which the same words come round again and again.

A run is a stretch with smallest period ``p`` (words ``p`` apart are the same)
that cannot be made longer on either side. A run of length ``L`` that starts at
word ``i`` shows in the suffixes at ``i`` and ``i + p``: they agree in exactly
``L - p`` words, and no suffix between them agrees that far with either. So the
suffixes of a text are united into classes by decreasing length of agreement,
each class keeps its positions in order, and two positions that become
neighbours at a distance within that length seed a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayside.llm.texts import map_texts

#: A run holds at least so many words, and its period so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4


def changes(values: np.ndarray) -> np.ndarray:
    """Marks the places where a value differs from the one before it; the first is marked."""
    return np.concatenate([[True], values[1:] != values[:-1]])


def last_marked(marks: np.ndarray) -> np.ndarray:
    """For each place, the last marked place up to it."""
    return np.maximum.accumulate(np.where(marks, np.arange(len(marks)), 0))


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the suffixes by their first 1, 2, 4 ... words, until all differ.

    Suffixes that agree so far share a rank. The text's end ranks last and
    shares with none.
    """
    size = len(words)
    _, first, counts = np.unique(words, return_inverse=True, return_counts=True)
    ranks = [np.append((np.cumsum(counts) - counts)[first], size)]
    tied = np.flatnonzero(counts[first] > 1)
    while len(tied):
        rank = ranks[-1]
        key = rank[tied] * (size + 1) + rank[tied + (1 << len(ranks) - 1)]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        fresh, old = changes(key), rank[tied]
        finer = rank.copy()
        finer[tied] = old + last_marked(fresh) - last_marked(changes(old))
        ranks.append(finer)
        tied = tied[~(fresh & np.append(fresh[1:], True))]
    return ranks


def agreements(ranks: list[np.ndarray], least: int) -> list[tuple[int, int, int]]:
    """Suffixes next to each other in sorted order as ``(words they agree in, one, other)``, longest first."""
    order = np.argsort(ranks[-1][:-1])
    one, other = order[:-1], order[1:]
    coarse = ranks[min(least.bit_length(), len(ranks)) - 1]
    alike = coarse[one] == coarse[other]
    one, other = one[alike], other[alike]
    length = np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        length += (ranks[level][one + length] == ranks[level][other + length]).astype(np.int64) << level
    longest = np.argsort(-length, kind="stable")
    longest = longest[length[longest] >= least]
    return list(zip(length[longest].tolist(), one[longest].tolist(), other[longest].tolist(), strict=True))


def find_runs(words: list, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of a word list as ``(start, length, period)``, in order."""
    numbers = {word: number for number, word in enumerate(set(words))}
    if len(numbers) == len(words):
        return []
    ids = [*map(numbers.get, words)]
    least = min(max(least_words - period, (least_repeats - 1) * period) for period in range(1, least_words + 1))
    classes: dict[int, list[int]] = {}
    periods: dict[tuple[int, int], int] = {}

    def seed(left: int, right: int, agree: int) -> None:
        period = right - left
        length = agree + period
        if length >= max(least_words, least_repeats * period) and (not left or ids[left - 1] != ids[right - 1]):
            periods[left, length] = min(period, periods.get((left, length), period))

    for agree, one, other in agreements(suffix_ranks(np.array(ids)), least):
        small, large = sorted((classes.get(one, [one]), classes.get(other, [other])), key=len)
        classes[large[0]] = large
        for position in small:
            place = bisect_left(large, position)
            if place and classes.get(large[place - 1]) is large:
                seed(large[place - 1], position, agree)
            if place < len(large) and classes.get(large[place]) is large:
                seed(position, large[place], agree)
            large.insert(place, position)
        classes.update(dict.fromkeys(small, large))
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with each run cut down to its first period."""
    step = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        step[start + period] += 1
        step[start + length] -= 1
    if not runs:
        return b" ".join(words)
    return b" ".join([words[place] for place in np.flatnonzero(np.cumsum(step[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every whole text, and the text without the repeats.

    Returns ``doc_id, runs, collapsed``: ``runs`` lists ``start, length,
    period`` in words, by start, then period. Words are parted by ASCII white
    space, and letters are compared as they are. A NULL or empty text has no
    runs and collapses to an empty one; repeated rows are answered one by one,
    and other columns are not read.
    """
    def start() -> Callable[[bytes], tuple]:
        def search(text: bytes) -> tuple:
            words = text.split()
            runs = find_runs(words)
            return " ".join("%d,%d,%d" % run for run in runs) or None, collapse(words, runs).decode()
        return search

    def number(run: Column, place: int) -> Column:
        return F.split(run, ",")[place].cast("long")

    as_struct = F.transform(F.split("found", " "), lambda run: F.struct(
        number(run, 0).alias("start"), number(run, 1).alias("length"), number(run, 2).alias("period")))
    return map_texts(docs, start, "found string, collapsed string").select(
        "doc_id", F.coalesce(as_struct, F.expr("array()")).alias("runs"), "collapsed")


def longest_run(runs: Column | str) -> Column:
    """The longest of some runs; of equal ones the first, then the one of smallest period. NULL without any."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    best = F.array_max(F.transform(runs, lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    return F.when(F.size(runs) > 0, F.struct(
        (-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))
