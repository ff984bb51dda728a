"""Tells the language of a text from the order of its most frequent letter groups.

Each language has a profile: its most frequent groups of one to three letters,
in order of frequency over all its documents. A text's own most frequent groups
are compared with each profile by how far out of place each one stands; the
nearest profile names the language.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayside.llm.sums import in_part
from wayside.llm.texts import map_texts

#: Letter groups in a profile, and in a text's own list.
PROFILE = 400
#: Letters that are counted at a time.
PIECE = 1_000_000
#: Most languages that a corpus may name; each has a profile on every executor.
MOST_LANGUAGES = 1_000
#: Documents whose checksum leaves ``HELD_OUT`` when divided by ``PARTS`` are not learnt from.
PARTS, HELD_OUT = 4, 2
UNKNOWN = "und"

#: Bits of a code point, and the code that stands for everything between two words.
BITS = 21
GAP = 1


@cache
def letter_codes() -> np.ndarray:
    """For every code point: itself if it is a letter, else ``GAP``."""
    return np.array([code if chr(code).isalpha() else GAP for code in range(sys.maxunicode + 1)], np.int64)


def letter_groups(text: str) -> np.ndarray:
    """Every group of one to three letters in the words of a text, as numbers.

    Case is ignored. The gap before and after a word counts as a letter of pairs
    and triples, but no group reaches from one word into another.
    """
    codes = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)]
    codes = codes[(codes != GAP) | np.append(codes[1:] != GAP, True)]
    pairs = codes[:-1] << BITS | codes[1:]
    triples = pairs[:-1] << BITS | codes[2:]
    return np.concatenate([codes[codes != GAP], pairs, triples[codes[1:-1] != GAP]])


def count_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter groups of a text, in order, and how often each stands there.

    Long texts are counted piece by piece, cut between words.
    """
    counted, at = [], 0
    while not counted or at < len(text):
        end = text.find(" ", at + PIECE)
        end = len(text) if end < 0 else end
        counted.append(np.unique(letter_groups(text[at:end]), return_counts=True))
        at = end
    if len(counted) == 1:
        return counted[0]
    groups, place = np.unique(np.concatenate([groups for groups, _ in counted]), return_inverse=True)
    return groups, np.bincount(place, np.concatenate([times for _, times in counted])).astype(np.int64)


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """The most frequent letter groups of every language in ``docs``, in order.

    All texts count. Rows without a language or a text teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts[lang].append(text)
            for lang, own in texts.items():
                groups, times = count_groups(" ".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(groups), pa.string()), pa.array(groups), pa.array(times)],
                                                 ["lang", "letters", "times"])

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    total = (known.mapInArrow(count, "lang string, letters long, times long")
             .groupBy("lang", "letters").agg(F.sum("times").alias("times")))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "letters")
    best = total.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE)
    lists = best.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("profile"))
    rows = lists.select("lang", "profile.letters").limit(MOST_LANGUAGES + 1).collect()
    if len(rows) > MOST_LANGUAGES:
        raise ValueError(f"the documents name more than {MOST_LANGUAGES} languages")
    return {row["lang"]: row["letters"] for row in rows}


def nearest_profile(profiles: dict[str, list[int]]) -> Callable[[bytes], tuple[str, float]]:
    """A function from a UTF-8 text to its language and how clearly that profile is the nearest."""
    langs = sorted(profiles)
    known = np.array(sorted({letters for profile in profiles.values() for letters in profile}), np.int64)
    places = np.full((len(known) + 1, len(langs)), PROFILE)
    for column, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def name(text: bytes) -> tuple[str, float]:
        groups, times = count_groups(text.decode())
        if not len(groups) or not langs:
            return UNKNOWN, 0.0
        own = groups[np.argsort(-times, kind="stable")[:PROFILE]]
        row = np.searchsorted(known, own)
        standing = places[np.where(np.append(known, 0)[row] == own, row, len(known))]
        far = np.where(standing < PROFILE, abs(standing - np.arange(len(own))[:, None]), PROFILE).sum(0)
        nearest, *others = np.argsort(far, kind="stable")[:2]
        return langs[nearest], float(1 - far[nearest] / max(far[others[0]], 1)) if others else 1.0

    return name


def name_languages(docs: DataFrame) -> DataFrame:
    """Language of every whole text, learnt from the texts and languages of three quarters of the documents.

    Returns ``doc_id, held_out, lang_pred, score``. The score runs from 0 (two
    languages are equally near; the first in order is named) to 1. A text
    without any letter, or NULL, gives ``und`` and 0, as does a corpus without
    languages. Repeated rows are answered one by one, and other columns are
    not read.
    """
    held_out = in_part("doc_id", PARTS) == HELD_OUT
    profiles = learn_profiles(docs.where(~held_out))
    found = map_texts(docs, lambda: nearest_profile(profiles), "lang_pred string, score double")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
