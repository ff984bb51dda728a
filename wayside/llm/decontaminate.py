"""Benchmark text in training documents, found with a suffix automaton.

All benchmark items go into one automaton that recognises every run of words
of any item. A document streams through it word by word; the automaton keeps
the length of the longest run that ends at the current word and occurs in the
benchmark. Wherever that length reaches the window (13 words), or a shorter
item stands there in full, the words are hit.

The automaton holds at most two states per benchmark word and is broadcast.
A benchmark of more than ``part_words`` words is dealt into several automata,
so each broadcast stays bounded. One Python worker per task reads a document,
searches it with every automaton and, if asked to, cuts it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside.llm.texts import WORDS, words

WINDOW = 13
#: Benchmark words that one automaton holds, roughly.
PART_WORDS = 500_000
SPAN = "array<struct<first:int,last:int>>"


class Automaton(NamedTuple):
    """States by number: 0 is the start.

    ``moves`` maps a next word to a state; ``link`` leads to the state of the
    longest suffix that behaves differently, ``size`` is the longest run a
    state stands for. ``ends`` gives the windows that end in a state, as
    ``(words, item ids)`` from the longest to the shortest.
    """

    moves: list[dict[bytes | int, int]]
    link: list[int]
    size: list[int]
    ends: list[tuple[tuple[int, frozenset[str]], ...]]


def build_automaton(items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> Automaton:
    """The automaton of all items' runs; an item of fewer than ``window`` words is one window."""
    moves, link, size = [{}], [-1], [0]
    last = 0
    for number, (_, item) in enumerate(items):
        for word in [*item, number]:  # a number stands between items, where no text can follow
            new = len(moves)
            moves.append({})
            link.append(0)
            size.append(size[last] + 1)
            at = last
            while at >= 0 and word not in moves[at]:
                moves[at][word] = new
                at = link[at]
            if at >= 0:
                found = moves[at][word]
                if size[found] == size[at] + 1:
                    link[new] = found
                else:
                    twin = len(moves)
                    moves.append(dict(moves[found]))
                    link.append(link[found])
                    size.append(size[at] + 1)
                    while at >= 0 and moves[at].get(word) == found:
                        moves[at][word] = twin
                        at = link[at]
                    link[found] = link[new] = twin
            last = new
    return Automaton(moves, link, size, _windows(items, moves, link, size, window))


def _windows(items: list, moves: list, link: list, size: list, window: int) -> list:
    """For every state, the windows that end there."""
    owners: dict[tuple[int, int], set[str]] = {}
    for name, item in items:
        length = min(window, len(item))
        state = 0
        for place, word in enumerate(item, 1):
            state = moves[state][word]
            while size[link[state]] >= length:
                state = link[state]
            if place >= length:
                owners.setdefault((state, length), set()).update([] if name is None else [name])
    own: dict[int, list] = {}
    for (state, length), names in owners.items():
        own.setdefault(state, []).append((length, frozenset(names)))
    ends: list = [()] * len(moves)
    for state in sorted(range(1, len(moves)), key=size.__getitem__):
        ends[state] = (*sorted(own.get(state, ()), key=lambda end: -end[0]), *ends[link[state]])
    return ends


def find_windows(text: list[bytes], automaton: tuple) -> tuple[list[tuple[int, int]], set[str]]:
    """Hit word spans (first and last word, apart from each other) and the items whose windows occur."""
    moves, link, size, ends = automaton
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    state = length = 0
    for place, word in enumerate(text):
        following = moves[state].get(word)
        while following is None and state:
            state = link[state]
            length = size[state]
            following = moves[state].get(word)
        if following is None:
            continue
        state = following
        length += 1
        if ends[state]:
            reach = 0
            for needed, names in ends[state]:
                if needed <= length:
                    reach = reach or needed
                    items |= names
            if reach:
                first = place - reach + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, place))
    return spans, items


def _automata(benchmark: DataFrame, window: int, part_words: int) -> Iterator[Automaton]:
    """Automata over parts of the benchmark of about ``part_words`` words each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-letters // (6 * part_words)))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield build_automaton([(r["item"], found) for r in rows if (found := words(bytes(r["text"])))], window)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20,
                        part_words: int = PART_WORDS) -> DataFrame:
    """Benchmark passages in every whole text of ``docs(doc_id, text)``.

    ``benchmark(item_id, text)`` holds the items. The result keeps the columns
    of ``docs`` and adds ``n_words``, ``spans`` (first and last hit word),
    ``n_hit`` (words in them), ``items`` (sorted ids of the items that occur)
    and ``contaminated``: at least one word in ``one_in`` is hit. NULL and
    empty texts have no words, items without words never occur, an item
    without an id marks words but is not listed, repeated items count once.
    """
    search = _searcher(docs.sparkSession, benchmark, window, part_words)
    text_at = docs.columns.index("text")
    as_bytes = docs.withColumn("text", F.col("text").cast("binary"))
    found_columns = {"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPAN), "items": F.array().cast("array<string>")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = search()
        for batch in batches:
            found = [find(text or b"") for text in batch.column(text_at).to_pylist()]
            columns = {"n_words": [n_words for n_words, _, _ in found],
                       "spans": [[{"first": a, "last": b} for a, b in spans] for _, spans, _ in found],
                       "items": [sorted(items) for _, _, items in found]}
            for name, values in columns.items():
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, pa.array(values, batch.schema.field(place).type))
            yield batch

    marked = as_bytes.withColumns(found_columns)
    marked = marked.mapInArrow(run, marked.schema).withColumn("text", F.col("text").cast("string"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return (marked.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """``docs`` without the benchmark passages in ``text``, and with ``n_chars``, if there, counted anew.

    Passages of at least ``window`` words are always cut. Shorter items, which
    may stand in a text by chance, are cut where one word in ``one_in`` is
    hit. A document that loses all its words goes; all others stay, with
    their other columns as they were.
    """
    search = _searcher(docs.sparkSession, benchmark, window)
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = search()
        for batch in batches:
            texts, stays = [], []
            for text in batch.column(text_at).to_pylist():
                n_words, spans, _ = find(text or b"")
                n_hit = sum(last - first + 1 for first, last in spans)
                if n_hit * one_in < n_words:
                    spans = [(first, last) for first, last in spans if last - first + 1 >= window]
                stays.append(n_hit == 0 or n_hit < n_words)
                texts.append(cut_words(text, spans) if spans and stays[-1] else text)
            yield batch.set_column(text_at, "text", pa.array(texts, pa.binary())).filter(pa.array(stays, pa.bool_()))

    as_bytes = docs.withColumn("text", F.col("text").cast("binary"))
    clean = as_bytes.mapInArrow(run, as_bytes.schema).withColumn("text", F.col("text").cast("string"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def _searcher(spark: SparkSession, benchmark: DataFrame, window: int,
              part_words: int = PART_WORDS) -> Callable[[], Callable[[bytes], tuple[int, list[tuple[int, int]], set[str]]]]:
    """Starts, in a task, the search of a text: its number of words, the hit word spans and the items that occur."""
    shared = [spark.sparkContext.broadcast(tuple(automaton)) for automaton in _automata(benchmark, window, part_words)]

    def start() -> Callable[[bytes], tuple[int, list[tuple[int, int]], set[str]]]:
        automata = [part.value for part in shared]

        def find(text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
            found = words(text)
            spans: list[tuple[int, int]] = []
            items: set[str] = set()
            for automaton in automata:
                hit, names = find_windows(found, automaton)
                spans = _union(hit, spans)
                items |= names
            return len(found), spans, items

        return find

    return start


def _union(spans: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Both lists of word spans as one without overlaps."""
    if not more:
        return spans
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans + more):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORDS))]
    kept, position = [], 0
    for first, last in spans:
        kept.append(text[position:places[first][0]])
        position = places[last][1]
    return b"".join([*kept, text[position:]])
