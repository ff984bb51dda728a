"""Token log-probabilities from a log-bilinear neural language model.

The corpus's words are counted over all training documents through the word
exchange of ``word_tables``. The network predicts an event: one of the
``FREQUENT`` commonest words, or one of ``ENDINGS`` groups of rarer words with
like endings. Within a group, a word's share follows from its count, with one
place left for words never seen. So the probabilities of all known words and
one unknown add up to 1.

The network is log-bilinear: the vectors of the preceding words, weighted by
position, add up to a predicted vector, whose products with the events'
vectors are their scores. It learns by noise-contrastive estimation. Every
partition trains on all of its own training text from shared parameters, which
are then averaged by tokens seen, ``ROUNDS`` times. Contexts are pairs of
events, so matrix products give the exact normaliser of every context once, and
scoring looks them up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside.llm.storage import stored
from wayside.llm.sums import in_part, vector_sum
from wayside.llm.word_tables import bucket_count, pack, text_blocks, unpack, with_answers, word_cells

FREQUENT, ENDINGS = 1_023, 256
EVENTS = 1 + FREQUENT + ENDINGS
CONTEXT, WIDTH, ROUNDS = 2, 24, 1
NOISE, BATCH, STEP = 32, 2_048, 0.2
#: Event of a text's end, which also stands before its first word.
END = 0


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def ending(word: bytes) -> int:
    """The group of rare words that ``word`` belongs to."""
    return crc32(word[-3:]) % ENDINGS


class Events(dict):
    """Event of every word; groups are worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        event = 1 + FREQUENT + ending(word)
        if len(self) < 500_000:
            self[word] = event
        return event

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


class Network(NamedTuple):
    """Vectors of preceding words, weights by position, vectors and constants of predicted events."""

    before: np.ndarray
    positions: np.ndarray
    after: np.ndarray
    constants: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])


def network(values: np.ndarray) -> Network:
    """The network whose ``flat()`` gives ``values``."""
    shapes = [(EVENTS, WIDTH), (CONTEXT, WIDTH), (EVENTS, WIDTH), (EVENTS,)]
    ends = np.cumsum([np.prod(shape) for shape in shapes])[:-1]
    return Network(*(part.reshape(shape).astype(np.float32)
                     for part, shape in zip(np.split(values, ends), shapes, strict=True)))


def contexts(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Events of texts, each closed by an end, and for each the events before it, nearest first."""
    start = np.full(CONTEXT, END, np.int32)
    joined = [part for text in texts for part in (start, text, start[:1])]
    line = np.concatenate([*joined, start[:0]])
    opening = np.zeros(len(line), bool)
    at = 0
    for text in joined[1::3]:
        opening[at:at + CONTEXT] = True
        at += CONTEXT + len(text) + 1
    places = np.flatnonzero(~opening)
    return line[places], np.stack([line[places - back] for back in range(1, CONTEXT + 1)])


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the sums of their values."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[starts], np.add.reduceat(values[order], starts, axis=0)


class Trainer:
    """Noise-contrastive estimation with steps that shrink where much was learnt."""

    def __init__(self, start: Network, shares: np.ndarray, seed: int):
        self.net = Network(*(part.copy() for part in start))
        self.learnt = [np.full(part.shape, 1e-2, np.float32) for part in start]
        self.offsets = np.log(NOISE * shares).astype(np.float32)
        self.cumulative = np.cumsum(shares)
        self.random = np.random.Generator(np.random.PCG64(seed))

    def _move(self, part: int, rows: np.ndarray | slice, slope: np.ndarray) -> None:
        self.learnt[part][rows] += slope ** 2
        self.net[part][rows] += STEP * slope / np.sqrt(self.learnt[part][rows])

    def learn(self, events: np.ndarray, before: np.ndarray) -> None:
        """One step on some tokens and their contexts."""
        net = self.net
        vectors = net.before[before]
        predicted = np.einsum("nbw,nw->bw", vectors, net.positions)
        noise = np.minimum(np.searchsorted(self.cumulative, self.random.random(NOISE)), EVENTS - 1)
        real = np.einsum("bw,bw->b", predicted, net.after[events]) + net.constants[events] - self.offsets[events]
        other = predicted @ net.after[noise].T + (net.constants[noise] - self.offsets[noise])
        real = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        other = -1 / (1 + np.exp(-np.clip(other, -30, 30)))
        size = np.float32(len(events))
        slope = (real[:, None] * net.after[events] + other @ net.after[noise]) / size
        targets = np.concatenate([np.column_stack([real[:, None] * predicted, real]),
                                  np.column_stack([other.T @ predicted, other.sum(axis=0)])])
        rows, sums = summed(np.concatenate([events, noise]), targets / size)
        weighted = (slope[None] * net.positions[:, None]).reshape(-1, WIDTH)
        places = np.einsum("nbw,bw->nw", vectors, slope)
        self._move(2, rows, sums[:, :-1])
        self._move(3, rows, sums[:, -1])
        self._move(0, *summed(before.ravel(), weighted))
        self._move(1, slice(None), places)


def count_words(docs: DataFrame) -> DataFrame:
    """Training counts of every word, from ``docs(doc_id, learn, text)``.

    Rows with a ``block`` answer it with the counts of its words in cell order.
    One more row per bucket sums up: tokens, words and, by ending, both; and
    the bucket's commonest words.
    """
    buckets = bucket_count(docs)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in text_blocks(batches):
            counts: Counter[bytes] = Counter()
            others: set[bytes] = set()
            for text, learn in zip(table.column("text").to_pylist(), table.column("learn").to_pylist(), strict=True):
                (counts if learn else others).update(tokens(text))
            counts.update(dict.fromkeys(others, 0))
            cells = word_cells(counts, buckets)
            numbers = [_pack_counts([counts[word] for word in cell]) for cell in cells.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(cells), pa.string()), pa.array(list(cells), pa.int32()),
                 pa.array([pack(cell) for cell in cells.values()], pa.binary()), pa.array(numbers, pa.binary())],
                ["block", "bucket", "words", "counts"])

    def add_up(rows: pa.Table) -> pa.Table:
        cells = [unpack(cell) for cell in rows.column("words").to_pylist()]
        total: dict[bytes, int] = {}
        for cell, packed in zip(cells, rows.column("counts").to_pylist(), strict=True):
            for word, count in zip(cell, _unpack_counts(packed).tolist(), strict=True):
                total[word] = total.get(word, 0) + count
        known = {word: count for word, count in total.items() if count}
        by_ending = np.zeros((2, ENDINGS), np.int64)
        for word, count in known.items():
            by_ending[:, ending(word)] += count, 1
        common = sorted(known.items(), key=lambda item: (-item[1], item[0]))[:FREQUENT]
        answers = [_pack_counts([total[word] for word in cell]) for cell in cells]
        return pa.table({
            "block": pa.chunked_array([*rows.column("block").chunks, pa.nulls(1, pa.string())]),
            "bucket": pa.chunked_array([*rows.column("bucket").chunks, rows.column("bucket").chunk(0)[:1]]),
            "answer": pa.array([*answers, None], pa.binary()),
            "by_ending": pa.array([None] * len(answers) + [by_ending.ravel()], pa.list_(pa.int64())),
            "common": pa.array([None] * len(answers) + [[{"word": word, "count": count} for word, count in common]],
                               pa.list_(pa.struct({"word": pa.binary(), "count": pa.int64()})))})

    return (docs.mapInArrow(list_words, "block string, bucket int, words binary, counts binary")
            .groupBy("bucket").applyInArrow(add_up, "block string, bucket int, answer binary, by_ending array<long>, "
                                                    "common array<struct<word:binary,count:long>>"))


def _pack_counts(counts: list[int]) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(np.array(counts, "<i8").tobytes())


def _unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<i8")


def train(docs: DataFrame, frequent: list[bytes], event_counts: np.ndarray) -> Network:
    """A network trained on all texts of ``docs(learn, text)`` that may be learnt from."""
    shares = (event_counts + 1) / (event_counts + 1).sum()
    random = np.random.Generator(np.random.PCG64(11))
    small = lambda *shape: random.normal(0, 0.1, shape)
    net = Network(small(EVENTS, WIDTH), np.ones((CONTEXT, WIDTH)), small(EVENTS, WIDTH), np.log(shares))

    for number in range(ROUNDS):
        start = net.flat()

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, number: int = number) -> np.ndarray:
            events = Events({word: 1 + place for place, word in enumerate(frequent)})
            trainer, seen = Trainer(network(start), shares, number), 0
            for batch in batches:
                for at in range(0, batch.num_rows, 1_000):
                    part = batch.slice(at, 1_000)
                    texts = [events.of(tokens(text)) for text, own in
                             zip(part.column("text").to_pylist(), part.column("learn").to_pylist(), strict=True) if own]
                    if texts:
                        line, before = contexts(texts)
                        order = trainer.random.permutation(len(line))
                        for first in range(0, len(line), BATCH):
                            chosen = order[first:first + BATCH]
                            trainer.learn(line[chosen], before[:, chosen])
                        seen += len(line)
            return np.append(trainer.net.flat().astype(np.float64) * seen, seen)

        total = vector_sum(docs.select("learn", "text"), learn)
        if total is not None and total[-1]:
            net = network(total[:-1] / total[-1])
    return network(net.flat())


def context_totals(net: Network, nearest: int) -> np.ndarray:
    """Logarithm of the summed scores of all events after ``nearest``, for every event before that."""
    predicted = net.before[nearest] * net.positions[0] + net.before * net.positions[1]
    scores = predicted @ net.after.T + net.constants
    top = scores.max(axis=1, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]


def all_totals(spark: SparkSession, net: Network) -> np.ndarray:
    """``context_totals`` of every context: a table of ``EVENTS`` rows and columns, worked out on the executors."""
    parts = tuple(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [context_totals(Network(*parts), event).astype(np.float32).tobytes() for event in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.binary())], ["id", "totals"])

    rows = spark.range(EVENTS).mapInArrow(run, "id long, totals binary").orderBy("id").collect()
    return np.stack([np.frombuffer(row["totals"], np.float32) for row in rows])


def log_chances(net: Network, totals: np.ndarray, events: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Natural log-probability of each event after its context, exactly normalised by ``all_totals``."""
    own = np.empty(len(events), np.float32)
    for at in range(0, len(events), 50_000):
        part = slice(at, at + 50_000)
        context, event = before[:, part], events[part]
        predicted = net.before[context[0]] * net.positions[0] + net.before[context[1]] * net.positions[1]
        own[part] = np.einsum("bw,bw->b", predicted, net.after[event]) + net.constants[event] - totals[context[0], context[1]]
    return own


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probability of each whole text of ``docs(doc_id, text)``.

    Documents in fold ``held_out`` of ``folds`` are scored but never learnt
    from. Tokens are the words and one end. Returns ``doc_id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (from word counts alone, one added to each) and ``score``
    (the network's). NULL and empty texts consist of an end; repeated rows
    count each time; other columns are ignored.
    """
    is_held_out = F.coalesce(in_part("doc_id", folds) == held_out, F.lit(False))
    texts = docs.select("doc_id", (~is_held_out).alias("learn"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = stored(count_words(texts), "word-counts")
    ends = texts.where("learn").count()
    by_ending = np.zeros((2, ENDINGS), np.int64)
    sums = counted.where("block is null").select(F.posexplode("by_ending").alias("place", "n")).groupBy("place").sum("n")
    for row in sums.collect():
        by_ending.ravel()[row[0]] = row[1]
    common = (counted.where("block is null").select(F.inline("common")).orderBy(F.desc("count"), "word")
              .limit(FREQUENT).collect())
    train_tokens, train_words = int(by_ending[0].sum()) + ends, int(by_ending[1].sum()) + (ends > 0)
    for row in common:
        by_ending[:, ending(bytes(row["word"]))] -= row["count"], 1
    frequent = [bytes(row["word"]) for row in common]
    event_counts = np.zeros(EVENTS)
    event_counts[END], event_counts[1 + FREQUENT:] = ends, by_ending[0]
    event_counts[1:1 + len(common)] = [row["count"] for row in common]
    group_sizes = by_ending.sum(axis=0) + 1
    parts = tuple(train(texts, frequent, event_counts))
    # EVENTS * EVENTS numbers of four bytes, at any corpus size.
    totals = docs.sparkSession.sparkContext.broadcast(all_totals(docs.sparkSession, Network(*parts)))
    buckets = bucket_count(docs)

    def score(block: pa.Table, answers: dict[int, bytes]) -> pa.Table:
        net = Network(*parts)
        texts = block.column("text").to_pylist()
        distinct: set[bytes] = set()
        for text in texts:
            distinct.update(tokens(text))
        counts: dict[bytes, int] = {}
        for bucket, cell in word_cells(distinct, buckets).items():
            counts.update(zip(cell, _unpack_counts(answers[bucket]).tolist(), strict=True))
        events = Events({word: 1 + place for place, word in enumerate(frequent)})
        lines, seen = [], []
        for text in texts:
            words = tokens(text)
            lines.append(events.of(words))
            seen.append(np.append(np.fromiter(map(counts.__getitem__, words), np.int64, len(words)), ends))
        lengths = np.array([len(one) for one in seen], np.int64)
        starts = np.cumsum(lengths) - lengths
        line, before = contexts(lines)
        seen = np.concatenate(seen)
        chances = log_chances(net, totals.value, line, before).astype(np.float64)
        rare = line > FREQUENT
        chances[rare] += np.log((seen[rare] + 1) / group_sizes[line[rare] - 1 - FREQUENT])
        base = np.log10((seen + 1) / (train_tokens + train_words + 1))
        return pa.table({"doc_id": block.column("doc_id"), "n_tokens": lengths,
                         "n_known": np.add.reduceat(seen > 0, starts, dtype=np.int64),
                         "base_score": np.add.reduceat(base, starts),
                         "score": np.add.reduceat(chances, starts) / np.log(10)})

    scored = with_answers(texts, counted.where("block is not null").select("block", "bucket", "answer"), score,
                          f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, "
                          "base_score double, score double")
    return scored.select("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
