"""Text quality from document statistics: a kernel ridge score with calibrated probabilities.

Some twenty statistics describe a text (lengths, repetition, letters, signs,
lines). Random Fourier features turn them into cosines whose inner products
approximate a Gaussian kernel, so a linear ridge fit behaves like a kernel
machine. Its normal equations are sums over rows: each partition adds up its
own, and only one matrix reaches the driver. Isotonic regression over binned
scores turns the fitted scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.llm.storage import stored
from wayside.llm.sums import in_part, vector_sum

COSINES = 256
RIDGE = 1e-3
BINS = 1_000
SIGNS = b"#$%&*|<>{}[]=+~^\\/@_"


def statistics(text: bytes) -> list[float]:
    """Numbers that tell prose from tables, noise, shouting and repetition; all zero for an empty text."""
    tokens = text.split()
    if not tokens:
        return [0.0] * 20
    count, size = len(tokens), len(text)
    words = Counter(tokens)
    top = words.most_common(1)[0][1]
    lines = text.split(b"\n")
    letters = len(text.translate(None, bytes(range(0x41))))
    upper = size - len(text.translate(None, bytes(range(0x41, 0x5B))))
    digits = size - len(text.translate(None, b"0123456789"))
    signs = size - len(text.translate(None, SIGNS))
    stops = text.count(b". ") + text.count(b".\n") + text.endswith(b".")
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    repeats = sum(map(bytes.__eq__, tokens, tokens[1:]))
    edges = len(set(zip(tokens, tokens[1:], strict=False)))
    return [np.log1p(count), np.log1p(size), (size - count) / count, lengths.std(), len(words) / count,
            len(words) / count ** 0.8, top / count, repeats / count, edges / count, upper / size, letters / size,
            digits / size, signs / size, text.count(b"|") / count, text.count(b"!") / count, text.count(b",") / count,
            stops / count, np.log1p(len(lines)), len(set(lines)) / len(lines), np.log1p(max(map(len, lines)))]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The statistics of a batch, one row per document."""
    return np.array(batch.column("statistics").to_pylist(), np.float64)


class Model(NamedTuple):
    """Scaling, cosine directions and weights, then the calibration steps (scores and their probabilities)."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def cosines(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / self.directions.shape[1])
        return np.column_stack([waves, np.ones(len(rows))])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.cosines(rows) @ self.weights, self.scores, self.chances)


def increasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + value * weight) / (last[1] + weight), last[1] + weight, last[2] + size]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(rows: DataFrame, seed: int = 5) -> Model | None:
    """A model of ``label`` (0 or 1) from ``statistics``; None when there are no rows."""
    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = 0.0
        for batch in batches:
            found = matrix(batch)
            total = total + np.concatenate([[len(found)], found.sum(0), (found ** 2).sum(0)])
        return np.atleast_1d(total)

    total = vector_sum(rows, moments)
    if total is None or total[0] == 0:
        return None
    width = (len(total) - 1) // 2
    mean = total[1:1 + width] / total[0]
    scale = np.sqrt(np.maximum(total[1 + width:] / total[0] - mean ** 2, 1e-12)) + 1e-6
    random = np.random.Generator(np.random.PCG64(seed))
    model = Model(mean, scale, random.normal(size=(width, COSINES)) / np.sqrt(width / 2),
                  random.uniform(0, 2 * np.pi, COSINES), np.zeros(COSINES + 1), np.zeros(1), np.zeros(1))
    parts = tuple(model)

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = Model(*parts)
        total = np.zeros((COSINES + 2, COSINES + 1))
        for batch in batches:
            waves = own.cosines(matrix(batch))
            total[:-1] += waves.T @ waves
            total[-1] += waves.T @ batch.column("label").to_numpy()
        return total.ravel()

    total = vector_sum(rows, equations).reshape(COSINES + 2, COSINES + 1)
    examples = total[COSINES, COSINES]
    weights = np.linalg.solve(total[:-1] + RIDGE * examples / COSINES * np.eye(COSINES + 1), total[-1])
    parts = tuple(model._replace(weights=weights))

    def bins(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = Model(*parts)
        total = np.zeros((2, BINS))
        for batch in batches:
            place = np.clip((own.cosines(matrix(batch)) @ own.weights + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
            total[0] += np.bincount(place, minlength=BINS)
            total[1] += np.bincount(place, batch.column("label").to_numpy(), minlength=BINS)
        return total.ravel()

    counts, positive = vector_sum(rows, bins).reshape(2, BINS)
    full = np.flatnonzero(counts)
    chances = increasing(positive[full] / counts[full], counts[full])
    return Model(*parts)._replace(scores=(full + 0.5) / BINS * 2 - 0.5, chances=np.clip(chances, 0, 1))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Probability that each text of ``docs(doc_id, text)`` is of good quality.

    ``labels(doc_id, quality)`` gives examples (1 good, 0 poor). Documents in
    fold ``held_out`` of ``folds`` are scored but never learnt from. Returns
    ``doc_id, held_out, score`` and ``predicted`` (1 from a score of 0.5).
    NULL and empty texts are scored as texts without words; labels that are
    NULL or lack a document are left out, of repeated labels each counts;
    without any example every score is 0.5. Other columns are ignored.
    """
    found = stored(text_statistics(docs), "text-statistics")
    examples = (labels.where(F.col("quality").isin(0, 1) & (in_part("doc_id", folds) != held_out))
                .select("doc_id", F.col("quality").cast("double").alias("label")))
    model = fit(found.join(examples, "doc_id").select("statistics", "label"))
    parts = model and tuple(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch)
            scores = Model(*parts).probability(rows) if parts and len(rows) else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = found.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(in_part("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
