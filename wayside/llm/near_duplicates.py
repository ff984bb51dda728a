"""Near-duplicate documents through an inverted join on MinHash coordinates.

1. Every document gets its shingle set's signature of 64 coordinates.
   Documents with equal sets form one class and go on as one row.
2. Classes are posted under each coordinate-value pair of a prefix of ten
   coordinates. Two sets at the limit of 0.8 miss each other in all ten with
   probability 0.2^10, one in ten million. Classes that meet in a list have
   their matching coordinates counted over the whole signature; pairs above
   ``MATCHES`` are candidates. A class that is already merged with the one at
   hand is skipped, so a list yields a spanning forest, never all its pairs.
3. Classes chained by candidates form a neighbourhood. Its texts are compared
   on their full shingle sets, again with merged classes skipped, and the
   links that hold 100 * intersection >= 80 * union give the groups.

Lists and neighbourhoods may hold any share of the corpus. Those beyond a
task's size are dealt into chunks, and each pair of chunks is its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.llm.links import forest, in_chunks
from wayside.llm.shingles import COORDINATES, PREFIX, Shingler, mixed, signature
from wayside.llm.storage import stored
from wayside.operators.components import connected_components

#: Matching coordinates of a candidate pair. At a similarity of 0.8 some 51 match, fewer than 34 once in millions.
MATCHES = 34
#: Classes of a posting list, and shingles and classes of a neighbourhood, that one chunk holds.
LIST_CLASSES, CHUNK_SHINGLES, CHUNK_CLASSES = 5_000, 400_000, 500


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` (equal for equal sets) and signature of each text.

    ``prefix`` holds the first coordinates with their places hashed in, to look
    documents up by; ``marks`` has one byte of every coordinate, to count matches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        places = np.arange(PREFIX, dtype=np.uint64)
        for batch in batches:
            counts, keys, prefixes, marks = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingler.shingles(text)
                counts.append(len(found))
                sums = (int(found.sum()), int(mixed(found).sum()), len(found)) if len(found) else None
                keys.append(sums and b"".join(one.to_bytes(8, "little") for one in sums))
                coordinates = signature(found) if sums else None
                prefixes.append(sums and mixed(coordinates[:PREFIX] + places).view(np.int64))
                marks.append(sums and coordinates.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "prefix", "marks"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_shingles long, set_id binary, prefix array<long>, marks binary")


def candidate_links(classes: DataFrame) -> DataFrame:
    """A spanning forest ``src, dst`` of the candidate pairs among ``classes(node, prefix, marks)``."""
    postings = classes.select("node", "marks", F.explode("prefix").alias("value"))
    long_lists = (postings.groupBy("value").count().where(F.col("count") > LIST_CLASSES)
                  .select("value", F.ceil(F.col("count") / LIST_CLASSES).alias("parts")))
    dealt = in_chunks(postings.join(long_lists, "value", "left"), F.coalesce("parts", F.lit(1)), F.col("node"))
    place = ["value", "first", "second"]
    lists = (dealt.select(F.xxhash64(*place).alias("list"), "node", "marks")
             .repartition("list").sortWithinPartitions("list"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches):
            keys, nodes = table.column("list").to_numpy(), table.column("node")
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            links = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)], strict=True):
                if end - start > 1:
                    own = marks[start:end]
                    found = forest(len(own), lambda row, own=own: (own == own[row]).sum(axis=1) >= MATCHES)
                    links += [(start + a, start + b) for a, b in found]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(nodes.take(pa.array(side)).chunks) if len(side) else
                                              pa.array([], nodes.type) for side in pairs.T], ["src", "dst"])

    kind = classes.schema["node"].dataType.simpleString()
    return lists.mapInArrow(run, f"src {kind}, dst {kind}").distinct()


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column in tables that never part equal values."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            last = batch.column(0)[-1]
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, last.as_py()))
            if cut:
                yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
                kept = []
            elif kept and kept[-1].column(0)[-1] != last:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def confirmed_links(neighbours: DataFrame, words: int, percent: int) -> DataFrame:
    """A spanning forest ``src, dst`` of the true pairs among ``neighbours(place, first, second, node, text)``."""
    def compare(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node")
        shingler = Shingler(words)
        sets = [shingler.shingles(text) for text in rows.column("text").to_pylist()]
        sizes = np.array([len(one) for one in sets])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        inside = np.zeros(len(ids), bool)

        def partners(row: int) -> np.ndarray:
            own = ids[starts[row]:starts[row] + sizes[row]]
            inside[own] = True
            shared = np.add.reduceat(inside[ids], starts, dtype=np.int64)
            inside[own] = False
            return 100 * shared >= percent * (sizes + sizes[row] - shared)

        pairs = np.array(forest(len(sets), partners), np.int64).reshape(-1, 2)
        return pa.table([nodes.take(pa.array(side)) for side in pairs.T], ["src", "dst"])

    kind = neighbours.schema["node"].dataType.simpleString()
    return neighbours.groupBy("place", "first", "second").applyInArrow(compare, f"src {kind}, dst {kind}")


def group_near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """Groups of near-equal texts in ``docs(doc_id, text)``.

    Texts are linked when their sets of ``words``-word shingles (words are
    lower-cased for A-Z and parted by ASCII white space) have a similarity of
    at least ``percent`` in a hundred; groups are what links reach. Returns
    ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` of the
    group) and ``kept`` (whether the row has that id). NULL, empty and blank
    texts are linked with nothing. Rows that share a ``doc_id`` count as one
    document; other columns are ignored.
    """
    sets = stored(shingle_sets(docs, words), "shingle-sets")
    classes = stored(sets.where("set_id is not null and doc_id is not null").groupBy("set_id")
                     .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                          F.first("prefix").alias("prefix"), F.first("marks").alias("marks")), "shingle-classes")

    near = connected_components(candidate_links(classes)).withColumnsRenamed({"vertex": "node", "component": "place"})
    members = near.join(classes.select("node", "n_shingles"), "node")
    sizes = members.groupBy("place").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES), F.ceil(F.count("*") / CHUNK_CLASSES)).alias("parts"))
    texts = docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text"))
    dealt = in_chunks(near.join(sizes, "place"), F.col("parts"), F.col("node")).select("node", "place", "first", "second")
    links = confirmed_links(dealt.join(texts, "node"), words, percent)

    groups = connected_components(links).withColumnsRenamed({"vertex": "node", "component": "group"})
    named = classes.join(groups, "node", "left").select("set_id", F.coalesce("group", "node").alias("group"))
    component = F.coalesce("group", "doc_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    others = group_near_duplicates(docs, words, percent).where(~F.col("kept"))
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
