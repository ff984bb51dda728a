"""Exchange between documents and a table of the corpus's distinct words.

Joining every word position of a corpus with a word table would shuffle each
position. Documents are instead taken in blocks of up to ``BLOCK_BYTES`` of
text. A block sends each of its distinct words once, sorted and compressed in
cells (one per word bucket); the bucket's task sees each word of the corpus
and answers every cell in the same word order; the answers meet the block's
texts again, which travel once, compressed. A task holds one block at a time,
so smaller blocks need less memory and more exchange.

Blocks are cut from the scan order of the documents, which is read twice, so
the documents must come from stored files (or another repeatable source).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK_BYTES = 16 << 20
#: Documents for which one more word bucket is added.
BUCKET_DOCS = 4_000
#: Byte that no UTF-8 text holds; it parts texts and words in compressed lists.
MARK = b"\xff"


def pack(parts: list[bytes]) -> bytes:
    """A list of UTF-8 strings as compressed bytes."""
    return zstandard.ZstdCompressor(level=3).compress(MARK.join(parts))


def unpack(packed: bytes) -> list[bytes]:
    """The list given to ``pack``; an empty list comes back as one empty string."""
    return zstandard.ZstdDecompressor().decompress(packed).split(MARK)


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[str, pa.Table]]:
    """The rows of a task in named blocks; the last column holds the texts."""
    task, number, kept, size = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            part = batch.slice(at, 1_000)
            kept.append(part)
            size += part.column(part.num_columns - 1).nbytes
            if size >= block_bytes:
                yield f"{task}-{number}", pa.Table.from_batches(kept)
                number, kept, size = number + 1, [], 0
    if kept:
        yield f"{task}-{number}", pa.Table.from_batches(kept)


def word_cells(distinct: Iterable[bytes], buckets: int) -> dict[int, list[bytes]]:
    """Distinct words by bucket, sorted, so that their order can be found again."""
    cells = defaultdict(list)
    for word in distinct:
        cells[crc32(word) % buckets].append(word)
    for cell in cells.values():
        cell.sort()
    return cells


def bucket_count(docs: DataFrame) -> int:
    """Word buckets for a corpus, so that each holds about as many words at any size."""
    return max(16, -(-docs.count() // BUCKET_DOCS))


def with_answers(docs: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, dict[int, bytes]], pa.Table],
                 schema: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``finish(block, answers by bucket)`` for every block of ``docs``, whose last column holds the texts.

    ``answers`` has ``block, bucket, answer``, from blocks of the same ``block_bytes``.
    """
    names = docs.columns

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in text_blocks(batches, block_bytes):
            others = pa.concat_arrays(table.select(names[:-1]).to_struct_array().chunks)
            rows = pa.ListArray.from_arrays(pa.array([0, len(others)], pa.int32()), others)
            yield pa.RecordBatch.from_arrays([pa.array([block]), rows, pa.array([pack(table.column(-1).to_pylist())])],
                                             ["block", "others", "texts"])

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        others = pa.concat_arrays(left.column("others").chunks).flatten()
        block = pa.Table.from_arrays([*others.flatten(), pa.array(unpack(left.column("texts")[0].as_py()))], names)
        return finish(block, dict(zip(right.column("bucket").to_pylist(), right.column("answer").to_pylist(), strict=True)))

    fields = ", ".join(f"{name}: {kind}" for name, kind in docs.dtypes[:-1])
    sent = docs.mapInArrow(send, f"block string, others array<struct<{fields}>>, texts binary")
    return sent.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, schema)
