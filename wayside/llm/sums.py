"""Vector sums over all rows of a table, added up on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_VALUES = 8_192
BRANCHES = 32


def vector_sum(rows: DataFrame, add_up: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray | None:
    """The sum of what ``add_up`` makes of each partition; None without any rows.

    The vectors are cut into slots and added in two rounds, so that no task
    holds more than a small share of them; the driver gets one vector.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = add_up(batch for batch in batches if batch.num_rows)
        slots = [total[at:at + SLOT_VALUES].astype(np.float64).tobytes() for at in range(0, len(total), SLOT_VALUES)]
        branch = TaskContext.get().partitionId() % BRANCHES
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slots)), pa.int32()), pa.array([branch] * len(slots), pa.int32()),
                                          pa.array(slots, pa.binary())], ["slot", "branch", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.float64) for part in parts.column("part").to_pylist())
        return parts.slice(0, 1).set_column(2, "part", pa.array([total.tobytes()], pa.binary()))

    schema = "slot int, branch int, part binary"
    partial = rows.mapInArrow(send, schema).groupBy("slot", "branch").applyInArrow(add, schema)
    found = partial.groupBy("slot").applyInArrow(add, schema).orderBy("slot").collect()
    return np.concatenate([np.frombuffer(row["part"], np.float64) for row in found]) if found else None


def in_part(doc_id: str, parts: int) -> F.Column:
    """Which of ``parts`` folds a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
