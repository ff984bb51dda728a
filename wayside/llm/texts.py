"""Per-document work on whole texts in Arrow batches, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary()}


def word_table(letters: bytes = b"") -> bytes:
    """Translation table that lower-cases A-Z and blanks every other ASCII byte but digits, a-z and ``letters``."""
    keep = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100), *letters}
    return bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in keep else 0x20 for b in range(256))


#: Words are runs of ASCII letters, digits and any non-ASCII characters.
WORDS = word_table()


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(WORDS).split()


def columns_of(rows: list[tuple], schema: str) -> list[pa.Array]:
    """Arrow columns for ``rows`` under a ``name type, name type`` schema."""
    types = [ARROW_TYPES[field.split()[1]] for field in schema.split(",")]
    values = zip(*rows, strict=True) if rows else [()] * len(types)
    return [pa.array(column, kind) for column, kind in zip(values, types, strict=True)]


def map_texts(docs: DataFrame, start: Callable[[], Callable[[bytes], tuple]], schema: str) -> DataFrame:
    """``doc_id`` and what a function finds in each whole text of ``docs``.

    ``start()`` runs once per task and returns the function from a UTF-8 text
    to the values of ``schema``. A NULL text is read as an empty one.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            rows = [function(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns_of(rows, schema)], ["doc_id", *names])

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def rewrite_texts(docs: DataFrame, function: Callable[[bytes], bytes]) -> DataFrame:
    """``docs`` with every text that is not NULL replaced by ``function`` of it."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and function(text) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.binary()))

    as_bytes = docs.withColumn("text", F.col("text").cast("binary"))
    return as_bytes.mapInArrow(run, as_bytes.schema).withColumn("text", F.col("text").cast("string"))


def filter_texts(docs: DataFrame, start: Callable[[], Callable[[bytes], bool]]) -> DataFrame:
    """The rows of ``docs`` whose text the function from ``start()`` accepts; a NULL text is read as an empty one."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = start()
        for batch in batches:
            yield batch.filter(pa.array([accepts(text or b"") for text in batch.column(place).to_pylist()], pa.bool_()))

    as_bytes = docs.withColumn("text", F.col("text").cast("binary"))
    return as_bytes.mapInArrow(run, as_bytes.schema).withColumn("text", F.col("text").cast("string"))
