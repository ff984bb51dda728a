"""Byte-level BPE of whole corpora through a table of distinct words.

Texts are split into words in Spark, every distinct word of the corpus is
encoded once, and the ids go back to the places where the word stands. Words
are cut only where the tokenizer itself always cuts: before a space that a
letter, digit or sign follows, and around a single line break. So the joined
ids equal those of the whole text. Decoding joins ids with the table of pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayside.llm.word_tables import bucket_count, pack, text_blocks, unpack, with_answers, word_cells

#: Text that a task encodes and decodes at once.
BLOCK_BYTES = 8 << 20
#: A word that starts with this byte is taken as it stands; others follow a space, or start with their line break.
PLAIN = b"\xfe"
ASCII_SPACES = bytes(0x20 if b in b"\t\n\v\f\r\x1c\x1d\x1e\x1f" else b for b in range(256))
#: Leading bytes of the white space beyond ASCII (and of some other signs, which does no harm).
OTHER_SPACES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


def split_words(text: bytes) -> list[bytes]:
    """The words of a text; each can be encoded on its own."""
    if not text:
        return []
    spaced = text.translate(ASCII_SPACES)
    if (b"  " in spaced or spaced[0] == 0x20 or spaced[-1] == 0x20
            or not text.isascii() and any(space in text for space in OTHER_SPACES)):
        first, *rest = re.split(r" (?=\S)", text.decode("utf-8", "replace"))
        return [PLAIN + first.encode(), *(word.encode() for word in rest)]
    first, *rest = text.replace(b"\n", b" \n").split(b" ")
    return [PLAIN + first, *rest]


def word_text(word: bytes) -> str:
    """What a word stands for in its text."""
    plain = word[1:] if word[:1] == PLAIN else word if word[:1] == b"\n" else b" " + word
    return plain.decode("utf-8", "replace")


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Ids of each word as little-endian 32-bit numbers."""
    ids = []
    for at in range(0, len(words), 2_000):  # the tokenizer's own results are large
        found = tokenizer.encode_batch_fast([word_text(word) for word in words[at:at + 2_000]], add_special_tokens=False)
        ids += [np.array(one.ids, "<u4").tobytes() for one in found]
    return ids


def encode(docs: DataFrame, definition: str, decoded: bool = False, digest: bool = False) -> DataFrame:
    """``doc_id`` and the ids of each whole text of ``docs(doc_id, text)``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. ``ids`` is
    binary, four bytes an id, little-endian, and equals what the tokenizer
    gives for the whole text without special tokens added. NULL and empty
    texts have no ids, repeated rows give repeated results, and an empty
    table an empty one; other columns are ignored. With ``decoded``, the ids
    are also joined with their pieces on the spot, and ``text`` is what they
    decode to. With ``digest``, ``decoded_sha256`` has the SHA-256 of that text,
    which then need not leave the worker.
    """
    by_id = docs.sparkSession.sparkContext.broadcast(piece_list(definition)) if decoded or digest else None
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    buckets = bucket_count(docs)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in text_blocks(batches, BLOCK_BYTES):
            cells = word_cells(distinct_words(table.column("text").to_pylist()), buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(cells), pa.string()), pa.array(list(cells), pa.int32()),
                 pa.array([pack(cell) for cell in cells.values()], pa.binary())], ["block", "bucket", "words"])

    def encode_bucket(rows: pa.Table) -> pa.Table:
        cells = [unpack(cell) for cell in rows.column("words").to_pylist()]
        distinct = sorted({word for cell in cells for word in cell})
        ids = dict(zip(distinct, encode_words(load_tokenizer(definition), distinct), strict=True))
        answers = [_pack_ids([ids[word] for word in cell]) for cell in cells]
        return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "answer": pa.array(answers, pa.binary())})

    def join_ids(block: pa.Table, answers: dict[int, bytes]) -> pa.Table:
        texts = block.column("text").to_pylist()
        ids = {}
        for bucket, cell in word_cells(distinct_words(texts), buckets).items():
            ids.update(zip(cell, _unpack_ids(answers[bucket]), strict=True))
        joined = [b"".join(map(ids.__getitem__, split_words(text))) for text in texts]
        found = {"doc_id": block.column("doc_id"), "ids": pa.array(joined, pa.binary())}
        if digest:
            found["decoded_sha256"] = pa.array([hashlib.sha256(join_pieces(ids, by_id.value).encode()).hexdigest() for ids in joined], pa.string())
        if decoded:
            found["text"] = pa.array([join_pieces(ids, by_id.value) for ids in joined], pa.string())
        return pa.table(found)

    answers = (texts.mapInArrow(list_words, "block string, bucket int, words binary")
               .groupBy("bucket").applyInArrow(encode_bucket, "block string, bucket int, answer binary"))
    return with_answers(texts, answers, join_ids, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
                        + ", decoded_sha256 string" * digest + ", text string" * decoded, BLOCK_BYTES)


def distinct_words(texts: list[bytes]) -> set[bytes]:
    """Every word of some texts once."""
    found: set[bytes] = set()
    for text in texts:
        found.update(split_words(text))
    return found


def _pack_ids(ids: list[bytes]) -> bytes:
    """Id lists as compressed bytes: how many lists, their lengths, then all ids."""
    lengths = np.array([len(one) // 4 for one in ids], "<u4")
    return zstandard.ZstdCompressor(level=3).compress(np.uint32(len(ids)).tobytes() + lengths.tobytes() + b"".join(ids))


def _unpack_ids(packed: bytes) -> list[bytes]:
    """The id lists given to ``_pack_ids``."""
    data = zstandard.ZstdDecompressor().decompress(packed)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    ends = (4 * (1 + count + np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64))).tolist()
    return [data[start:end] for start, end in zip([4 * (1 + count), *ends], ends, strict=False)]


def piece_list(definition: str) -> list[bytes]:
    """The tokenizer's table of pieces: at each id, the bytes that it stands for."""
    tokenizer = load_tokenizer(definition)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * (1 + max(tokenizer.get_vocab().values()))
    for token, i in tokenizer.get_vocab().items():
        pieces[i] = added[i].encode() if i in added else bytes(letters[c] for c in token)
    return pieces


def join_pieces(ids: bytes, by_id: list[bytes]) -> str:
    """The text of some ids; bytes that do not form UTF-8 are replaced as decoders do."""
    return b"".join(map(by_id.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``.

    Ids are joined with the table of pieces, which has one row per vocabulary
    entry (some 50,000) and is therefore broadcast.
    """
    by_id = encoded.sparkSession.sparkContext.broadcast(piece_list(definition))
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                texts = [join_pieces(ids, by_id.value) for ids in part.column(place).to_pylist()]
                yield part.set_column(place, "text", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{name}` {kind}" if name != "ids" else "text string" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(run, schema)
