"""Finds phrases whose words stand together more often than their parts suggest.

The phrases of a shard, in order, form a small weighted automaton without
cycles: its states are the first words of phrases, each weighted with how often
those words stand in the shard, and its arcs lead on by the word that follows.
The automata of all shards are united state by state: Spark deals the states by
their words, adds up the weights, and keeps only states and arcs that are
frequent in the whole corpus. A phrase's parts are then looked up as states of
the united automaton, which is an ordinary join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayside.llm.storage import stored

#: A phrase must occur so often to count.
LEAST_TIMES = 10
#: Bits that number the words of a shard, which has so many at most.
BITS = 21
SHARD_WORDS = (1 << BITS) - 4
UNKNOWN = "und"

#: Byte that no UTF-8 text holds; it marks the end of a piece of text.
STOP = b"\xff"
#: Lower-cases A-Z and puts ``STOP`` in place of punctuation and line ends.
PIECES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with ``STOP`` where a piece ends."""
    return text.translate(PIECES).replace(STOP, b" \xff ").split()


def sums(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted keys, and the sum of ``times`` for each."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(times, starts)


def shard_states(numbers: dict[bytes, int], ids: np.ndarray, size: int) -> pa.Table:
    """The automaton of the phrases that begin in the first ``size`` words, as ``phrase, times, following, each``.

    ``ids`` has the words by their ``numbers``, with 0 where a piece ends. A
    state is a phrase of no, one or two words. ``following`` lists the words
    that come after a phrase of two, parted by blanks, and ``each`` how often;
    it is NULL if all of them come once.
    """
    used = np.bincount(ids, minlength=len(numbers) + 1) > 0
    vocabulary = sorted(word for word, number in numbers.items() if used[number])
    place = np.zeros(len(numbers) + 1, np.int64)
    place[[numbers[word] for word in vocabulary]] = np.arange(1, len(vocabulary) + 1)
    ids = np.append(place[ids], [0, 0])
    first, second, third = ids[:size], ids[1:size + 1], ids[2:size + 2]
    keys, times = np.unique(((first << BITS | second) << BITS | np.where(second > 0, third, 0))[first > 0], return_counts=True)
    texts = pa.array([b"", *vocabulary], pa.string())
    if not len(keys):
        return pa.table({"phrase": texts[:0], "times": pa.array([], pa.int64()), "following": texts[:0], "each": texts[:0]})
    pairs, pair_times = sums(keys >> BITS, times)
    singles, single_times = sums(pairs >> BITS, pair_times)
    low = (1 << BITS) - 1
    whole = pairs & low > 0
    pairs, pair_times = pairs[whole], pair_times[whole]
    arcs = keys & low > 0
    ends = np.append(0, np.searchsorted(keys[arcs] >> BITS, pairs, "right")).astype(np.int32)
    following = pa.ListArray.from_arrays(ends, texts.take(pa.array(keys[arcs] & low)))
    each = pa.ListArray.from_arrays(ends, pa.array(times[arcs]).cast(pa.string()))
    once = np.diff(np.append(0, np.cumsum(times[arcs]))[ends]) == np.diff(ends)
    phrases = pc.binary_join_element_wise(texts.take(pa.array(pairs >> BITS)), texts.take(pa.array(pairs & low)), " ")
    none = pa.nulls(len(singles) + 1, pa.string())
    return pa.table({
        "phrase": pa.chunked_array([texts[:1], texts.take(pa.array(singles)), phrases]),
        "times": pa.array(np.concatenate([[times.sum()], single_times, pair_times])),
        "following": pa.chunked_array([none, pc.binary_join(following, " ")]),
        "each": pa.chunked_array([none, pc.if_else(pa.array(once), None, pc.binary_join(each, " "))])})


def phrase_states(docs: DataFrame) -> DataFrame:
    """``lang, phrase, times, following, each``: the states of every shard's automaton."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
        size = 0

        def shards() -> Iterator[pa.RecordBatch]:
            while held:
                lang, (numbers, parts) = held.popitem()
                ids = np.concatenate(parts)
                for at in range(0, len(ids), SHARD_WORDS):
                    states = shard_states(numbers, ids[at:at + SHARD_WORDS + 2], min(SHARD_WORDS, len(ids) - at))
                    yield from states.add_column(0, "lang", pa.array([lang] * len(states), pa.string())).to_batches(100_000)

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                numbers, parts = held.setdefault(lang.as_py(), ({}, []))
                words = words_of(text.as_py())
                parts.append(np.array([0 if word == STOP else numbers.setdefault(word, len(numbers) + 1) for word in words] + [0], np.int32))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield from shards()
                    size = 0
        yield from shards()

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary"))
    return texts.mapInArrow(build, "lang string, phrase string, times long, following string, each string")


def count_phrases(docs: DataFrame, least_times: int = LEAST_TIMES) -> DataFrame:
    """``lang, phrase, times`` of every phrase of one to three words that occurs ``least_times`` in its language.

    Every occurrence counts, overlapping ones too. The empty phrase has the number of all words.
    """
    states = phrase_states(docs)
    united = F.sum("times").over(Window.partitionBy("phrase", "lang"))
    # Arcs of a rare state are never unpacked: none of them can be frequent.
    frequent = states.withColumn("united", united).where(F.col("united") >= least_times).select(
        "lang", "phrase", F.expr("if(following > '', concat(array(''), split(following, ' ')), array(''))").alias("word"),
        F.expr("""if(following > '', concat(array(times), coalesce(cast(split(each, ' ') as array<bigint>),
                  array_repeat(1L, size(split(following, ' '))))), array(times))""").alias("times"))
    arcs = frequent.select("lang", "phrase", F.inline(F.arrays_zip("word", "times")))
    return (arcs.groupBy("phrase", "lang", "word").agg(F.sum("times").alias("times"))
            .where(F.col("times") >= least_times)
            .select("lang", F.when(F.col("word") == "", F.col("phrase")).otherwise(F.concat_ws(" ", "phrase", "word")).alias("phrase"), "times"))


def find_collocations(docs: DataFrame, best: int = 2_000, least_times: int = LEAST_TIMES) -> DataFrame:
    """The ``best`` phrases of two and three words in each language, by how firmly their words belong together.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a``
    times among the ``n`` words of its language, the two parts of its weakest
    cut ``l`` and ``r`` times, and ``score`` is ``a * a / (l * r)`` in
    millionths, rounded down. A phrase is left out if a longer one that holds
    its words occurs at least half as often. Equal scores rank by ``a``, then by
    the phrase. Rows without a language count as ``und``; empty and NULL texts
    have no phrases, repeated rows count each time, and other columns are not
    read. Products of counts are exact up to 10^15 occurrences.
    """
    counts = stored(count_phrases(docs, least_times), "phrase-counts")
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", "words", F.col("times").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))

    def part(name: str, times: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))

    parts = (cuts.withColumn("left", F.expr("array_join(slice(words, 1, cut), ' ')"))
             .withColumn("right", F.expr("array_join(slice(words, cut + 1, size(words)), ' ')"))
             .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
             .withColumn("whole", F.col("a").cast("decimal(15,0)")))
    score = F.expr("whole * whole * 1000000 div (cast(l as decimal(15,0)) * r)").alias("score")
    scored = (parts.select("lang", "phrase", "a", F.struct(score, "cut", "l", "r").alias("weakest"))
              .groupBy("lang", "phrase", "a").agg(F.min("weakest").alias("weakest")).select("lang", "phrase", "a", "weakest.*"))
    longer = (phrases.where(F.size("words") == 3)
              .select("lang", F.explode(F.expr("array(concat_ws(' ', words[0], words[1]), concat_ws(' ', words[1], words[2]))")).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    free = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return (ranked.join(part("root", "n").where("root = ''"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
