"""Phrases and their scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wayside.llm import collocations
from wayside.llm.collocations import find_collocations


def counted_plainly(rows, best=2_000, least_times=10):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = "".join(letter.lower() if letter.isascii() else letter for letter in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    found = []
    for lang, times in counts.items():
        words = sum(count for phrase, count in times.items() if len(phrase) == 1)
        frequent = {phrase: count for phrase, count in times.items() if len(phrase) > 1 and count >= least_times}
        rated = []
        for phrase, a in frequent.items():
            if any(phrase in (longer[:2], longer[1:]) and 2 * count >= a for longer, count in frequent.items() if len(longer) > len(phrase)):
                continue
            score, _, l, r = min((1_000_000 * a * a // (times[phrase[:k]] * times[phrase[k:]]), k, times[phrase[:k]], times[phrase[k:]])
                                 for k in range(1, len(phrase)))
            rated.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, words, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [collocations.SHARD_WORDS, 7])
def test_collocations_equal_plain_counting(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    rng = random.Random(4)
    words = ["Stone", "cross", "by", "the", "road,", "près", "du", "chêne.", "x\ty", "old\n", "\xa0", "the the", "É"]
    rows = [(" ".join(rng.choices(words, rng.choices(range(1, 20), k=len(words)), k=rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(120)]
    rows += [(None, "en"), ("", "fr"), (" . ", None), *rows[:3], ("rare words", "de")]
    found = find_collocations(spark.createDataFrame(rows, "text string, lang string"))
    want = counted_plainly(rows)
    assert len(want) > 50 and sorted(map(tuple, found.collect())) == want


def test_only_the_best_are_kept_and_large_counts_are_exact(spark):
    rows = [("a b. c d. a c", "x")] * 12
    found = find_collocations(spark.createDataFrame(rows, "text string, lang string"), best=2)
    assert sorted(map(tuple, found.collect())) == counted_plainly(rows, best=2)
    exact = spark.sql("select cast(999999999999999 as decimal(15,0)) * cast(999999999999999 as decimal(15,0)) * 1000000"
                      " div (cast(999999999999998 as decimal(15,0)) * 999999999999999L) as score").first()["score"]
    assert exact == 1_000_000 * 999999999999999 ** 2 // (999999999999998 * 999999999999999)


def test_odd_rows(odd_docs):
    from pyspark.sql import functions as F

    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.lit("en")))
    rows = [(row["text"], row["lang"]) for row in docs.collect()]
    assert sorted(map(tuple, find_collocations(docs).collect())) == counted_plainly(rows)
    assert find_collocations(docs.limit(0)).count() == 0
