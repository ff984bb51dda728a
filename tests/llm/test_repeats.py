"""Runs of repeated words against a search that tries every period."""

import random

from wayside.llm.repeats import collapse, find_runs, longest_run, periodic_runs


def runs_by_every_period(words, least_words, least_repeats):
    found = set()
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(least_words, least_repeats * period) and not any(
                    run[shorter:] == run[:-shorter] for shorter in range(1, period)):
                found.add((start, len(run), period))
            start = end + 1
    return sorted(found)


def test_runs_equal_a_search_over_every_period():
    rng = random.Random(1)
    for _ in range(3_000):
        letters = rng.choice(["a", "ab", "abc", "abcdefgh"])
        words = rng.choices(letters, k=rng.randint(0, 14))
        for _ in range(rng.randint(0, 3)):
            words += (rng.choices(letters, k=rng.randint(1, 5)) * 6)[:rng.randint(1, 30)] + rng.choices(letters, k=rng.randint(0, 4))
        for least_words, least_repeats in ((6, 4), (2, 2), (9, 3)):
            assert find_runs(words, least_words, least_repeats) == runs_by_every_period(words, least_words, least_repeats)


def test_collapse_keeps_the_first_period():
    words = b"x a b a b a b a b a y".split()
    assert find_runs(words) == [(1, 9, 2)]
    assert collapse(words, [(1, 9, 2)]) == b"x a b y"
    assert collapse([], []) == b""


def test_odd_rows(spark, odd_docs):
    rows = {row["doc_id"]: row for row in periodic_runs(odd_docs).collect()}
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    assert {i: [tuple(run) for run in row["runs"]] for i, row in rows.items()} == {i: find_runs(text.split()) for i, text in texts.items()}
    assert [(rows[i]["runs"], rows[i]["collapsed"]) for i in range(3)] == [([], "")] * 3
    assert periodic_runs(odd_docs.limit(0)).count() == 0


def test_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c d c d c d c d e e e e e e e e"), (2, "a b")], "doc_id int, text string")
    found = periodic_runs(docs).select("doc_id", longest_run("runs").alias("longest")).orderBy("doc_id").collect()
    assert (tuple(found[0]["longest"]), found[1]["longest"]) == ((7, 8, 2), None)
