"""Benchmark passages against a plain search for every window."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wayside.llm.decontaminate import build_automaton, cut_benchmark_text, cut_words, find_benchmark_text, find_windows
from wayside.llm.texts import words


def plain_search(text, items, window):
    hit, names = set(), set()
    for name, item in items:
        length = min(window, len(item))
        for at in range(len(item) - length + 1):
            for place in range(len(text) - length + 1):
                if text[place:place + length] == item[at:at + length]:
                    hit |= set(range(place, place + length))
                    names.add(name)
    return hit, names


@settings(max_examples=300, deadline=None)
@given(seed=st.integers(0, 10**6), window=st.integers(1, 5))
def test_windows_match_a_plain_search(seed, window):
    rng = random.Random(seed)
    letters = [b"a", b"b", b"c"][:rng.randint(1, 3)]
    items = [(str(i), [rng.choice(letters) for _ in range(rng.randint(1, 9))]) for i in range(rng.randint(0, 5))]
    text = [rng.choice([*letters, b"z"]) for _ in range(rng.randint(0, 30))]
    spans, names = find_windows(text, build_automaton(items, window))
    assert ({place for a, b in spans for place in range(a, b + 1)}, names) == plain_search(text, items, window)


def test_documents_with_odd_rows(spark):
    item = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame(
        [(7, item), (7, item), (8, "short item"), (9, None), (10, " ,. "), (None, "nameless")], "item_id int, text string")
    texts = [f"x {item.upper()} y", "a SHORT, item", None, "", "nothing here " * 500, "nameless", "nameless", f"{item} " + "word " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in find_benchmark_text(docs, benchmark).collect()}
    assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"], rows[i]["contaminated"]) for i in range(8)] == [
        (16, 14, ["7"], True), (3, 2, ["8"], True), (0, 0, [], False), (0, 0, [], False), (1000, 0, [], False),
        (1, 1, [], True), (1, 1, [], True), (414, 14, ["7"], False)]
    parts = find_benchmark_text(docs, benchmark, part_words=3)
    assert {r["doc_id"]: r for r in parts.collect()} == rows
    assert find_benchmark_text(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_text(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_cutting_spans_leaves_the_rest():
    text = "Keep this, cut THAT one now; keep.".encode()
    assert words(text)[3:6] == [b"that", b"one", b"now"]
    assert cut_words(text, [(3, 5)]) == b"Keep this, cut ; keep."


def test_only_benchmark_passages_are_cut(spark):
    passage = " ".join(f"item{i}" for i in range(60))
    benchmark = spark.createDataFrame([(1, passage), (2, "short item")], "item_id int, text string")
    few, many = "own " * 40, "own " * 1_940
    texts = [f"{few}{passage}. End", f"{many}{passage}. End", passage, f"{many}short item", "a short item", "", None]
    docs = spark.createDataFrame([(i, text, 0, "kept") for i, text in enumerate(texts)],
                                 "doc_id int, text string, n_chars long, spans string")
    cut = cut_benchmark_text(docs, benchmark)
    assert cut.columns == docs.columns
    wanted = {0: f"{few}. End", 1: f"{many}. End", 3: texts[3], 4: "a ", 5: "", 6: None}
    assert {row["doc_id"]: tuple(row)[1:] for row in cut.collect()} == {
        i: (text, None if text is None else len(text), "kept") for i, text in wanted.items()}


def test_documents_pass_one_python_worker_per_task(spark):
    benchmark = spark.createDataFrame([(i, f"item number {i} of several") for i in range(20)], "item_id int, text string")
    docs = spark.createDataFrame([(1, "item number 3 of several"), (2, "own words")], "doc_id int, text string")
    for found in (cut_benchmark_text(docs, benchmark), find_benchmark_text(docs, benchmark, part_words=10)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
