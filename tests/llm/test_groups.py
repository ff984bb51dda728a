"""Near-duplicate texts and vectors against all pairs."""

import random

import numpy as np

from wayside.llm.links import forest
from wayside.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wayside.llm.near_vectors import group_near_vectors


def groups_of(ids, linked):
    """Smallest id that links reach, by merging all linked pairs."""
    group = {one: one for one in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def shingles(text, size):
    words = [word for word in (text or "").translate({c: c + 32 for c in range(65, 91)}).split() if word]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_text_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "two words", "TWO  words", "other words"]
    for _ in range(6):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(30, 70))]
        for _ in range(rng.randint(1, 6)):
            copy = base[:]
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(text, 4) for text in texts]
    linked = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, node string")
    found = group_near_duplicates(docs).collect()
    wanted = groups_of(range(len(texts)), linked)
    assert {row["doc_id"]: row["component_id"] for row in found} == wanted
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {i: len(one) for i, one in enumerate(sets)}
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in found)
    kept = drop_near_duplicates(docs, words=4)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(wanted.values()))


def test_groups_take_odd_rows(odd_docs):
    found = {row["doc_id"]: row for row in group_near_duplicates(odd_docs).collect()}
    assert len(found) == odd_docs.count() and found[44]["component_id"] == found[45]["component_id"] == found[4]["component_id"]
    assert group_near_duplicates(odd_docs.limit(0)).count() == 0


def test_forest_joins_what_all_links_join():
    rng = np.random.default_rng(2)
    links = np.triu(rng.random((40, 40)) < 0.04, 1)
    links |= links.T
    found = set(forest(40, links.__getitem__))
    assert all(links[a, b] for a, b in found)
    assert groups_of(range(40), lambda a, b: links[a, b]) == groups_of(range(40), lambda a, b: (a, b) in found)


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = [(row + rng.normal(size=16) * 0.15).tolist() for row in base for _ in range(4)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, one, i % 2) for i, one in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    groups = groups_of(range(len(vectors)), lambda a, b: close[a, b])
    for row in group_near_vectors(table).collect():
        i = row["vec_id"]
        wanted = (int(close[i].sum()), groups[i]) if i < len(vectors) else (0, i)
        assert (row["n_links"], row["component_id"], row["kept"]) == (*wanted, wanted[1] == i)
    assert group_near_vectors(table.limit(0)).count() == 0


def test_vectors_in_one_narrow_cone_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    vectors = np.ones(16) + rng.normal(size=(60, 16)) * 0.35
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = units @ units.T
    assert cosines.min() >= 0.7
    close = (cosines >= 0.95) & ~np.eye(len(units), dtype=bool)
    assert close.any() and not close.all(axis=1).any()
    groups = groups_of(range(len(units)), lambda a, b: close[a, b])
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in group_near_vectors(table, 0.95).collect()}
    assert found == {i: (int(close[i].sum()), groups[i]) for i in range(len(units))}


def test_vectors_of_every_length_are_compared(spark):
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[1.0, 2.0], [2.0, 4.0], [1.0, 2.1], [-1.0, 2.0], [5.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {row["vec_id"]: (row["n_links"], row["component_id"]) for row in group_near_vectors(table).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (0, 7)}
