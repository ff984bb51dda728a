"""Duplicate scores against a direct computation on hand-made pairs."""

import pytest

from wayside.plans import reports

PAIRS = ("record_uid_a string, record_uid_b string, custom_document_type_id_a bigint, distance_m double, "
         "place_a string, place_b string, address_a string, address_b string, additional_info_a string, "
         "additional_info_b string")


def overlap(a, b):
    a, b = (set(text.lower().split()) for text in (a, b))
    return len(a & b) / len(a | b)


def expected(distance, texts, same):
    sims = [overlap(a, b) for a, b in texts if a is not None and b is not None]
    text = sum(sims) / len(sims) if sims else 0.5
    return round(0.5 * max(0.0, 1 - distance / 50) + 0.3 * text + 0.2 * (1.0 if same else 0.0), 4)


def test_scores(spark):
    rows = [
        ("a", "b", 1, 0.0, "Wola", "Wola", "Road 1", "Road 1", None, None),
        ("a", "c", 1, 25.0, "Wola Mała", "mała Wolka", None, "Road 2", "x", "y"),
        ("b", "c", 1, 49.9, None, None, None, None, None, None),
    ]
    pairs = spark.createDataFrame(rows, PAIRS)
    creators = spark.createDataFrame([("a", "u1"), ("b", "u1"), ("c", None)], "record_uid string, CreateUserID string")
    got = {(r["record_uid_a"], r["record_uid_b"]): r["score"]
           for r in reports.score_duplicate_pairs(pairs, creators).collect()}
    assert got[("a", "b")] == pytest.approx(1.0)
    assert got[("a", "c")] == pytest.approx(expected(25.0, [("Wola Mała", "mała Wolka"), (None, "Road 2"), ("x", "y")], False))
    assert got[("b", "c")] == pytest.approx(expected(49.9, [], False))
    assert all(0.0 <= v <= 1.0 for v in got.values())
