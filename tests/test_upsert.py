"""Keyed merges: the merge table of both rules and the batched fold against one-batch-at-a-time merging."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wayside.operators.upsert import apply_versions, latest_per_key, replace_by_key
from pyspark.sql import functions as F

SCHEMA = "_uid string, _createdAt bigint, _updatedAt bigint, v string"
T1, T2 = 100, 200


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_record_rule_merge_table(spark):
    target = spark.createDataFrame([
        ("newer", 1, T1, "old"), ("same", 1, T1, "old"), ("older", 1, T2, "old"), ("nullver", 1, None, "old"),
        ("tonull", 1, T1, "old"), ("stays", 1, T1, "old")], SCHEMA)
    batch = spark.createDataFrame([
        ("newer", 9, T2, "new"), ("same", 9, T1, "new"), ("older", 9, T1, "new"), ("nullver", 9, T2, "new"),
        ("tonull", 9, T2, None), ("fresh", 9, T1, "new")], SCHEMA)
    got = {r["_uid"]: tuple(r) for r in apply_versions(target, batch).collect()}
    assert got["newer"] == ("newer", 1, T2, "new")        # updated, _createdAt kept
    assert got["same"] == ("same", 1, T1, "old")          # same stamp: stored row stays
    assert got["older"] == ("older", 1, T1, "new")        # only difference counts
    assert got["nullver"] == ("nullver", 1, None, "old")  # a NULL stamp blocks the update
    assert got["tonull"] == ("tonull", 1, T2, None)       # an update may set NULL
    assert got["fresh"] == ("fresh", 9, T1, "new")        # inserted whole
    assert got["stays"] == ("stays", 1, T1, "old")        # nothing is deleted
    assert len(got) == 7


def test_replace_rule_merge_table(spark):
    schema = "osm_id bigint, voivodeship string, name string"
    target = spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (2, "a", "old")], schema)
    batch = spark.createDataFrame([(1, "b", None), (3, "a", "new")], schema)
    assert rows(replace_by_key(target, batch)) == sorted([(1, "b", None), (2, "a", "old"), (3, "a", "new")])


def test_large_batch_path_matches_broadcast_path(spark):
    target = spark.createDataFrame([(f"k{i}", 1, T1 if i % 3 else None, "old") for i in range(40)], SCHEMA)
    batch = spark.createDataFrame([(f"k{i}", 9, T2 if i % 2 else T1, "new") for i in range(20, 60)], SCHEMA)
    assert rows(apply_versions(target, batch)) == rows(apply_versions(target, batch, broadcast_keys=0))


def test_latest_per_key_breaks_ties_deterministically(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 1, "y"), ("a", 2, None, "z"), ("a", 2, 1, "y"),
                                ("b", 1, 1, "p"), ("b", 1, 1, "q")], "k string, landed bigint, u bigint, v string")
    got = rows(latest_per_key(df, ["k"], [F.col("landed"), F.col("u")]))
    assert got == [("a", 2, 1, "y"), ("b", 1, 1, "q")]


def sequential(stored, batches):
    """Apply batches one at a time with the record rule, in plain Python."""
    state = dict(stored)
    for batch in batches:
        for key, (created, updated, value) in batch.items():
            if key not in state:
                state[key] = (created, updated, value)
                continue
            s_created, s_updated, _ = state[key]
            if s_updated is not None and updated is not None and s_updated != updated:
                state[key] = (s_created, updated, value)
    return sorted((k, *v) for k, v in state.items())


stamps = st.one_of(st.none(), st.integers(1, 4))
version = st.tuples(st.integers(1, 9), stamps, st.sampled_from(["a", "b", "c", None]))


@settings(max_examples=25, deadline=None)
@given(stored=st.dictionaries(st.sampled_from("pqrs"), version, max_size=4),
       batches=st.lists(st.dictionaries(st.sampled_from("pqrstu"), version, max_size=5), min_size=1, max_size=4))
def test_batched_fold_equals_sequential_merges(spark, stored, batches):
    target = spark.createDataFrame([(k, *v) for k, v in stored.items()], SCHEMA)
    versions = spark.createDataFrame(
        [(k, *v, step) for step, b in enumerate(batches, start=1) for k, v in b.items()], SCHEMA + ", step bigint")
    got = rows(apply_versions(target, versions, step="step"))
    assert got == sequential(stored, batches)


@pytest.mark.parametrize("n_batches", [1, 3])
def test_fold_is_idempotent_on_replay(spark, n_batches):
    target = spark.createDataFrame([("k", 1, T1, "old"), ("m", 1, None, "old")], SCHEMA)
    batch = spark.createDataFrame([("k", 2, T2, "new"), ("n", 2, None, "x")], SCHEMA)
    once = apply_versions(target, batch)
    again = once
    for _ in range(n_batches):
        again = apply_versions(again, batch)
    assert rows(once) == rows(again)


def test_timestamp_stamps(spark):
    schema = "_uid string, _createdAt timestamp_ntz, _updatedAt timestamp_ntz, v string"
    t1, t2 = dt.datetime(2026, 7, 1, 2, 0), dt.datetime(2026, 7, 2, 2, 0)
    target = spark.createDataFrame([("k", t1, t1, "old")], schema)
    batch = spark.createDataFrame([("k", t2, t2, "new")], schema)
    assert rows(apply_versions(target, batch)) == [("k", t1, t2, "new")]
