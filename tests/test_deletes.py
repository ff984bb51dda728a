"""Records deleted at the source leave the stored tables, and only they."""

import datetime as dt
import random

from wayside.plans.deletes import missing_keys, prune_deleted
from wayside.sources.store import SnapshotTable

EXPORTS = "collection string, exported_at timestamp_ntz, key_count long, keys array<string>"


def test_missing_keys_equal_a_set_difference(spark):
    rng = random.Random(1)
    stored = {f"k{i}" for i in range(3_000)}
    listed = sorted(stored - set(rng.sample(sorted(stored), 40))) + [f"new{i}" for i in range(30)]
    keys = spark.createDataFrame([(key,) for key in stored], "key string")
    others = spark.createDataFrame([(key,) for key in listed + listed[:500]], "key string")
    assert {row["key"] for row in missing_keys(keys, others).collect()} == stored - set(listed)
    assert missing_keys(keys, others.limit(0)).count() == len(stored)
    assert missing_keys(keys.limit(0), others).count() == 0


def test_only_complete_exports_remove_records(spark, tmp_path):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 9)
    spark.createDataFrame([("a", old, "u"), ("b", old, None), ("c", new, "u")], "_uid string, _createdAt timestamp_ntz, CreateUserID string"
                          ).write.parquet(f"{tmp_path}/seed")
    table = SnapshotTable(spark, f"{tmp_path}/table", seed=f"{tmp_path}/seed")

    def prune(run, *files):
        removed = SnapshotTable(spark, f"{tmp_path}/removed{run}")
        prune_deleted(table, spark.createDataFrame([("objects", *file) for file in files], EXPORTS), "objects", removed)
        return [row["record_uid"] for row in removed.read().collect()], sorted(row["_uid"] for row in table.read().collect())

    day = dt.datetime(2026, 1, 5)
    assert prune(1) == ([], ["a", "b", "c"])
    assert prune(2, (day, 0, [])) == ([], ["a", "b", "c"])
    assert prune(3, (day, 2, ["a"]), (day, 1, ["x"])) == ([], ["a", "b", "c"])
    complete = (day, 2, ["a", "a"]), (day, 1, ["x"]), (dt.datetime(2026, 1, 6), 3, ["a"])
    assert prune(4, *complete) == (["b"], ["a", "c"])
    assert prune(5, *complete) == ([], ["a", "c"])
