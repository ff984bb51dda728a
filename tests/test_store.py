"""Snapshot tables and append logs: committed snapshots only, newest wins, crashed writes ignored."""

import os
import tempfile

from wayside.sources.store import AppendLog, SnapshotTable, materialize


def test_snapshots_and_uncommitted_folders(spark):
    root = tempfile.mkdtemp(prefix="wayside-store-")
    table = SnapshotTable(spark, f"{root}/t")
    assert not table.exists() and table.read() is None
    table.write(spark.createDataFrame([(1,)], "n int"))
    table.write(spark.createDataFrame([(2,)], "n int"))
    assert [tuple(r) for r in table.read().collect()] == [(2,)]
    # A folder without the commit marker, as a crashed write leaves it, is never read.
    crashed = f"{root}/t/v{9:012d}-deadbeef0000"
    spark.createDataFrame([(9,)], "n int").write.parquet(crashed)
    os.remove(os.path.join(crashed, "_SUCCESS"))
    assert table.latest_version() == 2
    assert [tuple(r) for r in table.read().collect()] == [(2,)]
    assert table.has_version(1) and not table.has_version(9)


def test_seed_is_the_state_before_the_first_snapshot(spark):
    root = tempfile.mkdtemp(prefix="wayside-seed-")
    spark.createDataFrame([(0,)], "n int").write.parquet(f"{root}/seed")
    table = SnapshotTable(spark, f"{root}/t", seed=f"{root}/seed")
    assert [tuple(r) for r in table.read().collect()] == [(0,)]
    table.write(spark.createDataFrame([(5,)], "n int"))
    assert [tuple(r) for r in table.read().collect()] == [(5,)]


def test_append_log_keeps_every_part(spark):
    root = tempfile.mkdtemp(prefix="wayside-log-")
    spark.createDataFrame([("a",)], "c string").write.parquet(f"{root}/seed")
    log = AppendLog(spark, f"{root}/log", seed=f"{root}/seed")
    log.append(spark.createDataFrame([("b",)], "c string"))
    log.append(spark.createDataFrame([("c",)], "c string"), version=7)
    assert sorted(r[0] for r in log.read().collect()) == ["a", "b", "c"]
    assert log.has_version(7)


def test_materialize_view_and_table(spark):
    root = tempfile.mkdtemp(prefix="wayside-mat-")
    df = spark.createDataFrame([(1,), (2,)], "n int")
    view = materialize(df, "wayside_test_view", "view")
    assert spark.table("wayside_test_view").count() == 2 and view.count() == 2
    table = materialize(df, "numbers", "table", root)
    assert sorted(r[0] for r in table.collect()) == [1, 2]
