"""Sinks on plain Parquet: snapshot tables, append-only logs and staging.

Without a transactional table format, a table that is both read and
rewritten by the same job cannot be overwritten in place. A ``SnapshotTable``
therefore writes every new state to a fresh numbered folder and readers take
the highest-numbered folder that Spark has committed (the ``_SUCCESS``
marker of the output committer). A crashed write leaves a folder without the
marker, which readers skip; nothing is ever deleted. The store assumes one
writer per table.

Each folder name is ``v<version>-<token>``: the version orders snapshots and
the random token keeps a retried write of the same version from colliding
with a crashed attempt.

A load that changes few rows of a large table can store those rows alone
(``write_changes``). Such a folder is named ``v<version>-since<version>-<token>``
after the state that it changes, and readers lay its rows over that state.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayside.schemas import conform

_VERSION = re.compile(r"^v(\d{12})(?:-since(\d{12}))?-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True if a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def committed_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(version, folder)`` of every committed snapshot under ``root``, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and st.isDirectory():
            path = f"{root.rstrip('/')}/{name}"
            if committed(spark, path):
                out.append((int(m.group(1)), path))
    return sorted(out)


class SnapshotTable:
    """A table whose every state is a committed snapshot folder under ``root``, or changes to an earlier one.

    ``seed`` is an optional Parquet location holding the state before the
    first snapshot, such as a table loaded by another system. With
    ``partition_by`` each snapshot is written in Hive-style partition folders
    of those columns, so filters on them prune whole folders at read time;
    such a table needs its ``schema`` to read the columns back in order.
    Changed rows replace the stored rows that have the same ``key``.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 schema: T.StructType | None = None, partition_by: tuple[str, ...] = (), key: str = "_uid"):
        if partition_by and schema is None:
            raise ValueError("a partitioned snapshot table needs its schema")
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.key = key
        self._change_schema: T.StructType | None = None

    def versions(self) -> list[tuple[int, str]]:
        return committed_snapshots(self.spark, self.root)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1][0] if v else None

    def _folders(self, version: int | None) -> tuple[str | None, list[str]]:
        """The whole table that a state rests on, and the folders of changes to it."""
        found = dict(self.versions())
        number = max(found, default=0) if version is None else version
        changes = []
        while number in found:
            since = _VERSION.match(found[number].rsplit("/", 1)[1]).group(2)
            if since is None:
                return found[number], changes
            changes.append(found[number])
            number = int(since)
        return self.seed if number == 0 and self.seed and path_exists(self.spark, self.seed) else None, changes

    def exists(self) -> bool:
        return self._folders(None)[0] is not None

    def _stored(self, version: int | None) -> tuple[DataFrame | None, DataFrame | None]:
        """The whole table that a state rests on, and all changed rows with their ``_version``."""
        path, folders = self._folders(version)
        if path is None:
            return None, None
        if self.schema is None:
            whole = self.spark.read.parquet(path)
        else:
            whole = self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())
        if not folders:
            return whole, None
        self._change_schema = self._change_schema or self.spark.read.parquet(folders[0]).schema
        changes = self.spark.read.schema(self._change_schema).parquet(*folders)
        return conform(whole, changes.drop("_version").schema), changes

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest state, or that of one ``version`` (0: the seed)."""
        whole, changes = self._stored(version)
        if changes is None:
            return whole
        newest = changes.groupBy(self.key).agg(F.max("_version").alias("_newest"))
        current = changes.join(newest, self.key, "left").where(F.col("_newest").isNull() | (F.col("_version") == F.col("_newest")))
        return whole.join(newest, self.key, "left_anti").select(*whole.columns).unionByName(current.select(*whole.columns))

    def read_with_replaced(self, version: int | None = None) -> DataFrame | None:
        """A state together with the rows that its changes replaced: a plain scan, without a join.

        Of the rows of a key, the one with the greatest ``_version`` holds.
        """
        whole, changes = self._stored(version)
        rows = whole.withColumn("_version", F.lit(0).cast("long")) if whole is not None else None
        return rows if changes is None else rows.unionByName(changes)

    def has_version(self, version: int) -> bool:
        return any(v == version for v, _ in self.versions())

    def write(self, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as snapshot ``version`` (default: the next one) and return its folder."""
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        path = f"{self.root}/v{version:012d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return path

    def write_changes(self, changed: DataFrame, version: int, since: int | None = None) -> str:
        """Store state ``version`` as the rows that differ from state ``since`` (default: the newest; 0: the seed).

        ``changed`` has one row per key, with all columns that the table keeps.
        """
        since = (self.latest_version() or 0) if since is None else since
        path = f"{self.root}/v{version:012d}-since{since:012d}-{uuid.uuid4().hex[:12]}"
        changed.withColumn("_version", F.lit(version).cast("long")).write.mode("errorifexists").parquet(path)
        return path


class AppendLog:
    """An append-only table: each append is its own committed folder under ``root``.

    ``seed`` optionally holds rows recorded before the first append.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.schema = schema

    def parts(self, before: int | None = None) -> list[str]:
        paths = [p for number, p in committed_snapshots(self.spark, self.root) if before is None or number < before]
        if self.seed and path_exists(self.spark, self.seed):
            paths.insert(0, self.seed)
        return paths

    def exists(self) -> bool:
        return bool(self.parts())

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those of the parts numbered below ``before``."""
        parts = self.parts(before)
        if not parts:
            return None
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(*parts)

    def has_version(self, version: int) -> bool:
        return any(v == version for v, _ in committed_snapshots(self.spark, self.root))

    def append(self, df: DataFrame, version: int | None = None) -> str:
        """Append ``df`` as part ``version`` (default: the next one) and return its folder."""
        if version is None:
            versions = committed_snapshots(self.spark, self.root)
            version = versions[-1][0] + 1 if versions else 1
        path = f"{self.root}/v{version:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path


def materialize(df: DataFrame, name: str, kind: str, root: str | None = None) -> DataFrame:
    """Publish a model as a temporary view (``kind='view'``) or a rebuilt table (``'table'``).

    A table is written as a new snapshot under ``<root>/<name>`` and the
    returned DataFrame reads it back; a view is registered under ``name``.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind != "table":
        raise ValueError(f"unknown materialization {kind!r}")
    if root is None:
        raise ValueError("a table needs a root folder")
    table = SnapshotTable(df.sparkSession, f"{root.rstrip('/')}/{name}")
    table.write(df)
    return table.read()
