"""Extract helpers: the strict watermark test, pushed-down filters, conformed columns."""

import datetime as dt

from wayside.plans import ingest
from wayside.sources.jdbc import extract_incremental


def test_strict_watermark(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 7, 1)), (2, dt.datetime(2026, 7, 2)), (3, None)],
                               "_id bigint, _updatedAt timestamp_ntz")
    assert [r[0] for r in extract_incremental(df, "2026-07-01 00:00:00").collect()] == [2]
    assert extract_incremental(df, None).count() == 3


def test_watermark_filter_reaches_the_scan(spark, sf001, capsys):
    changes = spark.read.parquet(f"{sf001}/object_changes.parquet")
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    ingest.extract_changes(changes, objects, ingest.OBJECTS_SPEC).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(_updatedAt), GreaterThan(_updatedAt," in plan


def test_conform_turns_unreadable_values_into_null(spark):
    from pyspark.sql import types as T

    from wayside.schemas import conform
    df = spark.createDataFrame([("2026-07-01 02:00:00", "12", "x"), ("not a time", "y", None)],
                               "a string, b string, c string")
    target = T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.LongType()),
                           T.StructField("d", T.StringType())])
    rows = [tuple(r) for r in conform(df, target).collect()]
    assert rows == [(dt.datetime(2026, 7, 1, 2, 0), 12, None), (None, None, None)]


def test_slice_options():
    from wayside.sources.jdbc import slice_options

    assert slice_options(1, 1000, 64) == {"lowerBound": 1, "upperBound": 1001, "numPartitions": 64}
    assert slice_options(5, 7, 64) == {"lowerBound": 5, "upperBound": 8, "numPartitions": 3}
    assert slice_options(9, 9, 64)["numPartitions"] == 1
