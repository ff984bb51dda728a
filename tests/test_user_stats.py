"""Contribution counts add up to the records that have a creator, in long and wide form."""

from pyspark.sql import functions as F

from wayside.plans import models


def test_counts_sum_to_records_with_a_creator(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    census = spark.read.parquet(f"{sf001}/census.parquet")
    long = models.user_record_stats(objects, census)
    with_creator = objects.where(F.col("CreateUserID").isNotNull()).count() + \
        census.where(F.col("CreateUserID").isNotNull()).count()
    assert long.agg(F.sum("records_count")).first()[0] == with_creator
    wide = models.user_record_stats_wide(long)
    assert wide.agg(F.sum("total")).first()[0] == with_creator
    assert wide.count() == long.select("create_user_id").distinct().count()
    assert wide.where(F.col("typ_other").isNull() | F.col("spisy_rewizyjne").isNull()).count() == 0


def test_type_is_taken_as_stored(spark):
    # Invented creators and types for the test, including padded, decimal, blank and missing types.
    objects = spark.createDataFrame([("u1", " 3"), ("u1", "3"), ("u1", "3.0"), ("u1", ""), ("u1", None), (None, "1")],
                                    "CreateUserID string, CustomDocumentTypeID string")
    census = spark.createDataFrame([("u1",), ("u2",), (None,)], "CreateUserID string")
    got = {(r[0], r[1]): r[2] for r in models.user_record_stats(objects, census).collect()}
    assert got == {("u1", "typ_ 3"): 1, ("u1", "typ_3"): 1, ("u1", "typ_3.0"): 1, ("u1", "typ_"): 1,
                   ("u1", "typ_unknown"): 1, ("u1", "spisy_rewizyjne"): 1, ("u2", "spisy_rewizyjne"): 1}
    wide = {r["create_user_id"]: r.asDict() for r in models.user_record_stats_wide(
        models.user_record_stats(objects, census)).collect()}
    assert wide["u1"]["typ_3"] == 1 and wide["u1"]["typ_other"] == 3 and wide["u1"]["typ_unknown"] == 1
    assert wide["u1"]["total"] == 6 and wide["u2"]["total"] == 1
