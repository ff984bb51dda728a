"""Predicted record types on records not learnt from."""

import os

from pyspark.sql import functions as F

from wayside import jobs
from wayside.plans.record_types import predict_record_types


def test_predictions_beat_the_commonest_type(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "imported_records.parquet"))
    found = jobs.predict_record_type(spark, sf001).cache()
    assert found.count() == records.count() and found.where("predicted_type is null or probability not between 0 and 1").isEmpty()
    held_out = found.where("held_out and stated_type is not null")
    right = held_out.agg(F.avg(F.expr("int(predicted_type = stated_type)"))).first()[0]
    commonest = held_out.groupBy("stated_type").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert right > 0.7 > 2 * commonest


def test_without_readable_types_nothing_is_predicted(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "imported_records.parquet"))
    untyped = records.withColumn("CustomDocumentTypeID", F.lit("x")).limit(5)
    assert [row["predicted_type"] for row in predict_record_types(untyped).collect()] == [None] * 5
    assert predict_record_types(records.limit(0)).count() == 0
