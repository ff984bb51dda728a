"""Predicts the type of imported records that come without a readable one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.functions import json_array, normal_name, safe_double, safe_int, valid_coords

#: Types that a person can enter.
TYPES = (1, 9)
#: Slots that words are hashed into.
SLOTS = 1 << 12
#: One record in so many is kept from training, to measure the predictions.
HELD_OUT = 5


def record_signs(records: DataFrame) -> DataFrame:
    """``record_uid, stated_type, held_out, signs``: what hints at each record's type.

    The signs are the words of the description, whether the record lists
    people, and whether it has a usable position. ``stated_type`` is NULL
    where the type is missing or unreadable.
    """
    people = F.size(json_array("Persons"))
    listed = F.when(people > 1, "people: several").when(people == 1, "people: one").when(people == 0, "people: none").otherwise("people: unread")
    placed = valid_coords(safe_double("GeoLat"), safe_double("GeoLon"))
    stated = safe_int("CustomDocumentTypeID")
    words = F.filter(F.split(F.coalesce(normal_name("AdditionalInfo"), F.lit("")), " "), lambda word: word != "")
    return records.select(
        F.col("_uid").alias("record_uid"), F.when(stated.between(*TYPES), stated).alias("stated_type"),
        (F.crc32(F.col("_uid").cast("binary")) % HELD_OUT == 0).alias("held_out"),
        F.concat(words, F.array(listed, F.when(F.coalesce(placed, F.lit(False)), "placed").otherwise("not placed"))).alias("signs"))


def predict_record_types(records: DataFrame) -> DataFrame:
    """The likeliest type of every record and how likely it is: ``predicted_type``, ``probability``.

    Learnt from all records with a readable type, but for one in ``HELD_OUT``,
    which ``held_out`` marks. Without any such record the prediction is NULL.
    """
    signs = record_signs(records)
    known = signs.where("stated_type is not null and not held_out").withColumn("label", F.col("stated_type").cast("double"))
    if known.isEmpty():
        return signs.select("record_uid", "stated_type", "held_out", F.lit(None).cast("long").alias("predicted_type"),
                            F.lit(None).cast("double").alias("probability"))
    steps = Pipeline(stages=[HashingTF(inputCol="signs", outputCol="features", numFeatures=SLOTS),
                             LogisticRegression(family="multinomial", regParam=0.001, maxIter=50)])
    return steps.fit(known).transform(signs).select(
        "record_uid", "stated_type", "held_out", F.col("prediction").cast("long").alias("predicted_type"),
        F.array_max(vector_to_array("probability")).alias("probability"))
