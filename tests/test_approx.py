"""Approximate reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from wayside.plans import models, reports


def test_approx_distinct_within_five_percent(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    periods = models.death_periods(models.persons(objects))
    approx = {r["decade_year"]: r["distinct_surnames"]
              for r in reports.approx_distinct_surnames_by_decade(periods).collect()}
    exact = {r[0]: r[1] for r in periods.where(F.col("last_name") != "").groupBy("death_decade_year")
             .agg(F.countDistinct(F.lower("last_name"))).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    creators = {r["month"]: r["creators"] for r in reports.approx_distinct_creators_by_month(objects).collect()}
    exact_c = {r[0]: r[1] for r in objects.where(F.col("CreateUserID").isNotNull())
               .groupBy(F.trunc(F.to_date("_createdAt"), "month")).agg(F.countDistinct("CreateUserID")).collect()}
    assert all(abs(creators[k] - exact_c[k]) <= 0.05 * exact_c[k] for k in exact_c)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    periods = models.death_periods(models.persons(objects))
    got = {r["decade_year"]: r for r in reports.approx_age_quantiles_by_decade(periods).collect()}
    ages = {}
    usable = periods.where(F.col("age_effective").between(0, 130))
    for r in usable.select("death_decade_year", "age_effective").collect():
        ages.setdefault(r[0], []).append(r[1])
    for decade, values in ages.items():
        values.sort()
        n = len(values)
        row = got[decade]
        assert row["mentions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)
