"""Each job with reference SQL returns exactly what the SQL returns, on sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import duck, rows, spark_rows
from wayside import jobs
from wayside.plans.reference_sql import names, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duck(tables, reference_sql(name))
    assert df.columns == cols
    got = spark_rows(df, digits=5)
    want = rows(expected, digits=5)
    assert len(got) == len(want)
    assert got == want
