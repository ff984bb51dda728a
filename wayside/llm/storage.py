"""Intermediate tables, written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayside.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Later steps then start from files that every executor can read: nothing
    before this point is computed again when an executor is lost.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
