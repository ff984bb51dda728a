"""Version history of the app records, which a merged table does not keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayside import schemas
from wayside.operators.upsert import latest_per_key


def record_history(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each record: its columns, number, validity and changed columns.

    The stored row comes first, then the landed versions in landing order; of
    versions landed at one moment the one with the greatest ``_updatedAt``
    counts. A version equal to the one before it is none. ``valid_from`` is
    the landing time (NULL for the stored row), ``valid_to`` that of the next
    version, and ``changed_columns`` the sorted names of what differs from the
    version before.
    """
    columns = schemas.OBJECTS.fieldNames()
    stored = objects.select(*columns, F.lit(None).cast("timestamp").alias("valid_from"))
    landed = (latest_per_key(changes.select(*columns, "_landed_at"), ["_uid", "_landed_at"], [F.col("_updatedAt")])
              .select(*columns, F.col("_landed_at").alias("valid_from")))
    by_record = Window.partitionBy("_uid").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag(F.struct(*columns)).over(by_record)
    compared = stored.unionByName(landed).withColumn("_before", before)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"`{name}`").eqNullSafe(F.col(f"_before.{name}")), F.lit(name)) for name in sorted(columns)]))
    versions = (compared.withColumn("changed_columns", F.when(F.col("_before").isNull(), F.array().cast("array<string>"))
                                    .otherwise(changed))
                .where(F.col("_before").isNull() | (F.size("changed_columns") > 0)))
    return versions.select(*columns, F.row_number().over(by_record).cast("long").alias("version_no"), "valid_from",
                           F.lead("valid_from").over(by_record).alias("valid_to"), "changed_columns")
