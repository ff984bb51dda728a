"""Declared schemas of the stored tables.

Each batch is conformed to its table's schema before it is staged or merged,
so a source that infers types differently (numbers for text, extra columns)
cannot change the stored layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# App records: 24 stored columns in table order, key _uid.
OBJECTS = _struct(
    ("_id", L), ("_uid", S), ("_createdAt", NTZ), ("_updatedAt", NTZ), ("_permissions", S),
    ("CustomDocumentID", S), ("CreateUserID", S), ("ValidateUserID", S), ("Place", S), ("Photos", S),
    ("Persons", S), ("Address", S), ("Year", S), ("personsTAGS", S), ("yearTAGS", S), ("Status", S),
    ("CustomDocumentTypeID", S), ("AdditionalInfo", S), ("GeoLat", S), ("GeoLon", S), ("WebLink", S),
    ("ThumbnailPhoto", S), ("Signature", S), ("extraTags", S),
)
OBJECTS_TEXT_COLUMNS = ("_permissions", "Photos", "Persons", "personsTAGS", "yearTAGS",
                        "AdditionalInfo", "WebLink", "ThumbnailPhoto", "extraTags")

# Census records (revision lists): 19 stored columns, key _uid.
CENSUS = _struct(
    ("_id", L), ("_uid", S), ("_createdAt", NTZ), ("_updatedAt", NTZ), ("_permissions", S),
    ("Place", S), ("WebLink", S), ("CreateUserID", S), ("GeoLat", S), ("GeoLon", S),
    ("Description", S), ("Owner", S), ("Region", S), ("Signature", S), ("FamilyInfo", S),
    ("Year", S), ("revisionBooks", S), ("PageNumber", S), ("PageNumberOriginal", S),
)
CENSUS_TEXT_COLUMNS = ("_permissions", "FamilyInfo")

# Columns the loads drop from the source collections.
DROPPED_COLUMNS = ("GeoLocalization",)

# Stored map points: 11 columns, merge key osm_id.
OSM_OBJECTS = _struct(
    ("osm_id", L), ("osm_type", S), ("historic_type", S), ("lat", D), ("lon", D), ("name", S),
    ("material", S), ("start_date", S), ("description", S), ("voivodeship", S), ("fetched_at", TS),
)

# Tags of a map point that become columns.
POINT_TAGS = ("historic", "name", "material", "start_date", "description")


def conform(df: DataFrame, schema: T.StructType, json_columns: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their types.

    Missing columns become NULL and extra columns are dropped. Values that
    do not convert (an unreadable timestamp, text in a number column) become
    NULL rather than failing the load. Columns named in ``json_columns`` that
    arrive nested (structs, arrays, maps) are written as JSON text.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f"`{f.name}`")
        if f.name in json_columns and isinstance(have[f.name], (T.StructType, T.ArrayType, T.MapType)):
            src = F.to_json(src)
        cols.append(src.try_cast(f.dataType).alias(f.name) if have[f.name] != f.dataType else src)
    return df.select(*cols)

# One row per map load of a daily series.
LOAD_RUNS = "run_date date, newer_since string, staging_count bigint, raw_count bigint, next_cursor string"
