"""The models: cleaned staging views and the marts built on them.

Each model is a function of DataFrames returning a DataFrame; composing them
gives one logical plan that Catalyst optimises as a whole (the person list is
parsed once per record, filters reach the scans, unused columns are pruned).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayside.functions import (
    AGE_BANDS,
    DISTANCE_BANDS,
    band_code,
    band_label,
    band_sort,
    blank_to_null,
    calendar_years as _calendar_years,
    century_end,
    decade_start,
    extract_year,
    field_text,
    is_object,
    join_non_blank,
    json_array,
    lat_lon_text,
    safe_double,
    safe_int,
    strip,
    tooltip,
    type_label,
    valid_coords,
)
from wayside.functions.geo import EARTH_RADIUS_M
from wayside.functions.periods import with_periods
from wayside.operators.radius_join import DEFAULT_HOT_CELL_ROWS, radius_join
from wayside.operators.regions import broadcast_if_small
from wayside.session import spread

# Record types that are wayside shrines and crosses.
SHRINE_TYPES = (1, 5)
# Plausible death years and ages at death.
DEATH_YEARS = (1000, 2100)
MAX_AGE = 130
DUPLICATE_RADIUS_M = 50.0
# Record type label of census records in the contribution counts (Polish for
# "revision lists").
CENSUS_LABEL = "spisy_rewizyjne"
UNKNOWN_TYPE_LABEL = "typ_unknown"

OSM_COLUMNS = ("osm_id", "osm_type", "historic_type", "lat", "lon", "name", "material",
               "start_date", "description", "voivodeship", "fetched_at")
PERSON_KEYS = ("FirstName", "LastName", "MaidenName", "BirthYear", "DeathYear", "Age", "AddInfo")


def clean_osm(osm_objects: DataFrame) -> DataFrame:
    """Stored map points with their 11 columns and coordinates as safe numbers."""
    cols = []
    for c in OSM_COLUMNS:
        if c in ("lat", "lon"):
            dtype = dict(osm_objects.dtypes).get(c)
            cols.append((F.col(c) if dtype == "double" else safe_double(c)).alias(c))
        elif c == "osm_id":
            cols.append(F.col(c).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return osm_objects.select(*cols)


def shrines(objects: DataFrame, types: tuple[int, int] = SHRINE_TYPES, keep: tuple[str, ...] = ()) -> DataFrame:
    """App records of the shrine and cross types, typed and trimmed.

    Columns: record_uid, custom_document_type_id, place, address,
    additional_info, year_raw (untouched), lat, lon. Rows without
    coordinates stay; ranges are not checked. ``keep`` names extra source
    columns to carry along after these.
    """
    t = safe_int("CustomDocumentTypeID")
    return (objects
            .select(
                F.col("_uid").alias("record_uid"),
                t.alias("custom_document_type_id"),
                blank_to_null("Place").alias("place"),
                blank_to_null("Address").alias("address"),
                blank_to_null("AdditionalInfo").alias("additional_info"),
                F.col("Year").cast("string").alias("year_raw"),
                safe_double("GeoLat").alias("lat"),
                safe_double("GeoLon").alias("lon"),
                *keep)
            .where(F.col("custom_document_type_id").between(*types)))


def person_mentions(objects: DataFrame, keep: tuple[str, ...] = (), objects_only: bool = True,
                    position: str | None = None) -> DataFrame:
    """Raw person mentions: one row per JSON object in a record's person list.

    Records whose list is NULL or ``'[]'`` are skipped before parsing; text
    that is not a JSON array gives nothing and elements that are not objects
    are dropped. Columns: ``_uid``, ``Address``, ``GeoLat``, ``GeoLon``, each
    person key as text (``FirstName`` ...), plus ``keep`` and, under the name
    ``position``, the person's place in the list, from 1. With
    ``objects_only=False`` the object test is left to the caller: a key read
    from a non-object element is always NULL, so a filter on a required key
    drops such elements anyway.
    """
    listed = spread(objects.where(F.col("Persons").isNotNull() & (F.col("Persons") != "[]")))
    recs = listed.select("_uid", "Address", "GeoLat", "GeoLon", *keep, json_array("Persons").alias("_people"))
    # explode_outer, then dropping the NULL element of empty or missing lists,
    # keeps the optimizer from re-parsing the list in an inferred size filter.
    listed = F.posexplode_outer("_people").alias("_at", "_p") if position else F.explode_outer("_people").alias("_p")
    people = recs.select("_uid", "Address", "GeoLat", "GeoLon", *keep, listed).where(F.col("_p").isNotNull())
    if objects_only:
        people = people.where(is_object("_p"))
    return (people
            .select("_uid", "Address", "GeoLat", "GeoLon", *keep,
                    *([(F.col("_at") + 1).cast("long").alias(position)] if position else []),
                    *[field_text("_p", k).alias(k) for k in PERSON_KEYS]))


def persons(objects: DataFrame, max_age: int = MAX_AGE, keep: tuple[str, ...] = (), position: str | None = None) -> DataFrame:
    """One row per person mentioned in an app record, cleaned.

    A mention needs a last name that is neither NULL nor ``''`` before
    trimming, so a name of spaces passes and comes out as ``''``. Years are
    the first four digits of their text; a stated age must be digits and
    always wins over the age computed from the years, which must lie in
    0..``max_age``. Repeated mentions stay. ``keep`` names source columns to
    carry along, ``position`` a column for the person's place in the list.
    """
    m = (person_mentions(objects, keep=keep, objects_only=False, position=position)
         .where(F.col("LastName").isNotNull() & (F.col("LastName") != "")))
    keep = (*keep, position) if position else keep
    birth, death = extract_year("BirthYear"), extract_year("DeathYear")
    staged = m.select(
        F.col("_uid").alias("record_uid"),
        F.col("Address").alias("address"),
        safe_double("GeoLat").alias("geo_lat"),
        safe_double("GeoLon").alias("geo_lon"),
        strip("FirstName").alias("first_name"),
        strip("LastName").alias("last_name"),
        strip("MaidenName").alias("maiden_name"),
        birth.alias("birth_year"),
        death.alias("death_year"),
        safe_int("Age").alias("age"),
        blank_to_null("AddInfo").alias("add_info"),
        *keep,
    )
    span = F.col("death_year") - F.col("birth_year")
    calc = F.when(span.between(0, max_age), span)
    return (staged
            .withColumn("age_calculated", calc)
            .withColumn("age_effective", F.coalesce(F.col("age"), F.col("age_calculated")))
            .select("record_uid", "address", "geo_lat", "geo_lon", "first_name", "last_name", "maiden_name",
                    "birth_year", "death_year", "age", "add_info", "age_calculated", "age_effective", *keep))


def death_periods(persons_df: DataFrame, years: tuple[int, int] = DEATH_YEARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mentions with a death year in ``years``, with decade and century of death, and the columns ``keep``."""
    return (persons_df
            .where(F.col("death_year").between(*years))
            .select("record_uid", "address", "geo_lat", "geo_lon", "first_name", "last_name", "maiden_name",
                    "birth_year", "death_year", "age", "age_calculated", "age_effective", "add_info",
                    decade_start("death_year").alias("death_decade_year"),
                    century_end("death_year").alias("death_century_end_year"), *keep))


def death_counts(periods: DataFrame, max_age: int = MAX_AGE, bands=AGE_BANDS, by: tuple[str, ...] = (),
                 count: Column | None = None) -> DataFrame:
    """Mentions per death decade and age band, ages 0..``max_age``, in no particular order.

    ``by`` names further columns to group by; ``count`` replaces the number of mentions.
    """
    age = F.col("age_effective")
    return (periods
            .where(age.between(0, max_age))
            .groupBy(*by, F.col("death_decade_year").alias("decade_year"),
                     band_code(age, bands).alias("age_bucket_code"),
                     band_label(age, bands).alias("age_bucket_label"),
                     band_sort(age, bands).alias("age_bucket_sort"))
            .agg((F.count(F.lit(1)) if count is None else count).alias("persons_count")))


def death_timeline(periods: DataFrame, max_age: int = MAX_AGE, bands=AGE_BANDS) -> DataFrame:
    """Mentions per death decade and age band, ages 0..``max_age``; empty cells absent.

    Ordered by decade, then band. The result has at most one row per decade
    of the plausible death years and band (under 500 rows), so it is sorted
    in one partition without a sampling pass for range partitioning. The
    final aggregation still runs in parallel: only its small result moves
    to the one partition.
    """
    return (death_counts(periods, max_age, bands).repartition(1)
            .sortWithinPartitions("decade_year", "age_bucket_sort"))


def calendar_years(spark: SparkSession, first: int = 1600, last: int = 2030) -> DataFrame:
    """Year dimension: calendar_year, decade_start, century_start, decade_label."""
    return _calendar_years(spark, first, last)


def death_years(periods: DataFrame) -> DataFrame:
    """The year dimension over the years from the first to the last death in ``periods``."""
    ends = periods.agg(F.min("death_year").alias("first"), F.max("death_year").alias("last"))
    years = (ends.where(F.col("first").isNotNull())
             .select(F.explode(F.sequence(F.col("first").cast("long"), F.col("last").cast("long"))).alias("calendar_year")))
    return with_periods(years)


def duplicate_points(shrines_df: DataFrame) -> DataFrame:
    """Shrine rows with coordinates in range, the input of the duplicate search."""
    return shrines_df.where(valid_coords("lat", "lon"))


def duplicate_pairs(points: DataFrame, radius_m: float = DUPLICATE_RADIUS_M,
                    earth_radius_m: float = EARTH_RADIUS_M,
                    hot_cell_rows: int = DEFAULT_HOT_CELL_ROWS) -> DataFrame:
    """Unordered pairs of same-type points within ``radius_m`` metres, in no order.

    ``points`` has ``record_uid, custom_document_type_id, lat, lon``; any
    other columns travel along. Columns of the two sides end in ``_a`` and
    ``_b``, and ``record_uid_a < record_uid_b``. The radius test uses the
    exact distance and ``distance_bucket`` the rounded ``distance_m``.
    """
    a = points.select(*[F.col(c).alias(f"{c}_a") for c in points.columns])
    b = points.select(*[F.col(c).alias(f"{c}_b") for c in points.columns])
    pairs = radius_join(
        a, b, radius_m, "lat_a", "lon_a", "lat_b", "lon_b",
        on=[("custom_document_type_id_a", "custom_document_type_id_b")],
        condition=F.col("record_uid_a") < F.col("record_uid_b"),
        left_id="record_uid_a", distance_col="_distance",
        earth_radius_m=earth_radius_m, hot_cell_rows=hot_cell_rows)
    distance = F.round(F.col("_distance"), 2)
    return (pairs.withColumn("distance_m", distance)
            .withColumn("distance_bucket", band_code(distance, DISTANCE_BANDS)).drop("_distance"))


def duplicate_positions(shrines_df: DataFrame) -> DataFrame:
    """Distinct positions per record type: ``record_uid`` (the smallest there) and ``records`` (how many)."""
    return (duplicate_points(shrines_df).groupBy("custom_document_type_id", "lat", "lon")
            .agg(F.min("record_uid").alias("record_uid"), F.count(F.lit(1)).alias("records")))


def duplicate_candidates(shrines_df: DataFrame, radius_m: float = DUPLICATE_RADIUS_M,
                         earth_radius_m: float = EARTH_RADIUS_M,
                         hot_cell_rows: int = DEFAULT_HOT_CELL_ROWS) -> DataFrame:
    """Unordered pairs of same-type shrine records within ``radius_m`` metres, nearest first.

    Each pair appears once with ``record_uid_a < record_uid_b``. Points at one
    spot all pair with each other; pairs are not grouped transitively. The
    search joins ids and coordinates only; texts are attached to its pairs.
    """
    rows = duplicate_points(shrines_df)
    points = spread(rows.select("record_uid", "custom_document_type_id", "lat", "lon"))
    pairs = duplicate_pairs(points, radius_m, earth_radius_m, hot_cell_rows)
    texts = rows.select("record_uid", type_label("custom_document_type_id").alias("object_type"),
                        "place", "address", "additional_info", F.col("year_raw").alias("year"))
    for side in "ab":
        pairs = pairs.join(texts.select(*[F.col(c).alias(f"{c}_{side}") for c in texts.columns]), f"record_uid_{side}")
    side = ["record_uid", "custom_document_type_id", "object_type", "place", "address", "additional_info", "year"]
    return (pairs
            .select(*[f"{c}_a" for c in side], *[f"{c}_b" for c in side],
                    "lat_a", "lon_a", "lat_b", "lon_b", "distance_m", "distance_bucket")
            .orderBy("distance_m", "record_uid_a", "record_uid_b"))


def _pin_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "pin_source", "source_record_id", "lat", "lon", "historic_type", "start_date", "description",
        lat_lon_text("lat", "lon").alias("lat_lon"),
        tooltip("historic_type", "description", "start_date").alias("tooltip_text"),
        *[c for c in df.columns if c not in ("pin_source", "source_record_id", "lat", "lon", "historic_type",
                                             "start_date", "description")])


def osm_pins(osm_clean: DataFrame) -> DataFrame:
    """Map-service points with coordinates as pins (before display columns)."""
    return (osm_clean
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.lit("osm").alias("pin_source"),
                    F.col("osm_id").cast("string").alias("source_record_id"),
                    "lat", "lon", "historic_type", "start_date", "description", "voivodeship"))


def app_pins(shrines_df: DataFrame) -> DataFrame:
    """App shrine records with coordinates as pins; ranges are not checked."""
    return (shrines_df
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.lit("app").alias("pin_source"),
                    F.col("record_uid").alias("source_record_id"),
                    "lat", "lon",
                    type_label("custom_document_type_id").alias("historic_type"),
                    F.col("year_raw").alias("start_date"),
                    join_non_blank(["place", "address", "additional_info"]).alias("description")))


def map_pins(osm_clean: DataFrame, shrines_df: DataFrame, region: str) -> DataFrame:
    """One map layer: map-service pins of ``region`` plus app pins of every region."""
    osm = osm_pins(osm_clean).where(F.col("voivodeship") == region).drop("voivodeship")
    return _pin_columns(osm.unionByName(app_pins(shrines_df)))


def map_pins_all_regions(osm_clean: DataFrame, shrines_df: DataFrame, region_boxes: DataFrame) -> DataFrame:
    """The map layer for every enabled region, with ``region`` on map-service pins.

    The enabled region names are a semi-join key set, one row per fetch
    region, broadcast after its size is checked.
    """
    enabled = region_boxes.where(F.col("enabled")).select(F.col("voivodeship").alias("_region")).distinct()
    osm = (osm_pins(osm_clean)
           .join(broadcast_if_small(enabled), F.col("voivodeship") == F.col("_region"), "left_semi")
           .withColumnRenamed("voivodeship", "region"))
    app = app_pins(shrines_df).withColumn("region", F.lit(None).cast("string"))
    return _pin_columns(osm.unionByName(app))


def user_record_stats(objects: DataFrame, census: DataFrame, census_label: str = CENSUS_LABEL,
                      unknown_label: str = UNKNOWN_TYPE_LABEL) -> DataFrame:
    """Records per creator and record type in long form, census records included.

    The app type is taken exactly as stored (``' 3'`` gives ``'typ_ 3'``).
    Both parts aggregate before the union, so each shuffles only its
    partial counts.
    """
    app = (objects.where(F.col("CreateUserID").isNotNull())
           .groupBy(F.col("CreateUserID").alias("create_user_id"),
                    type_label("CustomDocumentTypeID", unknown_label).alias("record_type"))
           .agg(F.count(F.lit(1)).alias("records_count")))
    cen = (census.where(F.col("CreateUserID").isNotNull())
           .groupBy(F.col("CreateUserID").alias("create_user_id"))
           .agg(F.count(F.lit(1)).alias("records_count"))
           .select("create_user_id", F.lit(census_label).alias("record_type"), "records_count"))
    return app.unionByName(cen)


WIDE_TYPES = tuple(f"typ_{i}" for i in range(1, 10))


def user_record_stats_wide(long: DataFrame, census_label: str = CENSUS_LABEL,
                           unknown_label: str = UNKNOWN_TYPE_LABEL) -> DataFrame:
    """The long counts pivoted to one row per creator, zeros filled.

    Columns typ_1..typ_9 and typ_unknown, typ_other for every other
    ``typ_`` type, the census count and the total. The column list is fixed,
    so the pivot is one aggregation with no pass to discover values.
    """
    rt, n = F.col("record_type"), F.col("records_count")
    named = (*WIDE_TYPES, unknown_label)
    cols = [F.sum(F.when(rt == t, n).otherwise(0)).cast("long").alias(t) for t in named]
    other = F.sum(F.when(rt.startswith("typ_") & ~rt.isin(*named), n).otherwise(0)).cast("long").alias("typ_other")
    cen = F.sum(F.when(rt == census_label, n).otherwise(0)).cast("long").alias(census_label)
    wide = long.groupBy("create_user_id").agg(*cols, other, cen)
    total = sum((F.col(c) for c in (*named, "typ_other", census_label)), F.lit(0))
    return wide.withColumn("total", total.cast("long"))


def mentions_in_record(persons_col: str = "Persons") -> Column:
    """Number of person mentions a record's list yields, counted in place.

    Applies the same element rules as ``persons`` (objects only, last name
    neither NULL nor ``''``) with a higher-order filter over the parsed
    list, so per-record counts need no explode and regrouping.
    """
    people = json_array(persons_col)

    def counted(e: Column) -> Column:
        last = field_text(e, "LastName")
        return last.isNotNull() & (last != "")

    return F.when(people.isNotNull(), F.size(F.filter(people, counted))).otherwise(F.lit(0))
