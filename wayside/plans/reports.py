"""Reports over the models: summaries, rankings, data-quality audits and the duplicate report.

Every report is one or two aggregations over a model. Counts are built as
sums of conditional ones inside a single aggregation where possible, so a
report scans its input once and shuffles only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayside.functions import (
    DISTANCE_BANDS,
    band_code,
    AGE_BANDS,
    blank_to_null,
    decade_start,
    decimal_text,
    extract_year,
    html_escape,
    is_decimal_text,
    is_integer_text,
    is_json_array,
    month_start,
    safe_double,
    safe_int,
    utc_date,
)
from wayside.operators.watermark import high_watermark, watermark_literal
from wayside.plans.models import MAX_AGE, duplicate_pairs

# ---------------------------------------------------------------------------
# Deaths and people
# ---------------------------------------------------------------------------


def death_timeline_calendar(timeline: DataFrame, calendar: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Every calendar decade and age band with its mention count, zero where none.

    Each decade row is repeated once per band by exploding the fixed band
    list; the timeline (at most one row per decade and band) is then
    left-joined on decade and band. The grid has one row per calendar decade
    and band, so it is sorted in one partition.
    """
    band_list = F.array(*[F.struct(F.lit(b.code).alias("age_bucket_code"),
                                   F.lit(b.sort).cast("long").alias("age_bucket_sort")) for b in bands])
    grid = (calendar.select("decade_start", "decade_label").distinct()
            .withColumn("_b", F.explode(band_list))
            .select("decade_start", "decade_label", "_b.age_bucket_code", "_b.age_bucket_sort"))
    counts = timeline.select(F.col("decade_year").alias("decade_start"), "age_bucket_code", "persons_count")
    return (grid.join(counts, ["decade_start", "age_bucket_code"], "left")
            .select("decade_start", "decade_label", "age_bucket_code", "age_bucket_sort",
                    F.coalesce(F.col("persons_count"), F.lit(0)).cast("long").alias("persons_count"))
            .repartition(1)
            .sortWithinPartitions("decade_start", "age_bucket_sort"))


def _usable_age(max_age: int = MAX_AGE) -> Column:
    return F.col("age_effective").between(0, max_age)


def deaths_by_century(periods: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Mentions per century of death, and how many have a usable age."""
    return (periods.groupBy(F.col("death_century_end_year").alias("century_end_year"))
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.sum(F.when(_usable_age(max_age), 1).otherwise(0)).cast("long").alias("mentions_with_age")))


def age_at_death_by_decade(periods: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Count, mean, minimum and maximum of the effective age per death decade."""
    return (periods.where(_usable_age(max_age))
            .groupBy(F.col("death_decade_year").alias("decade_year"))
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.avg("age_effective").alias("mean_age"),
                 F.min("age_effective").alias("min_age"),
                 F.max("age_effective").alias("max_age")))


def top_surnames(persons_df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most mentioned surnames, case ignored; ties by surname.

    The ranking is a top-k (``TakeOrderedAndProject``): each partition keeps
    its best ``n`` groups and only those reach the final sort.
    """
    counts = (persons_df.where(F.col("last_name") != "")
              .groupBy(F.lower("last_name").alias("surname"))
              .agg(F.count(F.lit(1)).alias("mentions"), F.countDistinct("record_uid").alias("records")))
    top = counts.orderBy(F.col("mentions").desc(), F.col("surname").asc()).limit(n)
    w = Window.orderBy(F.col("mentions").desc(), F.col("surname").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "surname", "mentions", "records")


def approx_age_quantiles_by_decade(periods: DataFrame, max_age: int = MAX_AGE, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the age at death per death decade.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1 / accuracy``) and merges partial sketches, so no group's values
    are gathered.
    """
    age = F.col("age_effective")
    return (periods.where(_usable_age(max_age))
            .groupBy(F.col("death_decade_year").alias("decade_year"))
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.percentile_approx(age, 0.5, accuracy).cast("long").alias("p50"),
                 F.percentile_approx(age, 0.9, accuracy).cast("long").alias("p90")))


def approx_distinct_surnames_by_decade(periods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct surnames (case ignored) per death decade, by HyperLogLog++."""
    return (periods.where(F.col("last_name") != "")
            .groupBy(F.col("death_decade_year").alias("decade_year"))
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.approx_count_distinct(F.lower("last_name"), rsd).cast("long").alias("distinct_surnames")))


def person_quality_counts(persons_df: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Seven data-quality counts over the person mentions, one row per metric."""
    dy, ae = F.col("death_year"), F.col("age_effective")
    metrics = {
        "mentions": F.lit(True),
        "no_birth_year": F.col("birth_year").isNull(),
        "no_death_year": dy.isNull(),
        "death_year_out_of_range": dy.isNotNull() & ~dy.between(1000, 2100),
        "no_age": ae.isNull(),
        "age_out_of_range": ae.isNotNull() & ~ae.between(0, max_age),
        "blank_last_name": F.col("last_name") == "",
    }
    return _count_metrics(persons_df, metrics, "metric", "row_count")


def _count_metrics(df: DataFrame, metrics: dict[str, Column], name_col: str, count_col: str) -> DataFrame:
    sums = df.agg(*[F.coalesce(F.sum(F.when(c, 1).otherwise(0)), F.lit(0)).cast("long").alias(f"_m{i}")
                    for i, c in enumerate(metrics.values())])
    pairs = ", ".join(f"'{name}', _m{i}" for i, name in enumerate(metrics))
    return sums.selectExpr(f"stack({len(metrics)}, {pairs}) as ({name_col}, {count_col})")


# ---------------------------------------------------------------------------
# Record quality
# ---------------------------------------------------------------------------


def object_issues(objects: DataFrame) -> dict[str, Column]:
    """The validation rules of the app records, each a non-NULL boolean per row, by issue code."""
    lat_ok, lon_ok = is_decimal_text("GeoLat"), is_decimal_text("GeoLon")
    lat, lon = safe_double("GeoLat"), safe_double("GeoLon")
    t = F.col("CustomDocumentTypeID")
    u, c = F.col("_updatedAt"), F.col("_createdAt")
    rules = {
        "no_creator": F.col("CreateUserID").isNull(),
        "no_type": t.isNull(),
        "bad_type": t.isNotNull() & ~is_integer_text(t),
        "no_coordinates": ~(lat_ok & lon_ok),
        "coordinates_out_of_range": lat_ok & lon_ok & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)),
        "persons_not_array": F.col("Persons").isNotNull() & ~is_json_array("Persons"),
        "no_update_time": u.isNull(),
        "update_before_create": F.coalesce(u < c, F.lit(False)),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}


def record_quality_report(objects: DataFrame) -> DataFrame:
    """Rows of the app records having each issue; all eight issues listed."""
    return _count_metrics(objects, object_issues(objects), "issue", "record_count")


def with_reasons(objects: DataFrame) -> DataFrame:
    """The records with ``reasons``: their issue codes in code-point order, no repeats."""
    rules = object_issues(objects)
    codes = sorted(rules)
    reasons = F.array_compact(F.array(*[F.when(rules[code], F.lit(code)) for code in codes]))
    return objects.withColumn("reasons", reasons)


# ---------------------------------------------------------------------------
# Users and records
# ---------------------------------------------------------------------------


def _per_user_sides(objects: DataFrame, census: DataFrame, period: Column | None = None) -> DataFrame:
    def side(df: DataFrame, is_app: bool) -> DataFrame:
        cols = [F.col("CreateUserID").alias("create_user_id")]
        if period is not None:
            cols.append(month_start("_createdAt").alias("month"))
        return (df.where(F.col("CreateUserID").isNotNull())
                .select(*cols, F.lit(1 if is_app else 0).alias("_app"), F.lit(0 if is_app else 1).alias("_census")))
    return side(objects, True).unionByName(side(census, False))


def user_activity_by_month(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Records created per user and month, app and census side by side."""
    rows = _per_user_sides(objects, census, period=F.lit(True))
    return (rows.groupBy("create_user_id", "month")
            .agg(F.sum("_app").cast("long").alias("objects_created"),
                 F.sum("_census").cast("long").alias("census_created")))


def top_contributors(objects: DataFrame, census: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most records of both kinds; ties by user id."""
    per_user = (_per_user_sides(objects, census).groupBy("create_user_id")
                .agg(F.sum("_app").cast("long").alias("objects_count"),
                     F.sum("_census").cast("long").alias("census_count"))
                .withColumn("total", F.col("objects_count") + F.col("census_count")))
    top = per_user.orderBy(F.col("total").desc(), F.col("create_user_id").asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("create_user_id").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "create_user_id", "objects_count",
                      "census_count", "total")


def approx_distinct_creators_by_month(objects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records and approximate distinct creators per month of creation."""
    return (objects.where(F.col("CreateUserID").isNotNull())
            .groupBy(month_start("_createdAt").alias("month"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("CreateUserID", rsd).cast("long").alias("creators")))


def persons_by_record_type(objects: DataFrame, mentions_per_record: Column) -> DataFrame:
    """Records, records mentioning anyone and mentions per record type as stored.

    ``mentions_per_record`` counts a record's person mentions in place (see
    ``models.mentions_in_record``), so no explode and regrouping is needed.
    """
    per_record = objects.select(F.col("CustomDocumentTypeID").alias("custom_document_type_id"),
                                mentions_per_record.alias("_n"))
    n = F.col("_n")
    return (per_record.groupBy("custom_document_type_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.when(n > 0, 1).otherwise(0)).cast("long").alias("records_with_persons"),
                 F.sum(n).cast("long").alias("mentions")))


def census_by_region_decade(census: DataFrame) -> DataFrame:
    """Census records per trimmed region and decade of the census year."""
    return (census.groupBy(blank_to_null("Region").alias("region"),
                           decade_start(safe_int("Year")).alias("decade_start"))
            .agg(F.count(F.lit(1)).alias("records")))


def shrines_by_type_decade(shrines_df: DataFrame) -> DataFrame:
    """Shrine records per type and decade of the first four digits of their year."""
    return (shrines_df.groupBy("custom_document_type_id",
                               decade_start(extract_year("year_raw")).alias("decade_start"))
            .agg(F.count(F.lit(1)).alias("records")))


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------


def late_change_audit(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Change-feed rows the strict watermark test skips, per UTC landing day and reason."""
    w = high_watermark(objects)
    u = F.col("_updatedAt")
    reason = F.when(u.isNull(), F.lit("null_version"))
    if w is not None:
        reason = reason.when(u <= watermark_literal(w), F.lit("behind_watermark"))
    return (changes.select(utc_date("_landed_at").alias("landed_date"), reason.alias("reason"), "_uid")
            .where(F.col("reason").isNotNull())
            .groupBy("landed_date", "reason")
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("_uid").alias("key_count")))


# ---------------------------------------------------------------------------
# Duplicates
# ---------------------------------------------------------------------------

REPORT_COLUMNS = ("record_uid_a", "custom_document_type_id_a", "address_a", "place_a", "year_a",
                  "record_uid_b", "custom_document_type_id_b", "address_b", "place_b", "year_b", "distance_m")
CELL_ORDER = ("record_uid_a", "record_uid_b", "custom_document_type_id_a", "custom_document_type_id_b",
              "address_a", "address_b", "place_a", "place_b", "year_a", "year_b", "distance_m")


def duplicate_report(pairs: DataFrame) -> DataFrame:
    """One escaped HTML table row per pair, nearest first.

    Cells alternate the A and B record per field and end with the distance,
    written with at least one decimal.
    """
    def cell(c: str) -> Column:
        text = decimal_text(c) if c == "distance_m" else F.col(c).cast("string")
        return F.concat(F.lit("<td>"), html_escape(text), F.lit("</td>"))

    html = F.concat(F.lit("<tr>"), *[cell(c) for c in CELL_ORDER], F.lit("</tr>"))
    return (pairs.select(*REPORT_COLUMNS, html.alias("html_row"))
            .orderBy("distance_m", "record_uid_a", "record_uid_b"))


def duplicate_summary_by_band(positions: DataFrame) -> DataFrame:
    """Pairs and distinct records involved per record type and distance band.

    Works on ``models.duplicate_positions``: n records at one position make
    n(n-1)/2 pairs, and two positions of n and m records n*m, so records that
    pile up at one spot are never paired one by one.
    """
    none = F.lit(0.0)
    stacked = positions.where(F.col("records") > 1).select(
        F.col("custom_document_type_id").alias("type_id"), band_code(none, DISTANCE_BANDS).alias("distance_bucket"),
        "record_uid", "records", (F.col("records") * (F.col("records") - 1)).alias("pair_sides"))
    pairs = duplicate_pairs(positions)
    sides = [pairs.select(F.col("custom_document_type_id_a").alias("type_id"), "distance_bucket",
                          F.col(f"record_uid_{side}").alias("record_uid"), F.col(f"records_{side}").alias("records"),
                          (F.col("records_a") * F.col("records_b")).alias("pair_sides")) for side in "ab"]
    per_position = (stacked.unionByName(sides[0]).unionByName(sides[1])
                    .groupBy("type_id", "distance_bucket", "record_uid")
                    .agg(F.first("records").alias("records"), F.sum("pair_sides").alias("pair_sides")))
    return (per_position.groupBy("type_id", "distance_bucket")
            .agg((F.sum("pair_sides") / 2).cast("long").alias("pairs"), F.sum("records").alias("records")))


def stacked_positions(shrines_with_creator: DataFrame, min_records: int = 3) -> DataFrame:
    """Positions held exactly by ``min_records`` or more shrine records."""
    return (shrines_with_creator.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("CreateUserID").alias("creators"),
                 F.countDistinct("custom_document_type_id").alias("types"))
            .where(F.col("records") >= min_records))


# Weights of the duplicate score: closeness, text similarity, shared creator.
SCORE_WEIGHTS = (0.5, 0.3, 0.2)
SCORED_TEXTS = ("place", "address", "additional_info")


def _text_similarity(a: Column, b: Column) -> Column:
    """Shared words over all words of two non-NULL texts, compared case-insensitively; 1 for two texts without words."""
    def words(text: Column) -> Column:
        return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")

    everything = F.size(F.array_union(words(a), words(b)))
    return F.when(a.isNotNull() & b.isNotNull(),
                  F.when(everything == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(words(a), words(b))) / everything))


def score_duplicate_pairs(pairs: DataFrame, creators: DataFrame, radius_m: float = 50.0,
                          weights: tuple[float, float, float] = SCORE_WEIGHTS) -> DataFrame:
    """Likelihood score in [0, 1] that a candidate pair is one object entered twice.

    ``creators`` maps record_uid to CreateUserID. The score weighs closeness
    (1 at the same spot, 0 at ``radius_m``), the mean similarity of the texts
    both records have (neutral 0.5 when they share none) and whether the same
    user created both (which makes a mistaken double entry likelier). Pairs
    are ordered most likely first.
    """
    ca = creators.select(F.col("record_uid").alias("record_uid_a"), F.col("CreateUserID").alias("_creator_a"))
    cb = creators.select(F.col("record_uid").alias("record_uid_b"), F.col("CreateUserID").alias("_creator_b"))
    joined = pairs.join(ca, "record_uid_a", "left").join(cb, "record_uid_b", "left")
    sims = [_text_similarity(F.col(f"{c}_a"), F.col(f"{c}_b")) for c in SCORED_TEXTS]
    present = sum((F.when(s.isNotNull(), 1).otherwise(0) for s in sims), F.lit(0))
    total = sum((F.coalesce(s, F.lit(0.0)) for s in sims), F.lit(0.0))
    text = F.when(present > 0, total / present)
    closeness = F.greatest(F.lit(0.0), 1 - F.col("distance_m") / radius_m)
    same = F.coalesce((F.col("_creator_a") == F.col("_creator_b")).cast("double"), F.lit(0.0))
    w_close, w_text, w_creator = weights
    score = w_close * closeness + w_text * F.coalesce(text, F.lit(0.5)) + w_creator * same
    return (joined.select("record_uid_a", "record_uid_b", "custom_document_type_id_a", "distance_m",
                          text.alias("text_similarity"), (same == 1).alias("same_creator"),
                          F.round(score, 4).alias("score"))
            .withColumnRenamed("custom_document_type_id_a", "type_id")
            .orderBy(F.col("score").desc(), "record_uid_a", "record_uid_b"))
