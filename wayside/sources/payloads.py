"""Landed map-service responses: validation and flattening to one row per element.

A landed payload is one row ``(voivodeship, fetched_at, body)`` where the body
is the JSON response: ``osm3s.timestamp_osm_base`` (the data's cut-off time,
ISO text) and ``elements``, a list of ``{type, id, lat, lon, tags}``. A body
is read as the texts of its elements, and each element is parsed on its own:
bodies may be of any length (a VARIANT of a whole document may not), a
cut-off body is recognised as invalid rather than silently read as an empty
list, and one malformed element cannot void the rest of its response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.functions.text import safe_double
from wayside.schemas import POINT_TAGS

STATUS_OK = "ok"
STATUS_INVALID = "invalid_json"
STATUS_NO_ELEMENTS = "no_elements"
BODY = "array<struct<osm3s:struct<timestamp_osm_base:string>, elements:array<string>, _end:boolean>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``(voivodeship, fetched_at)``: a response landed twice counts once."""
    return payloads.dropDuplicates(["voivodeship", "fetched_at"])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``status``, ``base_timestamp`` and ``_elements`` (an array of JSON texts).

    ``status`` is ``'invalid_json'`` when the body is not one JSON document and nothing else,
    ``'no_elements'`` when it parses without an elements list, else ``'ok'``.
    ``base_timestamp`` is the text of ``osm3s.timestamp_osm_base`` (``''``
    kept; NULL when absent or invalid).
    """
    # Readers stop at the end of a document. A list of the body and an end mark reads as two
    # entries only if the body is one whole document with nothing after it.
    listed = F.concat(F.lit("["), F.col("body"), F.lit(',{"_end":true}]'))
    others = [c for c in payloads.columns if c != "body"]
    parsed = payloads.select(*others, F.from_json(listed, BODY, STRICT).alias("_docs"), listed.alias("_listed"))
    whole = (F.size("_docs") == 2) & F.col("_docs")[1]["_end"]
    document = F.when(whole, F.col("_docs")[0])
    # Valid JSON of another shape (a bare list, elements that are no list) is told from broken text here.
    any_shape = F.try_variant_get(F.try_parse_json("_listed"), "$", "array<variant>")
    has_list = document["elements"].isNotNull()
    return parsed.select(
        *others,
        F.when(has_list, F.lit(STATUS_OK)).when(F.size(any_shape) == 2, F.lit(STATUS_NO_ELEMENTS))
         .otherwise(F.lit(STATUS_INVALID)).alias("status"),
        F.when(has_list, document["osm3s"]["timestamp_osm_base"]).when(
            F.size(any_shape) == 2, F.try_variant_get(any_shape[0], "$.osm3s.timestamp_osm_base", "string")).alias("base_timestamp"),
        document["elements"].alias("_elements"),
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Status, element count, base timestamp and copies per distinct payload."""
    counted = payloads.groupBy("voivodeship", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first("body").alias("body"))
    parsed = parse_payloads(counted)
    return parsed.select(
        "voivodeship", "fetched_at", "status",
        F.when(F.col("status") == STATUS_OK, F.size("_elements")).otherwise(0).cast("long").alias("element_count"),
        F.when(F.col("status") != STATUS_INVALID, F.nullif(F.col("base_timestamp"), F.lit(""))).alias("base_timestamp"),
        "copies",
    )


def flatten_payloads(parsed: DataFrame) -> DataFrame:
    """One row per element of each parsed payload, with tags as columns.

    Columns: id, type, lat, lon (a JSON number or numeric text, else NULL),
    the tags ``historic, name, material, start_date, description`` (NULL when
    tags or the key is absent), the payload's voivodeship and fetched_at,
    timestamp_osm_base, and ``_pos``, the element's position in its body.
    Invalid bodies and bodies without a list have no elements, so they give
    no rows without a separate status filter (which would parse them again).
    """
    e = (parsed.select("voivodeship", "fetched_at", "base_timestamp",
                       F.posexplode("_elements").alias("_pos", "_text"))
         .withColumn("_e", F.try_parse_json("_text")))
    tags = F.try_variant_get(F.col("_e"), "$.tags", "map<string,string>")
    return e.select(
        F.try_variant_get(F.col("_e"), "$.id", "bigint").alias("id"),
        F.try_variant_get(F.col("_e"), "$.type", "string").alias("type"),
        safe_double(F.try_variant_get(F.col("_e"), "$.lat", "string")).alias("lat"),
        safe_double(F.try_variant_get(F.col("_e"), "$.lon", "string")).alias("lon"),
        *[F.try_element_at(tags, F.lit(k)).alias(k) for k in POINT_TAGS],
        "voivodeship", "fetched_at",
        F.col("base_timestamp").alias("timestamp_osm_base"),
        F.col("_pos").cast("long").alias("_pos"),
    )


def next_cursor(parsed: DataFrame, pick: str = "max") -> DataFrame:
    """One row: the greatest non-empty base timestamp over valid bodies, compared as text.

    Regions are fetched one after another, so an edit made in an early region
    between two fetches can fall behind the greatest cursor; ``pick="min"``
    records the smallest instead, which never skips an edit but refetches
    more.
    """
    ts = F.nullif(F.col("base_timestamp"), F.lit(""))
    agg = {"max": F.max, "min": F.min}[pick]
    return (parsed.where(F.col("status") != STATUS_INVALID)
            .agg(agg(ts).alias("next_cursor")))
