"""Column-level helpers: every function takes and returns Spark ``Column`` expressions."""

from wayside.functions.bands import AGE_BANDS, DISTANCE_BANDS, Band, band_code, band_label, band_sort
from wayside.functions.geo import EARTH_RADIUS_M, distance_m, ecef, valid_coords
from wayside.functions.json import field_text, is_json_array, is_object, json_array, parse_json
from wayside.functions.periods import (
    calendar_years,
    century_end,
    century_start,
    decade_label,
    decade_start,
    month_start,
    utc_date,
    with_periods,
)
from wayside.functions.text import (
    blank_to_null,
    decimal_text,
    extract_year,
    html_escape,
    is_decimal_text,
    is_integer_text,
    join_non_blank,
    lat_lon_text,
    normal_name,
    plain_number,
    safe_double,
    safe_int,
    strip,
    tooltip,
    type_label,
)

__all__ = [
    "AGE_BANDS", "DISTANCE_BANDS", "Band", "band_code", "band_label", "band_sort",
    "EARTH_RADIUS_M", "distance_m", "ecef", "valid_coords",
    "field_text", "is_json_array", "is_object", "json_array", "parse_json",
    "calendar_years", "century_end", "century_start", "decade_label", "decade_start", "month_start", "utc_date",
    "blank_to_null", "decimal_text", "extract_year", "html_escape", "is_decimal_text",
    "is_integer_text", "join_non_blank", "lat_lon_text", "normal_name", "plain_number", "safe_double",
    "safe_int", "strip", "tooltip", "type_label",
]
