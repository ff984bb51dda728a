"""Parsing landed map-service responses: cut-off bodies, missing lists, text coordinates."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wayside.sources.payloads import flatten_payloads, next_cursor, parse_payloads, validate_payloads

UTC = dt.timezone.utc


def payloads(spark, bodies):
    rows = [("r1" if i % 2 else "r2", dt.datetime(2026, 6, 1 + i, 3, 0, tzinfo=UTC), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "voivodeship string, fetched_at timestamp, body string")


def body(ts, elements):
    return json.dumps({"osm3s": {"timestamp_osm_base": ts}, "elements": elements})


def test_statuses_and_elements(spark):
    good = body("2026-06-01T02:00:00Z", [
        {"type": "node", "id": 1, "lat": "50.5", "lon": 20.1, "tags": {"historic": "wayside_cross", "name": "K"}},
        {"type": "node", "id": 2, "lat": "x", "lon": 20.2},
    ])
    cut = good[: len(good) // 2]
    no_list = json.dumps({"osm3s": {"timestamp_osm_base": "2026-06-09T00:00:00Z"}, "remark": "timeout"})
    empty_ts = body("", [{"type": "node", "id": 3, "lat": 49.0, "lon": 19.0}])
    df = payloads(spark, [good, cut, no_list, empty_ts])
    status = {r["fetched_at"].day: (r["status"], r["element_count"], r["base_timestamp"])
              for r in validate_payloads(df).collect()}
    assert status == {1: ("ok", 2, "2026-06-01T02:00:00Z"), 2: ("invalid_json", 0, None),
                      3: ("no_elements", 0, "2026-06-09T00:00:00Z"), 4: ("ok", 1, None)}
    parsed = parse_payloads(df)
    flat = {r["id"]: r for r in flatten_payloads(parsed.where(F.col("status") != "invalid_json")).collect()}
    assert sorted(flat) == [1, 2, 3]
    assert flat[1]["lat"] == 50.5 and flat[1]["historic"] == "wayside_cross" and flat[1]["name"] == "K"
    assert flat[2]["lat"] is None and flat[2]["historic"] is None
    assert flat[3]["timestamp_osm_base"] == ""
    assert next_cursor(parsed).first()["next_cursor"] == "2026-06-09T00:00:00Z"


def test_cursor_can_take_the_smallest(spark):
    df = payloads(spark, [body("2026-06-01T00:00:00Z", []), body("2026-06-03T00:00:00Z", [])])
    parsed = parse_payloads(df)
    assert next_cursor(parsed).first()[0] == "2026-06-03T00:00:00Z"
    assert next_cursor(parsed, pick="min").first()[0] == "2026-06-01T00:00:00Z"


def test_text_that_is_not_one_json_document_is_refused(spark):
    # Made-up bodies, deliberately broken.
    empty = '{"elements":[]}'
    bodies = {f"{empty} x": "invalid_json", empty * 2: "invalid_json", f"{empty},{empty}": "invalid_json", f"{empty}]": "invalid_json",
              "{'elements':[]}": "invalid_json", '{"elements":[NaN]}': "invalid_json", '{"elements":[{"a":NaN}]}': "invalid_json",
              "": "invalid_json", f" {empty}\n": "ok", "[1]": "no_elements", "null": "no_elements", '{"elements":3}': "no_elements",
              '{"elements":[1],"osm3s":4}': "ok"}
    df = payloads(spark, list(bodies))
    assert [r["status"] for r in validate_payloads(df).orderBy("fetched_at").collect()] == list(bodies.values())
