"""Edge rows of the column helpers and of the person-list parsing."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayside import functions as W
from wayside.plans import models


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_unicode_white_space(spark):
    assert one(spark, W.strip, "   Wola\t ") == "Wola"
    assert one(spark, W.strip, "   ") == ""
    assert one(spark, W.strip, None) is None
    assert one(spark, W.blank_to_null, "   ") is None


def test_safe_int(spark):
    assert one(spark, W.safe_int, " 3") == 3
    assert one(spark, W.safe_int, " 3 ") == 3
    assert one(spark, W.safe_int, "+7") == 7
    for bad in ("3.0", "x", "", None, "12a", "99999999999999999999"):
        assert one(spark, W.safe_int, bad) is None


def test_safe_double(spark):
    assert one(spark, W.safe_double, " 50.25 ") == 50.25
    assert one(spark, W.safe_double, "50") == 50.0
    assert one(spark, W.safe_double, "-1e-3") == -0.001
    for bad in ("50,1", "", "NaN", "Infinity", "x", None):
        assert one(spark, W.safe_double, bad) is None


def test_extract_year(spark):
    assert one(spark, W.extract_year, "ok. 1890") == 1890
    assert one(spark, W.extract_year, "12.03.1947") == 1947
    assert one(spark, W.extract_year, "18905") == 1890
    assert one(spark, W.extract_year, "?") is None
    assert one(spark, W.extract_year, "") is None


def test_periods(spark):
    assert one(spark, W.decade_start, 1947, "bigint") == 1940
    assert one(spark, W.century_end, 1900, "bigint") == 1900
    assert one(spark, W.century_end, 1901, "bigint") == 2000
    assert one(spark, W.century_start, 1999, "bigint") == 1900
    assert one(spark, W.decade_label, 2000, "bigint") == "2000–2009"
    years = W.calendar_years(spark)
    assert years.count() == 431
    assert years.where("calendar_year = 2000").first().asDict() == {
        "calendar_year": 2000, "decade_start": 2000, "century_start": 2000, "decade_label": "2000–2009"}


def test_html_escape(spark):
    assert one(spark, W.html_escape, "<a & 'b'>") == "&lt;a &amp; &#x27;b&#x27;&gt;"
    assert one(spark, W.html_escape, 'say "x"') == "say &quot;x&quot;"
    assert one(spark, W.html_escape, None) == ""


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in (0, 17, 18, 44, 45, 64, 65, 130)], "a bigint")
    codes = [r[0] for r in df.select(W.band_code(F.col("a"), W.AGE_BANDS)).collect()]
    assert codes == ["0-17", "0-17", "18-44", "18-44", "45-64", "45-64", "65_plus", "65_plus"]
    d = spark.createDataFrame([(v,) for v in (0.0, 5.0, 5.01, 10.0, 24.99, 25.0, 25.01)], "d double")
    got = [r[0] for r in d.select(W.band_code(F.col("d"), W.DISTANCE_BANDS)).collect()]
    assert got == ["0-5m", "0-5m", "5-10m", "5-10m", "10-25m", "10-25m", "25-50m"]


def test_tooltip_and_description(spark):
    df = spark.createDataFrame([(" Wola ", "", "krzyz", None)], "p string, a string, i string, y string")
    row = df.select(W.join_non_blank(["p", "a", "i"]).alias("d")).select(
        "d", W.tooltip(F.lit("typ_3"), F.col("d"), F.lit(None).cast("string")).alias("t")).first()
    assert row["d"] == "Wola | krzyz"
    assert row["t"] == "typ_3 | Wola | krzyz | "
    blank = spark.createDataFrame([("  ", "", None)], "p string, a string, i string")
    assert blank.select(W.join_non_blank(["p", "a", "i"])).first()[0] is None
    assert one(spark, lambda c: W.tooltip(c, F.lit(None).cast("string"), F.lit("1900")), None) is None


def test_plain_number_examples(spark):
    assert one(spark, W.plain_number, 50.0, "double") == "50"
    assert one(spark, W.plain_number, 19.5, "double") == "19.5"
    assert one(spark, W.plain_number, 0.0001, "double") == "0.0001"
    assert one(spark, W.plain_number, 1.5e7, "double") == "15000000"
    assert one(spark, W.plain_number, -1.25e-5, "double") == "-0.0000125"
    assert one(spark, W.decimal_text, 5.0, "double") == "5.0"
    assert one(spark, W.decimal_text, 12.34, "double") == "12.34"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
                .filter(lambda x: x == 0 or abs(x) > 1e-12), min_size=1, max_size=40))
def test_plain_number_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    for v, text in df.select("d", W.plain_number("d")).collect():
        assert "E" not in text and not text.endswith(".0")
        assert float(text) == v or (v == 0 and float(text) == 0)


def test_distance(spark):
    df = spark.createDataFrame([(0.0, 179.9999, 0.0, -179.9999), (89.9999, 0.0, 89.9999, 180.0),
                                (50.0, 20.0, None, 20.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(W.distance_m("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], 22.24, abs_tol=0.01)
    assert math.isclose(got[1], 22.24, abs_tol=0.01)
    assert got[2] is None


def _objects(spark, persons_values):
    rows = [(f"u{i:03d}", p, "Road 1", "50.0", "20.0") for i, p in enumerate(persons_values)]
    return spark.createDataFrame(rows, "_uid string, Persons string, Address string, GeoLat string, GeoLon string")


def test_person_edge_rows(spark):
    people = [
        {"LastName": " Nowak ", "BirthYear": "ok. 1890", "DeathYear": "12.03.1947"},
        {"LastName": "A", "BirthYear": 1883, "DeathYear": 1900, "Age": ""},
        {"LastName": "B", "BirthYear": "1850", "DeathYear": "1901", "Age": " 18 "},
        {"LastName": "C", "BirthYear": "1800", "DeathYear": "1930", "Age": "4.5"},
        {"LastName": "D", "BirthYear": "1800", "DeathYear": "1931"},
        {"LastName": "E", "BirthYear": "1950", "DeathYear": "1940"},
        {"LastName": "F", "BirthYear": "1900", "DeathYear": "1960", "Age": "200"},
        {"LastName": "G", "DeathYear": "2101", "Age": "40"},
        {"LastName": "  ", "BirthYear": "1900", "DeathYear": "1965"},
        {"LastName": ""}, {"LastName": None}, {"FirstName": "x"}, {"LastName": {"x": 1}},
    ]
    objs = _objects(spark, [json.dumps(people), None, "[]", "[{", '{"LastName":"A"}',
                            '[3, null, {"LastName":"A"}, "{\\"LastName\\": \\"Z\\"}"]'])
    rows = {(r["record_uid"], r["last_name"]): r for r in models.persons(objs).collect()}
    assert len(rows) == 10
    eff = {k[1]: v["age_effective"] for k, v in rows.items() if k[0] == "u000"}
    assert eff == {"Nowak": 57, "A": 17, "B": 18, "C": 130, "D": None, "E": None, "F": 200, "G": 40, "": 65}
    assert rows[("u005", "A")]["age_effective"] is None
    timeline = {(r["decade_year"], r["age_bucket_code"]): r["persons_count"]
                for r in models.death_timeline(models.death_periods(models.persons(objs))).collect()}
    assert timeline == {(1940, "45-64"): 1, (1900, "0-17"): 1, (1900, "18-44"): 1, (1930, "65_plus"): 1,
                        (1960, "65_plus"): 1}
    periods = {r["last_name"]: r["death_century_end_year"] for r in models.death_periods(models.persons(objs)).collect()
               if r["record_uid"] == "u000"}
    assert periods["A"] == 1900 and periods["B"] == 2000 and "G" not in periods


def test_mentions_in_record_matches_persons(spark, sf0001):
    objects = spark.read.parquet(f"{sf0001}/objects.parquet")
    in_place = objects.select(F.sum(models.mentions_in_record()).alias("n")).first()["n"]
    assert in_place == models.persons(objects).count()
