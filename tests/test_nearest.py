"""Nearest points of the other source against measuring every pair."""

import math
import random

import pytest

from wayside.operators.nearest import nearest_targets
from wayside.plans.links import nearest_counterparts


def metres(one, other):
    (a, b), (c, d) = (map(math.radians, point) for point in (one, other))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6_371_010 * math.asin(min(1, math.sqrt(h)))


def test_nearest_points_equal_measuring_every_pair(spark):
    rng = random.Random(9)
    near = lambda lat, lon, off: (lat + rng.uniform(-off, off), lon + rng.uniform(-off, off))
    places = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.9999), (50.0, 20.0), (50.0, 20.0), (50.0, 20.00001)]
    spots = {source: [*rng.sample(places, 5), *(near(50, 20, 0.001 * 10 ** rng.randint(0, 3)) for _ in range(60)),
                      *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20))] for source in ("app", "osm")}
    app = [(f"r{i}", *spot) for i, spot in enumerate(spots["app"])]
    osm = [(i, *spot) for i, spot in enumerate(spots["osm"])]
    found = nearest_counterparts(spark.createDataFrame(app, "record_uid string, lat double, lon double"),
                                 spark.createDataFrame(osm, "osm_id long, lat double, lon double")).collect()
    assert len(found) == len(app) + len(osm)
    for source, own, others in (("app", app, osm), ("osm", osm, app)):
        answers = {row["source_record_id"]: row for row in found if row["pin_source"] == source}
        for point in own:
            measured = [(metres(point[1:], other[1:]), other[0]) for other in others]
            least = min(measured)[0]
            answer = answers[str(point[0])]
            assert answer["nearest_id"] == str(min(name for distance, name in measured if distance < least + 0.001))
            assert answer["distance_m"] == pytest.approx(least, abs=0.0011)


def test_a_source_without_counterparts(spark):
    app = spark.createDataFrame([("r", 1.0, 2.0)], "record_uid string, lat double, lon double")
    found = nearest_counterparts(app, spark.createDataFrame([], "osm_id long, lat double, lon double"))
    assert [tuple(row) for row in found.collect()] == [("app", "r", None, None)]


def test_points_in_many_parts_are_shuffled_a_few_times(spark):
    rng = random.Random(4)
    spots = lambda n: [(50 + rng.gauss(0, 0.1), 20 + rng.gauss(0, 0.1)) for _ in range(n)] + [(-40.0, 170.0 + rng.random())]
    queries, targets = spots(300), spots(200)
    found = nearest_targets(spark.createDataFrame([("t", *at) for at in queries], "among string, lat double, lon double"),
                            spark.createDataFrame([("t", *at, i) for i, at in enumerate(targets)], "among string, lat double, lon double, id long"),
                            part_rows=20, seen_every=8)
    rows = {(row["lat"], row["lon"]): row["id"] for row in found.collect()}
    assert rows == {at: min(range(len(targets)), key=lambda i: metres(at, targets[i])) for at in queries}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") + plan.count("Window") <= 4
