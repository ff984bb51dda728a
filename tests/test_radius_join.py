"""The grid radius join returns exactly the pairs of a brute-force comparison."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayside.functions.geo import EARTH_RADIUS_M
from wayside.operators.radius_join import radius_join
from wayside.plans import models


def haversine(a, b, c, d, r=EARTH_RADIUS_M):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(h)))


def brute_pairs(points, radius):
    out = set()
    for i, (ia, ta, la, oa) in enumerate(points):
        for ib, tb, lb, ob in points:
            if ta == tb and ia < ib and haversine(la, oa, lb, ob) <= radius:
                out.add((ia, ib))
    return out


def grid_pairs(spark, points, radius, hot_cell_rows=20_000):
    df = spark.createDataFrame(points, "id string, t bigint, lat double, lon double")
    a = df.select(*[F.col(c).alias(f"{c}_a") for c in df.columns])
    b = df.select(*[F.col(c).alias(f"{c}_b") for c in df.columns])
    got = radius_join(a, b, radius, "lat_a", "lon_a", "lat_b", "lon_b", on=[("t_a", "t_b")],
                      condition=F.col("id_a") < F.col("id_b"), left_id="id_a", hot_cell_rows=hot_cell_rows)
    pairs = [(r["id_a"], r["id_b"]) for r in got.collect()]
    assert len(pairs) == len(set(pairs)), "a pair was produced twice"
    return set(pairs)


def clustered_points(seed, centres, n=60, spread=0.0008):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        lat, lon = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-spread, spread)))
        lon = lon + rng.uniform(-spread, spread)
        lon = (lon + 180.0) % 360.0 - 180.0
        pts.append((f"p{i:03d}", rng.randint(1, 2), lat, lon))
    return pts


def test_pairs_near_poles_and_antimeridian(spark):
    centres = [(0.0, 179.9999), (0.0, -179.9999), (89.9999, 0.0), (89.9999, 180.0), (-89.99995, 45.0), (50.0, 20.0)]
    pts = clustered_points(7, centres, n=80)
    assert grid_pairs(spark, pts, 50.0) == brute_pairs(pts, 50.0)


@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 10_000), radius=st.sampled_from([5.0, 50.0, 120.0]))
def test_random_clusters_match_brute_force(spark, seed, radius):
    rng = random.Random(seed)
    centres = [(rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for _ in range(4)]
    pts = clustered_points(seed, centres, n=50)
    assert grid_pairs(spark, pts, radius) == brute_pairs(pts, radius)


def test_hot_cell_salting_keeps_every_pair(spark):
    stacked = [(f"s{i:03d}", 1, 50.0, 20.0) for i in range(40)]
    near = [(f"n{i:03d}", 1, 50.0 + i * 1e-5, 20.0) for i in range(10)]
    pts = stacked + near
    expected = brute_pairs(pts, 50.0)
    assert grid_pairs(spark, pts, 50.0, hot_cell_rows=5) == expected
    assert len(expected) == len(pts) * (len(pts) - 1) // 2


def test_duplicate_candidates_edge_rows(spark):
    lats = [("anchor", 50.0, "1"), ("d0", 50.000000000, "1"), ("d5", 50.000045002, "1"), ("d10", 50.000089033, "1"),
            ("d25", 50.000223931, "1"), ("d50", 50.000448761, "1"), ("far", 50.000450559, "1"),
            ("other", 50.0, "2")]
    rows = [(u, t, None, None, None, None, str(lat), "20") for u, lat, t in lats]
    rows.append(("bad", "1", None, None, None, None, "50,1", "20"))
    objects = spark.createDataFrame(rows, "_uid string, CustomDocumentTypeID string, Place string, Address string, "
                                          "AdditionalInfo string, Year string, GeoLat string, GeoLon string")
    got = {(r["record_uid_a"], r["record_uid_b"]): (r["distance_m"], r["distance_bucket"])
           for r in models.duplicate_candidates(models.shrines(objects)).collect()}
    anchored = {b if a == "anchor" else a: v for (a, b), v in got.items() if "anchor" in (a, b)}
    assert anchored == {"d0": (0.0, "0-5m"), "d5": (5.0, "0-5m"), "d10": (9.9, "5-10m"),
                        "d25": (24.9, "10-25m"), "d50": (49.9, "25-50m")}


def test_salted_plan_gives_the_same_pairs_on_real_tables(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    plain = models.duplicate_candidates(models.shrines(objects))
    salted = models.duplicate_candidates(models.shrines(objects), hot_cell_rows=2)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
