"""Uncovered spans of edit time against asking for every hour whether a fetch covered it."""

import datetime as dt
import random

from wayside.plans.missed_edits import missed_edit_windows

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def at(hour):
    return START + dt.timedelta(hours=hour)


def iso(hour):
    return at(hour).strftime("%Y-%m-%dT%H:%M:%SZ")


def uncovered(fetches, logged, regions):
    """Fetches are ``(region, day, base hour or None, status)``; a cursor of None has no lower bound."""
    since, spans, first = logged, [], logged
    for day in sorted({fetch[1] for fetch in fetches}):
        own = [fetch for fetch in fetches if fetch[1] == day]
        spans += [(region, since, base) for region, _, base, status in own if status == "ok" and base is not None]
        known = [base for _, _, base, status in own if status != "broken" and base is not None]
        if known and any(status == "ok" for *_, status in own):
            since = max(known)
    found = []
    for region in regions:
        hours = range(-50 if first is None else first + 1, (since if since is not None else -99) + 1)
        missed = [hour for hour in hours if not any(one == region and (low is None or hour > low) and hour <= high for one, low, high in spans)]
        for hour in missed:
            if hour - 1 not in missed:
                start = hour
            if hour + 1 not in missed:
                found.append((region, None if first is None and start == -50 else at(start - 1), at(hour), hour - start + 1))
    return sorted(found, key=repr)


def test_spans_equal_asking_for_every_hour(spark):
    rng = random.Random(11)
    boxes = spark.sql("""select * from values (1L, 'n', 0D, 0D, 2D, 2D, true), (2L, 's', 1D, 0D, 2D, 2D, true), (3L, 'x', 0D, 0D, 9D, 9D, false)
                         as t(ordinal, voivodeship, south, west, north, east, enabled)""")
    # A point edited in every hour, inside both boxes; repeats and other points do not count.
    nodes = spark.createDataFrame([(hour, kind, at(hour), 1.5, 1.5, {"historic": tag}) for hour in range(-50, 300)
                                   for kind, tag in (("node", "wayside_cross"), ("node", "wayside_cross"))] +
                                  [(999, "way", at(5), 1.5, 1.5, {"historic": "wayside_cross"}), (998, "node", at(5), 1.5, 1.5, {"historic": "ruins"})],
                                  "id long, type string, edited_at timestamp, lat double, lon double, tags map<string,string>")
    for logged in (None, 3):
        fetches = [(region, day, rng.choice([None, *[24 * day - rng.randint(0, 9) for _ in range(6)]]), rng.choice(["ok", "ok", "ok", "broken", "no list"]))
                   for day in range(1, 7) for region in ("n", "s", "x")]
        # Made-up bodies, some deliberately broken.
        body = {"ok": '{"osm3s":{"timestamp_osm_base":"%s"},"elements":[{"id":1}]}', "broken": '{"osm3s":{"timestamp_osm_base":"%s"},',
                "no list": '{"osm3s":{"timestamp_osm_base":"%s"}}'}
        rows = [(region, at(24 * day + 1), body[status] % ("" if base is None else iso(base))) for region, day, base, status in fetches]
        payloads = spark.createDataFrame(rows + rows[:4], "voivodeship string, fetched_at timestamp, body string")
        log = spark.createDataFrame([(iso(logged), at(-9)), (iso(7), at(-30))] if logged else [], "osm_base_timestamp string, run_at timestamp")
        found = [(row[0], *(t and t.astimezone(dt.timezone.utc) for t in row[1:3]), row[3]) for row in missed_edit_windows(payloads, log, boxes, nodes).collect()]
        assert sorted(found, key=repr) == uncovered(fetches, logged, ["n", "s"])
        assert found
