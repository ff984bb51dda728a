"""Results that involve UTC days and instants do not depend on the session time zone."""

from pyspark.sql import functions as F

from wayside import jobs


def _run_in_zone(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_landing_days_and_cursors_ignore_the_session_zone(spark, sf001):
    def audit():
        return sorted(tuple(r) for r in jobs.late_change_audit(spark, sf001).collect())

    def nodes():
        df = jobs.ingest_osm_nodes(spark, sf001)
        return sorted(tuple(r) for r in df.select("osm_id", "voivodeship", F.unix_micros("fetched_at")).collect())

    def days():
        return sorted(tuple(r) for r in jobs.landed_changes_per_day(spark, sf001).collect())

    for fn in (audit, nodes, days):
        assert _run_in_zone(spark, "UTC", fn) == _run_in_zone(spark, "Pacific/Kiritimati", fn)
