"""Plan checks: no Python in the hot path, no pair-everything joins, filters and columns pushed to scans."""

import pytest

from wayside import jobs

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
READ_ONLY_JOBS = ["persons", "death_timeline", "duplicate_candidates", "map_pins", "user_record_stats_wide",
                  "coverage_gaps", "nearest_osm_match", "record_quality_report", "flatten_osm_payloads",
                  "upsert_changed_objects", "stale_osm_objects", "top_surnames", "persons_by_record_type"]


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf0001, capsys, name):
    text = plan(getattr(jobs, name)(spark, sf0001), capsys)
    assert not any(marker in text for marker in NO_PYTHON)


def test_duplicate_join_is_an_equi_join(spark, sf0001, capsys):
    text = plan(jobs.duplicate_candidates(spark, sf0001), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "_cx" in text and "custom_document_type_id" in text


def test_person_scan_reads_only_needed_columns(spark, sf0001, capsys):
    text = plan(jobs.persons(spark, sf0001), capsys)
    assert "ReadSchema: struct<_uid:string,Persons:string,Address:string,GeoLat:string,GeoLon:string>" in text
    assert "PushedFilters: [IsNotNull(Persons), Not(EqualTo(Persons,[]))]" in text


def test_region_filter_reaches_the_scan(spark, sf0001, capsys):
    text = plan(jobs.map_pins(spark, sf0001), capsys)
    assert "EqualTo(voivodeship,gorzanskie)" in text


def test_loaded_map_points_prune_by_region(spark, sf0001, capsys):
    stored = jobs.ingest_osm_payloads(spark, sf0001)
    text = plan(stored.where("voivodeship = 'gorzanskie'"), capsys)
    assert "PartitionFilters: [isnotnull(voivodeship" in text and "gorzanskie" in text
