"""The command line lists every job and runs one over a folder of tables."""

import tempfile

from wayside.__main__ import available_jobs, main


def test_lists_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "death_timeline" in out and "ingest_osm_payloads" in out
    assert len(available_jobs()) >= 60


def test_runs_a_job_and_writes_its_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="wayside-cli-") + "/timeline"
    assert main(["run", "death_timeline", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf0001]) == 2
