"""The command-line runner lists jobs and runs one into Parquet."""

import os

import pytest

from sparkdim.__main__ import main
from sparkdim.jobs import catalogue


def test_catalogue_holds_the_jobs():
    jobs = catalogue()
    for name in ["actors_cumulative_backfill", "user_sessions", "graph_load", "host_hits_stream",
                 "raw_key_violations", "home_win_model"]:
        assert name in jobs
    assert "run_actors_yearly" not in jobs  # needs a table path, so it is not a standalone job


def test_list_and_run(spark, sf001, scratch_dir, capsys):
    assert main(["list"]) == 0
    assert "actors_first_year" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "first_year")
    assert main(["actors_first_year", sf001, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].first_year is not None


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
