"""Every job with an SQL statement of its result returns the same rows as DuckDB does."""

import importlib
import inspect
import os

import pytest

from source_data import data_root
from oracle import assert_same_rows, duck

MODULES = ["sparkdim.plans.actors", "sparkdim.plans.players", "sparkdim.plans.web",
           "sparkdim.plans.deliveries", "sparkdim.plans.games", "sparkdim.plans.graph", "sparkdim.plans.quality",
           "sparkdim.streaming.web_streams"]
# Year-by-year and day-by-day loops run many small jobs; check them on the smallest tables.
LOOPS = {"actors_backfill_restart", "players_backfill_restart", "actors_yearly_run"}


def cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        sql = importlib.import_module(mod_name + "_sql")
        for const in dir(sql):
            fn = getattr(mod, const.lower(), None)
            if not const.isupper() or fn is None or not callable(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "source_dir"]:
                continue
            out.append(pytest.param(fn, getattr(sql, const), const.lower() in LOOPS,
                                    id=const.lower()))
    return out


_connections = {}


def connection(folder):
    if folder not in _connections:
        _connections[folder] = duck(folder)
    return _connections[folder]


@pytest.mark.parametrize("job,sql,small", cases())
def test_matches_sql_statement(spark, job, sql, small):
    folder = os.path.join(data_root(), "sf0.001" if small else "sf0.01")
    assert_same_rows(job(spark, folder), connection(folder), sql)


@pytest.mark.parametrize("job_name", ["user_sessions", "raw_key_violations", "actors_history_scd_backfill",
                                      "fact_game_details_load", "edges_player_pairs",
                                      "host_activity_reduced_month"])
def test_matches_on_odd_tables(spark, job_name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        if hasattr(mod, job_name):
            sql = getattr(importlib.import_module(mod_name + "_sql"), job_name.upper())
            assert_same_rows(getattr(mod, job_name)(spark, folder), connection(folder), sql)
            return
    raise AssertionError(job_name)


@pytest.mark.parametrize("job_name", ["host_activity_reduced_month", "user_sessions",
                                      "active_user_counts_daily"])
def test_day_boundaries_do_not_depend_on_session_time_zone(spark, job_name):
    from sparkdim.plans import web, web_sql
    folder = os.path.join(data_root(), "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(web, job_name)(spark, folder)
        assert_same_rows(df, connection(folder), getattr(web_sql, job_name.upper()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
