"""Physical plans: built-in expressions only, no Cartesian products, pushed-down scans."""

import datetime as dt
import os

import pytest

from source_data import data_root
from sparkdim.plans import actors, games, graph, players, web


def plan_of(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def src():
    return os.path.join(data_root(), "sf0.01")


BUILDERS = {
    "actors": lambda s, d: actors.actors_snapshots(actors.credits(s, d)),
    "players": lambda s, d: players.players_snapshots(players.seasons(s, d)),
    "user_devices": lambda s, d: web.user_device_snapshots(web.user_device_days(s, d)),
    "month_arrays": lambda s, d: web.month_arrays(s, d, dt.date(2023, 1, 31)),
    "active_counts": web.active_user_counts_daily,
    "sessions": web.user_sessions,
    "fact": games.fact,
    "pairs": graph.player_pair_edges,
    "teammates": graph.player_teammate_counts,
    "rolling": games.player_rolling_points,
}

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_python_or_cartesian(spark, src, name):
    plan = plan_of(BUILDERS[name](spark, src))
    for node in PYTHON_NODES + ["CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, f"{name} plan has {node}"


def test_day_filter_and_columns_reach_the_scan(spark, src):
    plan = plan_of(web.month_arrays(spark, src, dt.date(2023, 1, 31)))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<user_id:bigint,host:string,event_time:timestamp_ntz>" in plan


def test_snapshot_columns_are_pruned(spark, src, scratch_dir):
    path = os.path.join(scratch_dir, "actors")
    actors.build_actors(spark, src, path)
    snaps = actors.read_actors(spark, path).select("actorid", "current_year", "quality_class")
    plan = plan_of(snaps.where("current_year = 2010"))
    assert "films" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PartitionFilters: [isnotnull(current_year" in plan


def test_plan_size_does_not_grow_with_periods(spark, src):
    credits = actors.credits(spark, src)
    short = plan_of(actors.actors_snapshots(credits, 2000, 2005))
    long = plan_of(actors.actors_snapshots(credits, 1970, 2022))
    assert short.count("\n") == long.count("\n")


def test_histories_average_credits_before_they_meet_by_actor(spark, src):
    plan = plan_of(actors.actors_state_spans(spark, src))
    tree = plan[:plan.index("(1) ")]
    details = {line.split(")")[0].strip("("): line for line in plan.splitlines() if line.startswith("(")}
    assert details and tree.count("Exchange") >= 2
    by_actor = plan.index("hashpartitioning(actorid#", plan.index("partial_avg"))
    assert plan.index("partial_avg") < by_actor
