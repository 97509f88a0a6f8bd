"""Snapshots are far larger than the rows that they are made from, so they must not be moved before they are stored."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.plans import actors
from sparkdim.sources.bucketed import SnapshotTable
from sparkdim.sources.checked import write_checked


def shuffles(spark, job) -> int:
    """How many stages of ``job`` ran before the last one of their Spark job, or as jobs of their own to feed another."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "test")
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    ran = {s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds
           if (info := tracker.getStageInfo(s)) and info.numCompletedTasks}
    return len(ran) - 1


def test_yearly_snapshots_are_written_where_they_are_made(spark, scratch_dir):
    columns = "actor string, actorid string, film string, year int, votes int, rating float, filmid string"
    # Made up for this test.
    rows = [(f"Actor {a}", f"a{a}", f"Film {f}", 1990 + f, 10 * f, 7.5, f"f{f}") for a in range(20) for f in range(4)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/actor_films.parquet")
    assert shuffles(spark, lambda: actors.build_actors(spark, scratch_dir, f"{scratch_dir}/actors")) == 1
    stored = actors.read_actors(spark, f"{scratch_dir}/actors")
    assert stored.count() == 20 * (2022 - 1990 + 1)
    assert {len(r.films) for r in stored.where("current_year = 1992").collect()} == {3}


def busy_actor(spark, folder: str) -> None:
    """Credits made up for this test: an actor with films in every year, one with gaps, unknown ratings and names."""
    columns = "actor string, actorid string, film string, year int, votes int, rating float, filmid string"
    rows = [("Busy", "a1", f"Film {y}{i}", y, i, None if y == 2020 else 5.0 + i, f"f{y}{i}") for y in range(1970, 2023) for i in range(3)]
    rows += [("Old name", "a2", "First", 1980, 1, 9.0, "f1"), (None, "a2", "Second", 2021, 1, None, "f2"), ("New", "a3", "Only", 2022, 1, 6.5, "f3")]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/actor_films.parquet")


def test_one_snapshot_is_made_without_those_before_it(spark, scratch_dir):
    busy_actor(spark, scratch_dir)
    credits = actors.credits(spark, scratch_dir)
    every = actors.actors_snapshots(credits)
    for year in (1979, 2021, 2022):
        one = actors.actors_snapshot(credits, year)
        assert "Window" not in one._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(repr, one.collect())) == sorted(map(repr, every.where(f"current_year = {year}").collect()))


def test_a_checked_table_is_stored_without_another_shuffle(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("year", T.IntegerType())])
    rows = spark.createDataFrame([(k, y) for k in range(40) for y in range(5)], schema)
    # Rows are shuffled once, to find repeated keys, and that job has a last stage of its own; the copy kept for the check is the third.
    assert shuffles(spark, lambda: write_checked(rows, f"{scratch_dir}/t", "t", schema, ["k", "year"], "year")) == 3
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 200


def test_bucketed_snapshots_are_written_without_sorting_them(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("year", T.IntegerType())])
    table = SnapshotTable(spark, f"{scratch_dir}/t", schema, ["k"])
    rows = spark.createDataFrame([(k, y) for k in range(99, -1, -1) for y in range(3)], schema).coalesce(1)
    table.write(rows)
    files = {}
    for r in spark.read.parquet(table.path).select("k", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append(r.k)
    assert len(files) == 3 * table.buckets
    assert all(keys == sorted(keys, reverse=True) for keys in files.values())


def test_history_increment_equals_backfill_for_a_busy_actor(spark, scratch_dir):
    busy_actor(spark, scratch_dir)
    found = actors.actors_history_scd_increment(spark, scratch_dir, f"{scratch_dir}/warehouse")
    want = actors.actors_history_scd_backfill(spark, scratch_dir, as_of=2022)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))
    one = spark.read.parquet(f"{scratch_dir}/warehouse/actors")
    assert {(r.actorid, len(r.films), r.current_year) for r in one.collect()} == {("a1", 159, 2022), ("a2", 2, 2022), ("a3", 1, 2022)}


def test_snapshots_for_a_history_are_spread_over_all_tasks(spark, scratch_dir):
    columns = "actor string, actorid string, film string, year int, votes int, rating float, filmid string"
    # Made up for this test.
    rows = [(f"Actor {a}", f"a{a}", "Film", 1971, 1, 7.5, "f") for a in range(200)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/actor_films.parquet")
    made = actors.snapshots_for(spark, scratch_dir, None).select("actorid", "current_year", F.spark_partition_id().alias("task"))
    per_task = [r["count"] for r in made.groupBy("task").count().collect()]
    assert sum(per_task) == 200 * 52 and max(per_task) < 200 * 52 / 3
