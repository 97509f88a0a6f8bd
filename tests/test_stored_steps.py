"""Stored tables that later rows correct and carry on, on small tables made up for the test."""

import datetime as dt
import glob
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from source_data import write_source
from test_plans import plan_of

from sparkdim.operators import graph
from sparkdim.operators.activity import datelist_step
from sparkdim.operators.graph import triangle_counts
from sparkdim.operators.scd import covering_rows
from sparkdim.operators.visitors import count_members, member_bitmaps, merge_bitmaps, number_members
from sparkdim.plans import actors, deliveries, web
from sparkdim.sources.bucketed import SnapshotTable
from sparkdim.sources.checked import InvalidTable, write_checked
from sparkdim.sources.store import merge_partitions


def hit(day, host="a", user=1, device=1, month=1):
    return {"host": host, "user_id": user, "device_id": device, "url": "/", "event_time": dt.datetime(2023, month, day, 9)}


JANUARY = [hit(2), hit(2), hit(5), hit(9, "b", 2), hit(9, None, 3), hit(12, "b", None), hit(30, "a", 2, None), hit(6, "c", 3, 7)]
LATE = [hit(1), hit(2), hit(3, "a", 9), hit(4, "d", 4), hit(10, "b", 2), hit(31, "c", 3, 2), hit(7, "a", 1, 1, 2), hit(7, "e", 5, 2, 2),
        hit(28, "a", 1, 1, 2), hit(1, "a", 1, 1, 3)]
DEVICES = [{"device_id": 1, "browser_type": "x"}, {"device_id": 2, "browser_type": "y"}, {"device_id": 2, "browser_type": "y"}]


def contents(root):
    """Rows of the three activity tables and the files that hold them."""
    spark_rows = {}
    for name in ("host_cumulated", "user_devices_cumulated", "host_activity_reduced"):
        files = glob.glob(f"{root}/{name}/*=*/*.parquet")
        spark_rows[name] = sorted(files)
    return spark_rows


def table(spark, root, name):
    return sorted(map(repr, (tuple(map(str, r)) for r in spark.read.parquet(f"{root}/{name}").collect())))


def test_deliveries_in_turn_equal_one_build(spark, scratch_dir):
    source = write_source(spark, f"{scratch_dir}/a", {"web_events": JANUARY, "web_events_next": LATE, "devices": DEVICES})
    both = write_source(spark, f"{scratch_dir}/b", {"web_events": JANUARY + LATE, "web_events_next": [], "devices": DEVICES})
    deliveries.activity_next_delivery(spark, source, f"{scratch_dir}/turns").collect()
    deliveries.activity_next_delivery(spark, both, f"{scratch_dir}/once").collect()
    names = ("host_cumulated", "user_devices_cumulated", "host_activity_reduced")
    turns = [table(spark, f"{scratch_dir}/turns", n) for n in names]
    assert turns == [table(spark, f"{scratch_dir}/once", n) for n in names] and all(turns)
    before = {f for f in contents(f"{scratch_dir}/turns")["host_cumulated"]}
    deliveries.activity_next_delivery(spark, source, f"{scratch_dir}/turns").collect()
    assert turns == [table(spark, f"{scratch_dir}/turns", n) for n in names]
    assert before == set(contents(f"{scratch_dir}/turns")["host_cumulated"])  # nothing was written again


def test_late_days_rewrite_only_later_snapshots(spark, scratch_dir):
    source = write_source(spark, f"{scratch_dir}/a", {"web_events": JANUARY, "devices": DEVICES})
    root, devices = f"{scratch_dir}/t", web.browsers(spark, source)
    apply = lambda events, name: deliveries.apply_delivery(spark, root, events, devices, name, web.MONTH_START, web.MONTH_END)
    apply(web.hits(spark, source), "first")
    files = lambda day: glob.glob(f"{root}/host_cumulated/date=2023-01-{day:02}/*.parquet")
    early, late = files(20), files(21)
    apply(web.hits(spark, source).limit(1).withColumn("event_time", F.lit("2023-01-21 10:00").cast("timestamp_ntz")), "second")
    assert files(20) == early and files(21) != late


def test_days_of_the_daily_run_take_a_delivery(spark, scratch_dir):
    source = write_source(spark, f"{scratch_dir}/a", {"web_events": JANUARY, "web_events_next": LATE, "devices": DEVICES})
    root = f"{scratch_dir}/daily"
    web.run_activity_days(spark, source, root, last=dt.date(2023, 1, 4))
    got = deliveries.activity_next_delivery(spark, source, root, dt.date(2023, 1, 4)).collect()
    hosts = {r["snapshot"].day: (r["n_rows"], r["total"]) for r in got if r["table_name"] == "host_cumulated"}
    assert hosts == {1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (2, 4)}
    with pytest.raises(ValueError):
        web.host_step(spark, source, f"{root}/host_cumulated", dt.date(2023, 1, 9))


def test_step_does_not_move_the_stored_snapshot(spark, scratch_dir):
    table = SnapshotTable(spark, f"{scratch_dir}/hosts", web.HOST_DATES, ["host"])
    day = dt.date(2023, 1, 1)
    rows = spark.createDataFrame([(f"h{i}", [day], day) for i in range(100)], web.HOST_DATES)
    table.write(table.by_bucket(rows))
    today = table.by_bucket(rows.select("host").distinct())
    for partitions in ("4", "200"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        plan = plan_of(datelist_step(table.read(day), today, ["host"], dt.date(2023, 1, 2), dates="host_activity_datelist"))
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert "SelectedBucketsCount: 8 out of 8" in plan
        # The join's first branch ends at the snapshot's scan.
        assert "Exchange" not in plan[plan.index("SortMergeJoin"):plan.index("Scan parquet")]


def test_actor_year_reads_only_its_credits(spark, scratch_dir):
    credit = lambda a, f, y: {"actorid": a, "actor": a, "filmid": f, "film": f, "year": y, "votes": 1, "rating": 7.5}
    source = write_source(spark, f"{scratch_dir}/src", {"actor_films": [credit("a", "1", 2000), credit("b", "2", 2001), credit("a", "3", 2002)]})
    got = actors.actors_cumulative_step(spark, source, f"{scratch_dir}/wh", 2001).collect()
    assert {(r["actorid"], r["is_active"], len(r["films"])) for r in got} == {("a", False, 1), ("b", True, 1)}
    stored = glob.glob(f"{scratch_dir}/wh/actors/current_year=200[01]/*.parquet")
    got = actors.actors_cumulative_step(spark, source, f"{scratch_dir}/wh", 2002).collect()
    assert {(r["actorid"], r["is_active"], len(r["films"])) for r in got} == {("a", True, 2), ("b", False, 1)}
    assert stored == glob.glob(f"{scratch_dir}/wh/actors/current_year=200[01]/*.parquet")
    assert "EqualTo(year,2002)" in plan_of(actors.credits(spark, source, 2002, 2002, by_actor=False)) \
        or "GreaterThanOrEqual(year,2002)" in plan_of(actors.credits(spark, source, 2002, 2002, by_actor=False))


def test_merge_follows_a_key_to_another_partition(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    rows = lambda *r: spark.createDataFrame(r, "game long, player long, pts int, season int")
    merge = lambda r: merge_partitions(spark, path, r, ["game", "player"], "season", "game")
    read = lambda: sorted(tuple(r) for r in spark.read.parquet(path).select("game", "player", "pts", "season").collect())
    merge(rows((1, 1, 5, 2000), (1, 2, 6, 2000), (2, 1, 7, 2001), (3, 1, 8, 2002)))
    untouched = glob.glob(f"{path}/season=2002/*.parquet")
    moved = rows((1, 1, 50, 2001), (4, 4, 4, 2001))
    for _ in range(2):
        merge(moved)
        assert read() == [(1, 1, 50, 2001), (1, 2, 6, 2000), (2, 1, 7, 2001), (3, 1, 8, 2002), (4, 4, 4, 2001)]
    merge(rows((1, 2, 60, 2001)))  # the last row leaves 2000
    assert read() == [(1, 1, 50, 2001), (1, 2, 60, 2001), (2, 1, 7, 2001), (3, 1, 8, 2002), (4, 4, 4, 2001)]
    assert untouched == glob.glob(f"{path}/season=2002/*.parquet")


def test_checked_tables_refuse_what_does_not_fit(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    path = os.path.join(scratch_dir, "t")
    write_checked(spark.createDataFrame([(1, "a"), (2, None)], schema), path, "t", schema, ["k"])
    for bad in (spark.createDataFrame([(1, "a"), (1, "b")], schema), spark.createDataFrame([(None, "a")], schema),
                spark.createDataFrame([(1, "a")], "k int, v string"), spark.createDataFrame([("a", 1)], "v string, k long"),
                spark.createDataFrame([(1, "a", 1)], "k long, v string, w int")):
        with pytest.raises(InvalidTable):
            write_checked(bad, path, "t", schema, ["k"])
    assert spark.read.parquet(path).count() == 2


def test_lookup_of_covering_rows_by_day(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    spans = [("a", 0, 0, "x"), ("a", 1, 400, "y"), ("a", 500, 3000, "z"), ("b", -20, 5, "w")]
    history = spark.createDataFrame([(k, day(s), day(e), v) for k, s, e, v in spans], "k string, start_date date, end_date date, state string")
    points = [("a", n) for n in range(-2, 3005, 7)] + [("b", -20), ("b", 5), ("b", 6), ("c", 0), ("a", None), (None, 1)]
    rows = spark.createDataFrame([(k, n if n is None else day(n)) for k, n in points], "k string, at date")
    want = sorted(map(repr, ((k, next((v for h, s, e, v in spans if h == k and n is not None and s <= n <= e), None)) for k, n in points)))
    for width in (None, 1, 90, 10_000):
        got = covering_rows(rows, history, ["k"], "at", width=width).select("k", "state").collect()
        assert sorted(repr(tuple(r)) for r in got) == want


def test_bitmaps_merge_to_exact_counts(spark):
    ids = [(-1) ** i * i ** 5 for i in range(400)]
    first = spark.createDataFrame([(i, d) for d in range(3) for i in ids[d * 50:d * 50 + 150]] * 2 + [(None, 1)], "id long, day int")
    known = number_members(first, "id", slices=7)
    more = number_members(spark.createDataFrame([(i, 9) for i in ids], "id long, day int"), "id", known, slices=7)
    numbers = known.union(more)
    assert numbers.count() == 400 == numbers.select("number").distinct().count() and numbers.agg(F.min("number")).first()[0] > 0
    days = member_bitmaps(first.join(numbers, "id"), ["day"])
    assert {r["day"]: r["n"] for r in count_members(days, ["day"], "n").collect()} == {0: 150, 1: 150, 2: 150}
    total = merge_bitmaps(days.withColumn("all", F.lit(1)), ["all"])
    assert count_members(total, ["all"], "n").first()["n"] == 250


def test_triangles_against_all_triples(spark):
    links = {(a, b) for a in range(30) for b in range(a) if (a * b + a + b) % 3 == 0 or b == 0}
    got = triangle_counts(spark.createDataFrame([*links, *[(b, a) for a, b in links], (5, 5)], "a long, b long"), "a", "b").collect()
    linked = lambda x, y: (max(x, y), min(x, y)) in links
    for r in got:
        near = [x for x in range(30) if x != r["node"] and linked(x, r["node"])]
        assert r["n_links"] == len(near) and r["triangles"] == sum(linked(x, y) for x in near for y in near if x < y)
    assert len(got) == 30


@pytest.mark.parametrize("nodes", [150, 700])
def test_triangles_of_a_dense_graph_are_counted_without_listing_its_wedges(spark, nodes, monkeypatch):
    monkeypatch.setattr(graph, "_triangles_by_wedge", None)  # would write a row for each pair of a node's links
    linked = np.triu(np.random.default_rng(nodes).random((nodes, nodes)) < 0.6, 1)
    linked[nodes // 2:nodes // 2 + 20] = False
    links = spark.createDataFrame(pd.DataFrame(np.argwhere(linked) * 7 - 900, columns=["a", "b"]))
    got = graph.triangle_counts(links, "a", "b", block_nodes=64).toPandas().sort_values("node")
    both = (linked | linked.T).astype(int)
    want = ((both @ both) * both).sum(1) // 2
    assert got["node"].tolist() == (np.flatnonzero(both.any(1)) * 7 - 900).tolist()
    assert got["n_links"].tolist() == both.sum(1)[both.any(1)].tolist() and got["triangles"].tolist() == want[both.any(1)].tolist()


def test_late_visitors_are_added_to_a_day_without_rewriting_it(spark, scratch_dir):
    at = lambda day, hour=0: dt.datetime(2023, 1, day, hour)
    hits = lambda rows: spark.createDataFrame(rows, "host string, user_id long, event_time timestamp_ntz")
    january = hits([("a", u, at(d)) for d in (2, 3) for u in range(d * 100, d * 100 + 150)] + [("b", 200, at(2)), (None, 1, at(2)), ("b", None, at(2))])
    late = hits([("a", u, at(2, 5)) for u in range(340, 360)] + [("a", -7, at(4)), ("b", 200, at(2))])
    parts = lambda: set(glob.glob(f"{scratch_dir}/host_visitor_days/event_date=*/**/*.parquet", recursive=True))
    deliveries.add_visitors(spark, scratch_dir, january, "first")
    before = parts()
    deliveries.add_visitors(spark, scratch_dir, late, "second")
    deliveries.add_visitors(spark, scratch_dir, late, "second")
    assert before and before < parts()
    days = merge_bitmaps(deliveries.hit_days(spark, f"{scratch_dir}/host_visitor_days", dt.date(2023, 1, 1), dt.date(2023, 1, 31)),
                         ["host", "event_date"])
    got = {(r["host"], r["event_date"].day): r["n"] for r in count_members(days, ["host", "event_date"], "n").collect()}
    assert got == {("a", 2): 160, ("a", 3): 150, ("a", 4): 1, ("b", 2): 1}


def test_days_of_a_small_delivery_are_picked_out_without_shuffling_the_others(spark, scratch_dir, monkeypatch):
    hits = lambda users, day: spark.range(users).select(F.lit("a").alias("host"), F.xxhash64("id").alias("user_id"), F.lit(1).alias("device_id"),
                                                        F.lit(f"2023-01-{day} 09:00:00").cast("timestamp_ntz").alias("event_time"))
    first, last = dt.date(2023, 1, 1), dt.date(2023, 1, 31)
    plans, store = {}, deliveries.stored
    monkeypatch.setattr(deliveries, "stored", lambda df, name: (plans.update({name: plan_of(df)}), store(df, name))[1])
    deliveries.store_hit_days(spark, hits(30_000, "10"), f"{scratch_dir}/days", "first")
    deliveries.store_hit_days(spark, hits(5, "11"), f"{scratch_dir}/days", "second")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        deliveries.advance_arrays(spark, f"{scratch_dir}/arrays", deliveries.hit_days(spark, f"{scratch_dir}/days", first, last),
                                  "second", first, last, last)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["host_days"] and "SortMergeJoin" not in plans["host_days"]
    row = web.read_month_arrays(spark, f"{scratch_dir}/arrays").first()
    assert row["unique_visitors"] == [0] * 10 + [5] + [0] * 20 == row["hit_array"]
