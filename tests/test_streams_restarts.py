"""Streams over several batches and restarts, and resumable batch loops."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from source_data import data_root
from oracle import assert_same_rows, duck, rows_of_spark
from sparkdim.plans import actors, players, web
from sparkdim.streaming import web_streams as streams
from sparkdim.streaming import web_streams_sql as streams_sql


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def split_hits(src: str, dest: str, parts: int, first: int | None = None) -> None:
    """Copy web_events into ``parts`` files in row order (optionally only the first few)."""
    table = pq.read_table(os.path.join(src, "web_events.parquet"))
    folder = os.path.join(dest, "web_events.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


STREAMS = [
    (streams.run_host_hits_stream, "host_hits", "HOST_HITS_STREAM"),
    (streams.run_host_cumulated_stream, "host_dates", "HOST_CUMULATED_STREAM"),
    (streams.run_host_reduced_stream, "host_activity_reduced", "HOST_ACTIVITY_REDUCED_STREAM"),
]


def _final(spark, name, path):
    t = spark.read.parquet(path)
    if name == "host_hits":
        start = F.col("event_date").cast("date").cast("timestamp_ntz")
        return t.select("host", start, start + F.expr("INTERVAL 1 DAY"), "hits", "visitors")
    if name == "host_dates":
        return t.select("host", "host_activity_datelist", F.lit(dt.date(2023, 1, 31)))
    return t.select(F.col("month").cast("date"), "host", "hit_array", "unique_visitors")


@pytest.mark.parametrize("run,name,sql", STREAMS, ids=[s[1] for s in STREAMS])
def test_stream_batches_and_restart(spark, small, scratch_dir, run, name, sql):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, name)
    ckpt = os.path.join(scratch_dir, "ckpt")
    split_hits(small, src, parts=5, first=2)
    stream = lambda: streams.read_raw_stream(spark, src, "web_events", max_files_per_trigger=1)
    run(spark, stream(), out, ckpt)             # first two files, then the job stops
    split_hits(small, src, parts=5)
    run(spark, stream(), out, ckpt)             # restart from the checkpoint
    con = duck(small)
    assert_same_rows(_final(spark, name, out), con, getattr(streams_sql, sql))


def test_dedupe_stream_split_copies(spark, small, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_hits(small, src, parts=7)
    out = streams.web_events_dedupe_stream(spark, src, warehouse=scratch_dir + "/wh",
                                           max_files_per_trigger=1)
    assert_same_rows(out, duck(small), streams_sql.WEB_EVENTS_DEDUPE_STREAM)


def test_dedupe_stream_copies_far_apart(spark, small, scratch_dir):
    """Copies several files apart, split by an empty file, or in a later run are stored once, also by a replayed batch."""
    src, wh = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "wh")
    folder = os.path.join(src, "web_events.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(small, "web_events.parquet")).slice(0, 60)
    undated = table.slice(0, 5).set_column(table.schema.get_field_index("event_time"), table.schema.field("event_time"),
                                           pa.nulls(5, table.schema.field("event_time").type))
    a, b, c = pa.concat_tables([table.slice(0, 20), undated]), table.slice(20, 20), table.slice(40)
    files = [a.slice(0, 0), a, a.slice(0, 0), b, c.slice(0, 9), pa.concat_tables([a, b]), c]

    def deliver(first: int, end: int) -> list:
        for i in range(first, end):
            path = os.path.join(folder, f"part-{i}.parquet")
            pq.write_table(files[i], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        return rows_of_spark(streams.web_events_dedupe_stream(spark, src, warehouse=wh, max_files_per_trigger=1))

    deliver(0, 5)
    got = deliver(5, 7)
    commits = os.path.join(wh, "_checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):     # as if the job had stopped between the last batch's write and its commit
        os.remove(os.path.join(commits, name))
    assert sorted(map(repr, deliver(7, 7))) == sorted(map(repr, got))
    assert len(got) == len(set(map(repr, got))) == pa.concat_tables([a, b, c]).group_by(table.column_names).aggregate([]).num_rows


def test_sessions_stream_batches(spark, small, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    split_hits(small, src, parts=4)
    out = streams.user_sessions_stream(spark, src, warehouse=scratch_dir + "/wh",
                                       max_files_per_trigger=1)
    assert_same_rows(out, duck(small), streams_sql.USER_SESSIONS_STREAM)


def test_sessions_stream_stores_hits_as_they_are_read(spark, small, scratch_dir):
    """A batch's hits are dealt out once, to find sessions, and not to be stored."""
    src, wh = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "wh")
    split_hits(small, src, parts=3)
    streams.user_sessions_stream(spark, src, warehouse=wh)
    stored = [pq.read_table(os.path.join(wh, "_hits", "batch_id=0", f)).column("event_time").to_pylist()
              for f in os.listdir(os.path.join(wh, "_hits", "batch_id=0")) if f.endswith(".parquet")]
    assert len(stored) == 3 and all(stored)


@pytest.mark.parametrize("stops", [[1975], [1970, 2000, 2021]])
def test_actors_restart_equals_one_pass(spark, small, scratch_dir, stops):
    path = os.path.join(scratch_dir, "actors")
    for stop in stops:
        actors.run_actors_yearly(spark, small, path, stop_after=stop)
    actors.run_actors_yearly(spark, small, path)
    actors.run_actors_yearly(spark, small, path)          # a finished run changes nothing
    got = actors.read_actors(spark, path)
    want = actors.actors_snapshots(actors.credits(spark, small))
    assert sorted(map(repr, rows_of_spark(got))) == sorted(map(repr, rows_of_spark(want)))


def test_year_written_twice_leaves_one_copy(spark, small, scratch_dir):
    path = os.path.join(scratch_dir, "players")
    players.build_players(spark, small, path, 1996, 2001)
    prev = players.read_players(spark, path).where(F.col("current_season") == 2000)
    step = players.players_season_step(prev, players.seasons(spark, small), 2001)
    from sparkdim.sources.store import write_partitions
    write_partitions(step, path, "current_season")
    write_partitions(step, path, "current_season")
    t = players.read_players(spark, path)
    assert t.count() == t.select("player_name", "current_season").distinct().count()
    assert t.where(F.col("current_season") == 2001).count() == step.count()


def test_daily_run_resumes_and_equals_backfills(spark, small, scratch_dir):
    root = os.path.join(scratch_dir, "daily")
    first, last = dt.date(2023, 1, 1), dt.date(2023, 1, 6)
    web.run_activity_days(spark, small, root, first, last, stop_after=dt.date(2023, 1, 2))
    web.run_activity_days(spark, small, root, first, last, stop_after=dt.date(2023, 1, 4))
    web.run_activity_days(spark, small, root, first, last)
    hosts = web.read_dated(spark, root + "/host_cumulated")
    want_hosts = web.host_snapshots(web.host_days(web.hits(spark, small)), first, last)
    assert sorted(map(repr, rows_of_spark(hosts.select("host", "host_activity_datelist", "date")))) \
        == sorted(map(repr, rows_of_spark(want_hosts)))
    users = web.read_dated(spark, root + "/user_devices_cumulated")
    want_users = web.user_device_snapshots(web.user_device_days(spark, small), first, last)
    assert sorted(map(repr, rows_of_spark(users.select(
        "user_id", "browser_type", "device_activity_datelist", "date")))) \
        == sorted(map(repr, rows_of_spark(want_users)))
    arrays = web.read_month_arrays(spark, root + "/host_activity_reduced")
    want_arrays = web.month_arrays(spark, small, last)
    assert sorted(map(repr, rows_of_spark(arrays))) == sorted(map(repr, rows_of_spark(want_arrays)))
    # Rerunning a finished day through its step leaves the table unchanged.
    web.host_reduced_step(spark, small, root + "/host_activity_reduced", last)
    again = web.read_month_arrays(spark, root + "/host_activity_reduced")
    assert sorted(map(repr, rows_of_spark(again))) == sorted(map(repr, rows_of_spark(want_arrays)))


def test_fact_merge_twice_equals_full_load(spark, small, scratch_dir):
    from sparkdim.plans import games
    got = games.fact_game_details_merge(spark, small, warehouse=scratch_dir + "/wh")
    want = games.fact(spark, small).select(*got.columns)
    assert sorted(map(repr, rows_of_spark(got))) == sorted(map(repr, rows_of_spark(want)))


def test_interrupted_partition_replace_is_recovered(spark, scratch_dir):
    from sparkdim.sources import store
    path = os.path.join(scratch_dir, "t")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "k int, v string, p int")
    store.write_partitions(base, path, "p")
    # Stage a replacement of partition p=1 and stop before applying it, as a crash would.
    stage_id = "interrupted"
    new_rows = spark.createDataFrame([(1, "A", 1)], "k int, v string, p int")
    new_rows.write.parquet(os.path.join(path + "_staging", stage_id))
    store.ProgressLog(spark, path + "_staging_log").mark_done(f"staged-{stage_id}")
    store.recover_partitions(spark, path, "p")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "A", 1), (3, "c", 2)]
    # A normal replace applies at once and leaves no pending stage behind.
    store.replace_partitions(spark, spark.createDataFrame([(4, "d", 2)], "k int, v string, p int"),
                             path, "p")
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "A", 1), (4, "d", 2)]
    log = store.ProgressLog(spark, path + "_staging_log").done()
    staged = {e[len("staged-"):] for e in log if e.startswith("staged-")}
    applied = {e[len("applied-"):] for e in log if e.startswith("applied-")}
    assert staged == applied
