"""Date lists, bitmaps and monthly arrays on small hand-made cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from source_data import write_source
from test_plans import plan_of
from sparkdim.operators.activity import (active_counts, cohort_retention, datelist_bitmap,
                                         longest_streaks, sessionize, sessions)
from sparkdim.plans import web

D = dt.date


def ts(day, h=10, m=0):
    return dt.datetime(2023, 1, day, h, m)


@pytest.fixture()
def source(spark, scratch_dir):
    # Two users (1, 2), devices 1 (Chrome) and 2 (Firefox), hosts a and b.
    hits = [
        dict(url="/", user_id=1, device_id=1, host="a", event_time=ts(1)),
        dict(url="/", user_id=1, device_id=1, host="a", event_time=ts(1)),   # exact copy
        dict(url="/", user_id=None, device_id=1, host="a", event_time=ts(1)),  # anonymous
        dict(url="/", user_id=1, device_id=2, host="b", event_time=ts(3)),
        dict(url="/", user_id=1, device_id=1, host="a", event_time=ts(3)),
        dict(url="/", user_id=2, device_id=1, host=None, event_time=ts(3)),  # no host
        dict(url="/", user_id=3, device_id=99, host="a", event_time=dt.datetime(1970, 1, 1)),
    ]
    devices = [dict(device_id=1, browser_type="Chrome"), dict(device_id=1, browser_type="Chrome"),
               dict(device_id=2, browser_type="Firefox")]
    return write_source(spark, scratch_dir + "/src", {"web_events": hits, "devices": devices})


def by_date(df, key_cols, dates_col, day):
    return {tuple(r[k] for k in key_cols): [d.day for d in r[dates_col]]
            for r in df.where(F.col("date") == F.lit(day)).collect()}


def test_host_date_lists(spark, source):
    snaps = web.host_cumulated_backfill(spark, source)
    assert snaps.where(F.col("date") <= D(2023, 1, 3)).count() == 4
    assert by_date(snaps, ["host"], "host_activity_datelist", D(2023, 1, 3)) == {
        ("a",): [1, 3], ("b",): [3]}
    step = web.host_cumulated_step(spark, source, day=D(2023, 1, 3))
    assert {r.host: [d.day for d in r.host_activity_datelist] for r in step.collect()} == {
        "a": [1, 3], "b": [3]}


def test_user_device_date_lists(spark, source):
    snaps = web.user_devices_cumulated_backfill(spark, source)
    assert snaps.where(F.col("date") <= D(2023, 1, 3)).count() == 5
    assert by_date(snaps, ["user_id", "browser_type"], "device_activity_datelist",
                   D(2023, 1, 3)) == {(1, "Chrome"): [1, 3], (1, "Firefox"): [3], (2, "Chrome"): [3]}
    deduped = {(r.user_id, r.browser_type, r.event_date.day): r.num_events
               for r in web.user_devices_deduped(spark, source).collect()}
    assert deduped == {(1, "Chrome", 1): 2, (1, "Firefox", 3): 1, (1, "Chrome", 3): 1,
                       (2, "Chrome", 3): 1}


def test_monthly_arrays(spark, source):
    month = web.host_activity_reduced_month(spark, source, through=D(2023, 1, 3))
    got = {r.host: (r.hit_array, r.unique_visitors) for r in month.collect()}
    assert got == {"a": ([3, 0, 1], [1, 0, 1]), "b": ([0, 0, 1], [0, 0, 1])}
    full = {r.host: r.hit_array for r in web.host_activity_reduced_step(spark, source).collect()}
    assert full["a"][:3] == [3, 0, 1] and len(full["a"]) == 31 and sum(full["a"]) == 4


@pytest.mark.parametrize("ages,default,as_written", [
    ([0], (0x80000000, True, True), (0x00000000, False, False)),
    ([1], (0x40000000, True, True), (0x80000000, True, True)),
    ([7], (0x01000000, False, True), (0x02000000, True, True)),
    ([0, 1, 30], (0xC0000002, True, True), (0x80000004, True, True)),
])
def test_bitmap_alignments(spark, ages, default, as_written):
    as_of = D(2023, 1, 31)
    dates = [as_of - dt.timedelta(days=a) for a in ages]
    snap = spark.createDataFrame([(1, dates)], "k int, dates array<date>")
    for top_bit_age, want in [(0, default), (1, as_written)]:
        r = datelist_bitmap(snap, "dates", as_of, D(2023, 1, 1), top_bit_age).first()
        assert (r.days_active, r.dim_is_weekly_active, r.dim_is_monthly_active) == want
        assert r.days_active_bits == format(want[0], "032b")


def test_bit_count_equals_list_length(spark):
    import random
    rnd = random.Random(7)
    as_of = D(2023, 1, 31)
    rows = [(i, sorted({as_of - dt.timedelta(days=rnd.randrange(31))
                        for _ in range(rnd.randrange(1, 20))})) for i in range(50)]
    snap = spark.createDataFrame(rows, "k int, dates array<date>")
    out = datelist_bitmap(snap, "dates", as_of, D(2023, 1, 1))
    for r, (_, dates) in zip(out.orderBy("k").collect(), rows):
        assert r.days_active_bits.count("1") == len(dates)


def test_active_counts_streaks_retention(spark):
    rows = [(1, 1), (1, 2), (1, 3), (1, 10), (2, 2), (2, 9), (3, 31)]
    a = spark.createDataFrame([(u, D(2023, 1, d)) for u, d in rows], "user_id int, d date")
    counts = {r.d.day: (r.dau, r.wau, r.mau) for r in active_counts(
        a, "user_id", "d", D(2023, 1, 1), D(2023, 1, 31), {"dau": 1, "wau": 7, "mau": 30}).collect()}
    def brute(day):
        def users(lo):
            return len({u for u, d in rows if lo <= d <= day})
        return users(day), users(day - 6), users(day - 29)
    assert counts == {day: brute(day) for day in range(1, 32)}
    streaks = {r.user_id: (r.active_days, r.longest_streak, r.streak_start.day)
               for r in longest_streaks(a, "user_id", "d").collect()}
    assert streaks == {1: (4, 3, 1), 2: (2, 1, 2), 3: (1, 1, 31)}
    ret = {(r.first_day.day, r.day_n): (r.cohort_size, r.retained)
           for r in cohort_retention(a, "user_id", "d", D(2023, 1, 31)).collect()}
    assert ret[(1, 0)] == (1, 1) and ret[(1, 9)] == (1, 1) and ret[(1, 8)] == (1, 0)
    assert ret[(2, 7)] == (1, 1) and ret[(31, 0)] == (1, 1) and (31, 1) not in ret
    assert len(ret) == 31 + 30 + 1


def test_sessions_against_brute_force(spark):
    import random
    rnd = random.Random(3)
    base = dt.datetime(2023, 1, 5)
    rows = []
    for user in range(4):
        t = base
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 59, 61, 200]))
            rows.append((user, t, rnd.choice(["h1", "h2"])))
    rows.append(rows[10])  # a repeated hit at the same time
    df = spark.createDataFrame(rows, "user_id int, event_time timestamp_ntz, host string")
    got = sorted((r.user_id, r.session_start) for r in
                 sessionize(df, "user_id", "event_time", 30).select("user_id", "session_start")
                 .distinct().collect())
    want = []
    for user in range(4):
        times = sorted(t for u, t, _ in rows if u == user)
        for i, t in enumerate(times):
            if i == 0 or t - times[i - 1] > dt.timedelta(minutes=30):
                want.append((user, t))
    assert got == sorted(want)

    summary = sorted((r.user_id, r.session_start, r.hits) for r in
                     sessions(df, "user_id", "event_time", "host", 30, distinct=True).collect())
    counted = []
    for user in range(4):
        times = sorted({(t, hst) for u, t, hst in rows if u == user})
        start, n = None, 0
        for i, (t, _) in enumerate(times):
            if i == 0 or t - times[i - 1][0] > dt.timedelta(minutes=30):
                if start is not None:
                    counted.append((user, start, n))
                start, n = t, 0
            n += 1
        counted.append((user, start, n))
    assert summary == sorted(counted)


def test_daily_run_keeps_devices_off_the_driver(spark, scratch_dir, monkeypatch):
    hits = [{"host": "a", "user_id": i, "device_id": i % 3, "url": "/", "event_time": dt.datetime(2023, 1, 1 + i % 2, 9)} for i in range(8)]
    source = write_source(spark, f"{scratch_dir}/source", {
        "web_events": hits, "devices": [{"device_id": i, "browser_type": f"b{i}"} for i in (0, 1, 1)]})
    plans, append = [], web.append_day
    monkeypatch.setattr(web, "append_day", lambda table, today, *more: plans.append(plan_of(today)) or append(table, today, *more))
    web.run_activity_days(spark, source, f"{scratch_dir}/tables", last=dt.date(2023, 1, 2))
    assert len(plans) == 4 and not any("Broadcast" in plan for plan in plans)
    rows = web.user_device_table(spark, f"{scratch_dir}/tables/user_devices_cumulated").read(dt.date(2023, 1, 2)).collect()
    assert sorted((r["user_id"], r["browser_type"]) for r in rows) == [(0, "b0"), (1, "b1"), (3, "b0"), (4, "b1"), (6, "b0"), (7, "b1")]
