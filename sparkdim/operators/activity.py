"""Activity tables: date lists, bit masks, monthly metric arrays and user activity.

Raw hits are reduced early: every operator first aggregates to one row per
(key, day) with partial aggregation before the shuffle, so a key that owns a
large share of all hits (a crawler, a popular host) costs one row per day
after the map side instead of one row per hit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdim.functions.expressions import age_bitmap, any_bits, bits_string, weighted_bitmap


def day_range(ts: str, first: dt.date, last: dt.date) -> Column:
    """Rows whose timestamp falls on a calendar day in ``[first, last]``.

    Written as a half-open timestamp range so the scan can skip row groups.
    """
    # Bounds are cast from text so they mean wall-clock midnights whatever the
    # session time zone.
    lo = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def daily_activity(events: DataFrame, keys: Sequence[str], ts: str = "event_time",
                   lookup: DataFrame | None = None, on: str | None = None,
                   day: str = "event_date", count: str = "num_events") -> DataFrame:
    """One row per (keys, day) with its number of hits.

    With ``lookup``, each hit is first reduced to (its own keys, ``on``, day)
    and only then joined to the lookup on ``on``, so the join sees one row
    per key-day instead of one per hit.  Rows with a NULL key are dropped.
    """
    keys = list(keys)
    if lookup is None:
        ev = events
        for k in keys:
            ev = ev.where(F.col(k).isNotNull())
        return ev.groupBy(*keys, F.to_date(ts).alias(day)).agg(F.count(F.lit(1)).alias(count))
    own = [k for k in keys if k in events.columns]
    pre = events.where(F.col(on).isNotNull())
    for k in own:
        pre = pre.where(F.col(k).isNotNull())
    pre = pre.groupBy(*own, on, F.to_date(ts).alias(day)).agg(F.count(F.lit(1)).alias("__n"))
    joined = pre.join(lookup, on, "inner")
    for k in keys:
        joined = joined.where(F.col(k).isNotNull())
    return joined.groupBy(*keys, day).agg(F.sum("__n").cast("bigint").alias(count))


def datelist_snapshots(active: DataFrame, keys: Sequence[str], day: str,
                       start: dt.date, end: dt.date, emit_from: dt.date | None = None,
                       dates: str = "dates", snapshot: str = "date") -> DataFrame:
    """Daily snapshots of each key's active dates, for snapshot days in ``[emit_from, end]``.

    ``active`` holds (keys, day) rows; days outside ``[start, end]`` are
    ignored.  Each key appears from its first active day on, with the sorted
    distinct active days up to the snapshot day.  The per-key set is bounded
    by the number of days in the range.
    """
    keys = list(keys)
    a = active.where(F.col(day).between(F.lit(start), F.lit(end)))
    per_key = a.groupBy(*keys).agg(F.sort_array(F.collect_set(day)).alias("__days"))
    first = F.col("__days")[0]
    if emit_from is not None:
        first = F.greatest(first, F.lit(emit_from))
    snaps = per_key.withColumn(snapshot, F.explode(F.sequence(first, F.lit(end))))
    return snaps.select(*keys, F.filter("__days", lambda d: d <= F.col(snapshot)).alias(dates),
                        snapshot)


def datelist_step(prev: DataFrame, today_keys: DataFrame, keys: Sequence[str],
                  day: dt.date, dates: str = "dates", snapshot: str = "date") -> DataFrame:
    """Roll date lists forward to ``day``: append it for keys active that day.

    ``prev`` is the snapshot of the day before; ``today_keys`` the distinct
    keys active on ``day``.  The join is on all key columns.
    """
    keys = list(keys)
    t = today_keys.select(*keys).distinct().withColumn("__today", F.lit(True))
    j = prev.select(*keys, dates).join(t, keys, "full")
    empty = F.array().cast("array<date>")
    today = F.when(F.col("__today"), F.array(F.lit(day))).otherwise(empty)
    return j.select(*keys, F.concat(F.coalesce(F.col(dates), empty), today).alias(dates),
                    F.lit(day).alias(snapshot))


def datelist_extend(prev: DataFrame, active: DataFrame, keys: Sequence[str], day: str, first: dt.date, last: dt.date,
                    dates: str = "dates", snapshot: str = "date") -> DataFrame:
    """Roll date lists forward over every day of ``[first, last]`` in one pass.

    ``prev`` is the snapshot of the day before ``first``, empty at the start
    of a table; ``active`` holds (keys, day) rows, and other days are ignored.
    The same rows come out as from :func:`datelist_step` day by day.
    """
    keys = list(keys)
    new = active.where(F.col(day).between(F.lit(first), F.lit(last))).groupBy(*keys).agg(
        F.sort_array(F.collect_set(day)).alias("__new"))
    j = prev.select(*keys, dates).join(new, keys, "full")
    start = F.when(F.col(dates).isNull(), F.col("__new")[0]).otherwise(F.lit(first))
    snaps = j.withColumn(snapshot, F.explode(F.sequence(start, F.lit(last))))
    empty = F.array().cast("array<date>")
    so_far = F.filter(F.coalesce("__new", empty), lambda d: d <= F.col(snapshot))
    return snaps.select(*keys, F.concat(F.coalesce(dates, empty), so_far).alias(dates), snapshot)


def late_days(latest: DataFrame, active: DataFrame, keys: Sequence[str], day: str, dates: str = "dates") -> DataFrame:
    """Active days that the latest snapshot lacks: (keys, late, first_stored), one row per key with any.

    ``late`` is sorted; ``first_stored`` is the first day of the stored list,
    NULL for a key that isn't stored.
    """
    keys = list(keys)
    found = active.groupBy(*keys).agg(F.collect_set(day).alias("__found"))
    j = found.join(latest.select(*keys, dates), keys, "left")
    late = F.sort_array(F.array_except("__found", F.coalesce(dates, F.array().cast("array<date>"))))
    return j.select(*keys, late.alias("late"), F.get(dates, F.lit(0)).alias("first_stored")).where(F.size("late") > 0)


def datelist_corrected(snapshots: DataFrame, late: DataFrame, keys: Sequence[str], last: dt.date,
                       dates: str = "dates", snapshot: str = "date") -> DataFrame:
    """Stored snapshots with late days put into the lists that they belong to.

    ``late`` comes from :func:`late_days` and is joined by key alone, so
    ``snapshots`` needn't move if it is stored in buckets by key.  A key whose
    first day moves forward also gets the snapshots that it lacked, up to
    ``last``, the day of the latest one.
    """
    keys = list(keys)
    by = lambda d: d <= F.col(snapshot)
    kept = snapshots.select(*keys, dates, snapshot).join(late.select(*keys, "late"), keys, "left")
    kept = kept.select(*keys, F.when(F.col("late").isNull(), F.col(dates)).otherwise(
        F.sort_array(F.concat(dates, F.filter("late", by)))).alias(dates), snapshot)
    until = F.coalesce(F.date_sub("first_stored", 1), F.lit(last))
    new = late.where(F.col("late")[0] <= until).withColumn(snapshot, F.explode(F.sequence(F.col("late")[0], until)))
    return kept.unionByName(new.select(*keys, F.filter("late", by).alias(dates), snapshot))


def datelist_bitmap(snapshot: DataFrame, dates: str, as_of: dt.date, start: dt.date,
                    top_bit_age: int = 0) -> DataFrame:
    """Add a 32-bit activity mask, newest day leftmost, and its flags.

    Dates in ``[start, as_of]`` of age ``a`` set bit ``31 - a + top_bit_age``;
    with ``top_bit_age=1`` the as-of day itself falls off the mask.  Adds
    ``days_active`` (bigint below 2**32), ``days_active_bits`` (32 characters),
    ``dim_is_monthly_active`` and ``dim_is_weekly_active`` (top 7 bits).
    """
    in_window = F.filter(dates, lambda d: (d >= F.lit(start)) & (d <= F.lit(as_of)))
    if top_bit_age == 0:
        mask = age_bitmap(in_window, F.lit(as_of))
    else:
        mask = weighted_bitmap(in_window, F.lit(as_of), exponent_base=31 + top_bit_age)
    out = snapshot.withColumn("days_active", mask)
    return out.select(
        *[c for c in snapshot.columns if c != dates],
        "days_active",
        bits_string(F.col("days_active")).alias("days_active_bits"),
        (F.col("days_active") != F.lit(0)).alias("dim_is_monthly_active"),
        any_bits(F.col("days_active"), 0xFE000000).alias("dim_is_weekly_active"),
    )


def metric_arrays_month(daily: DataFrame, keys: Sequence[str], day: str,
                        month: dt.date, through: dt.date, metrics: Sequence[str]) -> DataFrame:
    """Per key, one array per metric with element d = the metric on day d of the month.

    ``daily`` holds one row per (keys, day) with the metric columns; idle
    days are 0.  Arrays run from day 1 to ``through``.
    """
    keys = list(keys)
    n = through.day
    d = daily.where(F.col(day).between(F.lit(month), F.lit(through)))
    per_key = d.groupBy(*keys).agg(*[
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day), F.col(m)))).alias(m)
        for m in metrics])
    def dense(m: str) -> Column:
        by_day = F.col(m)
        return F.transform(F.sequence(F.lit(1), F.lit(n)),
                           lambda i: F.coalesce(F.try_element_at(by_day, i),
                                                F.lit(0)).cast("bigint"))

    return per_key.select(F.lit(month).alias("month"), *keys,
                          *[dense(m).alias(m) for m in metrics])


def metric_arrays_step(prev: DataFrame, today: DataFrame, keys: Sequence[str],
                       day: dt.date, metrics: Sequence[str]) -> DataFrame:
    """Write one day's metrics into the month's arrays at position day-of-month.

    ``prev`` holds the month's stored rows (any length); ``today`` one row per
    key with the day's metrics.  Idle keys get 0, new keys are padded with
    zeros, and rewriting the same day gives the same arrays.
    """
    keys = list(keys)
    pos = day.day
    t = today.select(*keys, *[F.col(m).alias(f"__t_{m}") for m in metrics])
    j = prev.drop("month").join(t, keys, "full")

    def merged(m: str) -> Column:
        old = F.coalesce(F.col(m), F.array().cast("array<bigint>"))
        length = F.greatest(F.size(old), F.lit(pos))
        return F.transform(
            F.sequence(F.lit(1), length),
            lambda i: F.when(i == F.lit(pos), F.coalesce(F.col(f"__t_{m}"), F.lit(0)).cast("bigint"))
                       .otherwise(F.coalesce(F.try_element_at(old, i), F.lit(0).cast("bigint"))))

    return j.select(F.lit(day.replace(day=1)).alias("month"), *keys,
                    *[merged(m).alias(m) for m in metrics])


def metric_arrays_patch(prev: DataFrame, daily: DataFrame, keys: Sequence[str], day: str, month: dt.date, length: int,
                        metrics: Sequence[str]) -> DataFrame:
    """Write any days' metrics of one month into its arrays, which become ``length`` long.

    ``prev`` holds the month's stored rows; ``daily`` one row per (keys, day)
    with the metrics as they now are.  All other days keep their values, days
    never written are 0, and writing the same days again changes nothing.
    """
    keys = list(keys)
    new = daily.groupBy(*keys).agg(*[
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day), F.col(m)))).alias(f"__t_{m}") for m in metrics])
    j = prev.select(*keys, *metrics).join(new, keys, "full")

    def merged(m: str) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.coalesce(
            F.try_element_at(F.col(f"__t_{m}"), i), F.try_element_at(F.col(m), i), F.lit(0)).cast("bigint"))

    return j.select(F.lit(month).alias("month"), *keys, *[merged(m).alias(m) for m in metrics])


def active_counts(active: DataFrame, user: str, day: str, first: dt.date, last: dt.date,
                  windows: dict[str, int]) -> DataFrame:
    """Distinct active users per day over trailing windows of days, exactly.

    For each (user, active day d) the user counts towards day D of a window
    of length L when d is its latest active day <= D and D - d < L.  Those
    D ranges are disjoint per user, so the distinct count becomes a sum of
    +1/-1 edges and a running total over the calendar, with no distinct
    aggregation and no expansion of rows by the window length.
    """
    a = active.select(user, day).distinct().where(F.col(day).between(F.lit(first), F.lit(last)))
    w = Window.partitionBy(user).orderBy(day)
    nxt = F.coalesce(F.lead(day).over(w), F.date_add(F.lit(last), 1))
    a = a.withColumn("__next", nxt)
    edges = []
    for name, length in windows.items():
        stop = F.least(F.col("__next"), F.date_add(F.col(day), length))
        edges.append(F.struct(F.col(day).alias("__d"), F.lit(name).alias("__m"),
                              F.lit(1).alias("__v")))
        edges.append(F.struct(stop.alias("__d"), F.lit(name).alias("__m"), F.lit(-1).alias("__v")))
    e = a.select(F.inline(F.array(*edges)))
    sums = e.groupBy("__d").pivot("__m", list(windows)).agg(F.sum("__v"))
    cal = active.sparkSession.range(0, (last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(day))
    j = cal.join(sums, cal[day] == sums["__d"], "left")
    running = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(day, *[F.coalesce(F.sum(F.coalesce(F.col(n), F.lit(0))).over(running),
                                      F.lit(0)).cast("bigint").alias(n) for n in windows])


GROWTH_STATES = ["new", "retained", "resurrected", "churned", "stale"]


def growth_states(active: DataFrame, user: str, day: str, first: dt.date, last: dt.date) -> DataFrame:
    """Users in each growth state on each day: (day, state, users), zeros included.

    An active user is new, retained from the day before, or resurrected; one
    seen earlier is churned on its first idle day and stale on further ones.
    An active day decides the states up to the user's next one, so each gives
    a few rows however long the user stays away: a stale period is one entry
    and one exit.
    """
    a = active.select(user, day).distinct().where(F.col(day).between(F.lit(first), F.lit(last)))
    w = Window.partitionBy(user).orderBy(day)
    a = a.select(day, F.lag(day).over(w).alias("__prev"), F.coalesce(F.lead(day).over(w), F.date_add(F.lit(last), 1)).alias("__next"))
    came = F.when(F.col("__prev").isNull(), F.lit("new")).when(
        F.datediff(day, "__prev") == 1, F.lit("retained")).otherwise(F.lit("resurrected"))
    away = F.datediff("__next", day)
    change = lambda at, state, by: F.struct(at.alias("__d"), state.alias("state"), F.lit(by).alias("__by"))
    changes = F.array(change(F.col(day), came, 1), F.when(away > 1, change(F.date_add(day, 1), F.lit("churned"), 1)),
                      F.when(away > 2, change(F.date_add(day, 2), F.lit("stale"), 1)),
                      F.when(away > 2, change(F.col("__next"), F.lit("stale"), -1)))
    sums = a.select(F.inline(F.filter(changes, lambda c: c.isNotNull()))).groupBy("__d", "state").agg(F.sum("__by").alias("__n"))
    grid = active.sparkSession.range(0, (last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(day), F.explode(F.array(*map(F.lit, GROWTH_STATES))).alias("state"))
    j = grid.join(sums.withColumnRenamed("__d", day), [day, "state"], "left").withColumn("__n", F.coalesce("__n", F.lit(0)))
    so_far = F.sum("__n").over(Window.partitionBy("state").orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select(day, "state", F.when(F.col("state") == "stale", so_far).otherwise(F.col("__n")).cast("bigint").alias("users"))


def longest_streaks(active: DataFrame, user: str, day: str) -> DataFrame:
    """Each user's active-day count, longest run of consecutive days and its first day."""
    a = active.select(user, day).distinct()
    w = Window.partitionBy(user).orderBy(day)
    a = a.withColumn("__grp", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    runs = a.groupBy(user, "__grp").agg(F.count(F.lit(1)).alias("__len"), F.min(day).alias("__start"))
    best = runs.groupBy(user).agg(
        F.sum("__len").cast("int").alias("active_days"),
        F.min(F.struct((-F.col("__len")).alias("neg"), F.col("__start").alias("s"))).alias("__best"))
    return best.select(user, "active_days", (-F.col("__best.neg")).cast("int").alias("longest_streak"),
                       F.col("__best.s").alias("streak_start"))


def cohort_retention(active: DataFrame, user: str, day: str, last: dt.date) -> DataFrame:
    """Users of each first-day cohort active n days later, for every n up to ``last``."""
    a = active.select(user, day).distinct()
    a = a.withColumn("__first", F.min(day).over(Window.partitionBy(user)))
    counts = a.groupBy("__first", F.datediff(day, "__first").alias("day_n")).agg(
        F.count(F.lit(1)).alias("retained"))
    sizes = counts.where(F.col("day_n") == 0).select("__first", F.col("retained").alias("cohort_size"))
    grid = sizes.select("__first", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(last), "__first"))).alias("day_n"))
    out = grid.join(counts, ["__first", "day_n"], "left")
    return out.select(F.col("__first").alias("first_day"), F.col("day_n").cast("int").alias("day_n"),
                      F.col("cohort_size").cast("bigint").alias("cohort_size"),
                      F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"))


def sessionize(hits: DataFrame, user: str, ts: str, gap_minutes: int = 30,
               bucket_minutes: int = 60, distinct: bool = False) -> DataFrame:
    """Add ``session_start`` to each hit: a gap over ``gap_minutes`` starts a session.

    Hits are ordered within (user, time bucket) windows, and only a small
    per-bucket summary is ordered per user to link buckets, so a user with a
    very large share of all hits is spread over many tasks instead of one.
    With ``distinct``, exact repeated hits are dropped inside the same
    (user, bucket) partitioning, so deduplication costs no extra shuffle.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    minute_of_day = F.hour(ts) * F.lit(60) + F.minute(ts)
    per_day = 1440 // bucket_minutes
    h = hits.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
    h = h.withColumn("__b", F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("bigint")
                     * F.lit(per_day) + F.floor(minute_of_day / F.lit(bucket_minutes)))
    h = h.repartition(user, "__b")
    if distinct:
        h = h.distinct()
    w_in = Window.partitionBy(user, "__b").orderBy(ts)
    h = h.withColumn("__gap_start", F.col(ts) > F.lag(ts).over(w_in) + gap)
    summary = h.groupBy(user, "__b").agg(
        F.min(ts).alias("__first"), F.max(ts).alias("__last"),
        F.max(F.when(F.col("__gap_start"), F.col(ts))).alias("__inner_last_start"))
    w_b = Window.partitionBy(user).orderBy("__b")
    prev_last = F.lag("__last").over(w_b)
    summary = summary.withColumn(
        "__first_starts", prev_last.isNull() | (F.col("__first") > prev_last + gap))
    summary = summary.withColumn(
        "__bucket_last_start",
        F.coalesce(F.col("__inner_last_start"),
                   F.when(F.col("__first_starts"), F.col("__first"))))
    carried = F.last("__bucket_last_start", ignorenulls=True).over(
        w_b.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn(
        "__entry_start", F.when(F.col("__first_starts"), F.col("__first")).otherwise(carried))
    j = h.join(summary.select(user, "__b", "__entry_start"), [user, "__b"], "inner")
    # A RANGE frame sees every hit at or before this time, so hits sharing a
    # timestamp get the same session whatever order they are read in.
    running = w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max(F.when(F.col("__gap_start"), F.col(ts))).over(running),
                       F.col("__entry_start"))
    return j.withColumn("session_start", start).drop("__b", "__gap_start", "__entry_start")


def array_period_sums(df: DataFrame, arrays: dict[str, str], period_days: int,
                      month: str) -> DataFrame:
    """Sum per-day metric arrays over consecutive periods of ``period_days`` days.

    ``arrays`` maps each array column to the name of its sum.  Works on each
    row alone (no shuffle): period ``w`` covers elements
    ``w * period_days + 1`` onwards.  Returns the other columns, plus
    ``period_start`` and one sum per array, one row per period the arrays reach.
    """
    first = next(iter(arrays))
    n_periods = F.ceil(F.size(first) / F.lit(period_days)).cast("int")

    def total(col: str, w: Column) -> Column:
        part = F.slice(col, w * F.lit(period_days) + F.lit(1), F.lit(period_days))
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    sums = F.transform(
        F.sequence(F.lit(0), n_periods - F.lit(1)),
        lambda w: F.struct(F.date_add(F.col(month), w * F.lit(period_days)).alias("period_start"),
                           *[total(col, w).alias(name) for col, name in arrays.items()]))
    keep = [c for c in df.columns if c not in arrays]
    return df.select(*keep, F.inline(sums))


def last_seen(rows: DataFrame, thing: str, ts: str, who: str) -> DataFrame:
    """For each (thing, time): who was last known with it until then, and when.

    Returns (thing, ts, unknown, last_ts, last_who): one row per distinct time
    of each thing, ``unknown`` if some row of that time names nobody.  Of
    several known at one time the smallest counts.  Rows are ordered within
    each day of a thing, and only the last one known per day is ordered over
    all days, so a thing with very many rows is spread over many tasks.
    """
    moments = rows.where(F.col(thing).isNotNull()).groupBy(thing, ts).agg(
        F.min(who).alias("__who"), F.max(F.col(who).isNull()).alias("unknown")).withColumn("__day", F.to_date(ts))
    known = F.when(F.col("__who").isNotNull(), F.struct(F.col(ts).alias("at"), F.col("__who").alias("who")))
    until_now = Window.partitionBy(thing, "__day").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(thing).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(thing, "__day").agg(F.max(known).alias("__last"))
    days = days.select(thing, "__day", F.max("__last").over(before).alias("__before"))
    found = moments.withColumn("__today", F.max(known).over(until_now)).join(days, [thing, "__day"])
    last = F.coalesce("__today", "__before")
    return found.select(thing, ts, "unknown", last["at"].alias("last_ts"), last["who"].alias("last_who"))


def sessions(hits: DataFrame, user: str, ts: str, group_distinct: str, gap_minutes: int = 30, bucket_minutes: int = 60,
             distinct: bool = False, extra: dict[str, tuple[Callable[[Column], Column], Column]] | None = None) -> DataFrame:
    """One row per session: a gap over ``gap_minutes`` between hits starts a session.

    Returns ``user``, ``session_start``, ``session_end``, ``hits`` and the
    number of distinct non-NULL ``group_distinct`` values (hosts, say).

    Hits are cut into (user, time bucket) partitions and reduced there to
    local sessions (one shuffle, one scan); local sessions are then linked
    across buckets by a window per user over that small table (a few rows
    per user and bucket at most), so a user holding a large share of all
    hits is spread over many tasks and nothing joins back to the hits.
    With ``distinct``, exact repeated hits count once.  ``extra`` adds columns,
    each given as an aggregate that may be applied to its own results, such as
    ``F.min``, and what it is applied to.
    """
    extra = extra or {}
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    minute_of_day = F.hour(ts) * F.lit(60) + F.minute(ts)
    per_day = 1440 // bucket_minutes
    h = hits.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
    h = h.withColumn("__b", F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("bigint")
                     * F.lit(per_day) + F.floor(minute_of_day / F.lit(bucket_minutes)))
    h = h.repartition(user, "__b")
    if distinct:
        h = h.distinct()
    w_in = Window.partitionBy(user, "__b").orderBy(ts)
    starts = F.coalesce((F.col(ts) > F.lag(ts).over(w_in) + gap).cast("int"), F.lit(1))
    h = h.withColumn("__local", F.sum(starts).over(
        w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = h.groupBy(user, "__b", "__local").agg(
        F.min(ts).alias("__first"), F.max(ts).alias("__last"),
        F.count(F.lit(1)).alias("__n"), F.collect_set(group_distinct).alias("__set"),
        *[of(value).alias(name) for name, (of, value) in extra.items()])
    w_u = Window.partitionBy(user).orderBy("__first", "__b")
    new = F.coalesce((F.col("__first") > F.lag("__last").over(w_u) + gap).cast("int"), F.lit(1))
    local = local.withColumn("__session", F.sum(new).over(
        w_u.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = local.groupBy(user, "__session").agg(
        F.min("__first").alias("session_start"), F.max("__last").alias("session_end"),
        F.sum("__n").alias("hits"),
        F.size(F.array_distinct(F.flatten(F.collect_list("__set")))).cast("bigint").alias("__k"),
        *[of(F.col(name)).alias(name) for name, (of, _) in extra.items()])
    return out.select(user, "session_start", "session_end", "hits", F.col("__k").alias("n_distinct"), *extra)
