"""Web activity jobs over ``web_events`` (hits) and ``devices``.

Hosts are compared as stored (case matters).  The month analysed is
January 2023; hits dated outside it (late or broken clocks) are ignored by
the jobs that say so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.operators.activity import (active_counts, array_period_sums, cohort_retention,
                                         datelist_bitmap, datelist_snapshots, datelist_step,
                                         daily_activity, day_range, growth_states, last_seen, longest_streaks,
                                         metric_arrays_month, metric_arrays_step, sessions)
from sparkdim.plans.common import Warehouse
from sparkdim.session import stored
from sparkdim.sources.bucketed import SnapshotTable
from sparkdim.sources.raw import read_raw
from sparkdim.sources.store import (ProgressLog, read_partition, read_table, recover_partitions,
                                    replace_partitions, replace_table, table_exists, write_partitions, write_periods)

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
USER_DEVICE_KEYS = ["user_id", "browser_type"]
HOST_METRICS = ["hit_array", "unique_visitors"]
HOST_DATES = T.StructType([T.StructField("host", T.StringType()),
                           T.StructField("host_activity_datelist", T.ArrayType(T.DateType())),
                           T.StructField("date", T.DateType())])
USER_DATES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("browser_type", T.StringType()),
                           T.StructField("device_activity_datelist", T.ArrayType(T.DateType())),
                           T.StructField("date", T.DateType())])
WEB_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]


def hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "web_events")


def host_table(spark: SparkSession, path: str) -> SnapshotTable:
    """The stored daily date lists of hosts."""
    return SnapshotTable(spark, path, HOST_DATES, ["host"])


def user_device_table(spark: SparkSession, path: str) -> SnapshotTable:
    """The stored daily date lists of users and browsers."""
    return SnapshotTable(spark, path, USER_DATES, USER_DEVICE_KEYS)


def append_day(table: SnapshotTable, today: DataFrame, day: dt.date, dates: str) -> None:
    """Append the snapshot of ``day``, for the keys of the day before and of ``today``.

    Only today's keys are shuffled; the stored snapshot is joined in its
    buckets.  A new table starts with ``day``; any other must hold the day before.
    """
    before = day - dt.timedelta(days=1)
    if table.has(before):
        prev = table.read(before)
    elif table.is_empty():
        prev = table.spark.createDataFrame([], table.schema)
    else:
        raise ValueError(f"{table.path} holds no snapshot of {before}")
    table.write(datelist_step(prev, table.by_bucket(today.select(*table.keys).distinct()), table.keys, day, dates=dates))


def browsers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per device with a known browser; repeated device rows are copies."""
    dev = read_raw(spark, source_dir, "devices").select("device_id", "browser_type")
    return dev.where(F.col("browser_type").isNotNull()).distinct()


# ---------------------------------------------------------------- user devices

def user_device_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """(user_id, browser_type, event_date, num_events) for every day with hits."""
    return daily_activity(hits(spark, source_dir), USER_DEVICE_KEYS, "event_time",
                          lookup=browsers(spark, source_dir), on="device_id")


def user_devices_deduped(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Store and return one row per user, browser and day with its number of hits."""
    wh = Warehouse(spark, "deduped", warehouse)
    write_partitions(user_device_days(spark, source_dir), wh.path("deduped"), "event_date")
    out = read_table(spark, wh.path("deduped"))
    return out.select("user_id", "browser_type", F.col("event_date").cast("date"), "num_events")


def user_device_snapshots(days: DataFrame, start: dt.date = MONTH_START, end: dt.date = MONTH_END,
                          emit_from: dt.date | None = None) -> DataFrame:
    """Daily (user, browser) date lists from :func:`user_device_days`."""
    return datelist_snapshots(days, USER_DEVICE_KEYS, "event_date", start, end, emit_from=emit_from,
                              dates="device_activity_datelist", snapshot="date")


def read_dated(spark: SparkSession, path: str, where=None) -> DataFrame:
    df = read_table(spark, path, where)
    return df.withColumn("date", F.col("date").cast("date"))


def user_devices_cumulated_backfill(spark: SparkSession, source_dir: str,
                                    warehouse: str | None = None) -> DataFrame:
    """Store every daily (user, browser) date-list snapshot of January 2023."""
    wh = Warehouse(spark, "user_devices_cumulated", warehouse)
    write_periods(user_device_snapshots(user_device_days(spark, source_dir)), wh.path("user_devices_cumulated"), "date")
    return read_dated(spark, wh.path("user_devices_cumulated")).select(
        *USER_DEVICE_KEYS, "device_activity_datelist", "date")


def day_rollup(events: DataFrame) -> DataFrame:
    """One day's hits reduced to (host, user_id, device_id) with their number of hits.

    Every daily table can be rolled forward from this instead of the hits:
    hosts and users are its keys, hits add up, and distinct visitors per
    host are distinct user_id values among its rows.
    """
    return events.groupBy("host", "user_id", "device_id").agg(
        F.count(F.lit(1)).alias("hits"))


def user_devices_step(spark: SparkSession, source_dir: str, path: str, day: dt.date,
                      day_hits: DataFrame | None = None, devices: DataFrame | None = None) -> None:
    """Append the snapshot of ``day`` from the stored one of the day before.

    ``day_hits`` is the day's :func:`day_rollup`; without it the day's hits
    are read.  ``devices`` are the :func:`browsers` to join it to, if the
    caller has them stored for many days.
    """
    if day_hits is not None:
        devices = browsers(spark, source_dir) if devices is None else devices
        # Merged, as a broadcast would bring all devices to the driver again for each day.
        today = (day_hits.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
                 .select("user_id", "device_id").distinct().join(devices.hint("merge"), "device_id")
                 .select(*USER_DEVICE_KEYS))
    else:
        ev = hits(spark, source_dir).where(day_range("event_time", day, day))
        today = daily_activity(ev, USER_DEVICE_KEYS, "event_time",
                               lookup=browsers(spark, source_dir), on="device_id")
    append_day(user_device_table(spark, path), today, day, "device_activity_datelist")


def user_devices_cumulated_step(spark: SparkSession, source_dir: str,
                                warehouse: str | None = None,
                                day: dt.date = MONTH_END) -> DataFrame:
    """Roll the stored (user, browser) date lists forward to ``day``.

    The snapshot of the day before is used as it is stored, and made from the
    hits only if it isn't.
    """
    wh = Warehouse(spark, "user_devices_step", warehouse)
    table, before = user_device_table(spark, wh.path("user_devices_cumulated")), day - dt.timedelta(days=1)
    if not table.has(before):
        table.write(user_device_snapshots(table.by_bucket(user_device_days(spark, source_dir)), MONTH_START, before, before))
    user_devices_step(spark, source_dir, table.path, day)
    return table.read(day)


def _bitmap(spark: SparkSession, source_dir: str, top_bit_age: int) -> DataFrame:
    snap = user_device_snapshots(user_device_days(spark, source_dir), emit_from=MONTH_END)
    out = datelist_bitmap(snap, "device_activity_datelist", MONTH_END, MONTH_START, top_bit_age)
    return out.select(*USER_DEVICE_KEYS, "days_active", "days_active_bits",
                      "dim_is_monthly_active", "dim_is_weekly_active")


def user_activity_bitmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """January activity of each (user, browser) as a 32-bit mask, newest day highest."""
    return _bitmap(spark, source_dir, 0)


def user_activity_bitmap_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weight-sum alignment 2**(32 - age): the as-of day falls off the 32 bits."""
    return _bitmap(spark, source_dir, 1)


# ---------------------------------------------------------------- hosts

def host_days(events: DataFrame) -> DataFrame:
    """(host, event_date) for every day a non-NULL host had a hit."""
    return daily_activity(events, ["host"], "event_time")


def host_snapshots(days: DataFrame, start: dt.date = MONTH_START, end: dt.date = MONTH_END,
                   emit_from: dt.date | None = None) -> DataFrame:
    """Daily host date lists from :func:`host_days`."""
    return datelist_snapshots(days, ["host"], "event_date", start, end, emit_from=emit_from,
                              dates="host_activity_datelist", snapshot="date")


def host_cumulated_backfill(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Store every daily host date-list snapshot of January 2023."""
    wh = Warehouse(spark, "host_cumulated", warehouse)
    write_periods(host_snapshots(host_days(hits(spark, source_dir))), wh.path("host_cumulated"), "date")
    return read_dated(spark, wh.path("host_cumulated")).select(
        "host", "host_activity_datelist", "date")


def host_step(spark: SparkSession, source_dir: str, path: str, day: dt.date,
              day_hits: DataFrame | None = None) -> None:
    """Append the host snapshot of ``day`` from the stored one of the day before.

    ``day_hits`` is the day's :func:`day_rollup`; without it the day's hits
    are read.
    """
    if day_hits is None:
        day_hits = hits(spark, source_dir).where(day_range("event_time", day, day))
    append_day(host_table(spark, path), day_hits.where(F.col("host").isNotNull()), day, "host_activity_datelist")


def host_cumulated_step(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                        day: dt.date = MONTH_END) -> DataFrame:
    """Roll the stored host date lists forward to ``day``.

    The snapshot of the day before is used as it is stored, and made from the
    hits only if it isn't.
    """
    wh = Warehouse(spark, "host_step", warehouse)
    table, before = host_table(spark, wh.path("host_cumulated")), day - dt.timedelta(days=1)
    if not table.has(before):
        table.write(host_snapshots(table.by_bucket(host_days(hits(spark, source_dir))), MONTH_START, before, before))
    host_step(spark, source_dir, table.path, day)
    return table.read(day)


def host_day_metrics(events: DataFrame) -> DataFrame:
    """Per (host, day): hits, distinct non-NULL visitors and anonymous hits."""
    ev = events.where(F.col("host").isNotNull())
    return ev.groupBy("host", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("user_id").alias("visitors"),
        F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("anonymous_hits"))


def host_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat daily traffic per host over every date in the table."""
    return host_day_metrics(hits(spark, source_dir))


def month_arrays(spark: SparkSession, source_dir: str, through: dt.date = MONTH_END) -> DataFrame:
    """Per host, one array of daily hits and one of daily visitors, from day 1 of the month to ``through``."""
    month = through.replace(day=1)
    ev = hits(spark, source_dir).where(day_range("event_time", month, through))
    daily = host_day_metrics(ev).select("host", "event_date", F.col("hits").alias("hit_array"),
                                        F.col("visitors").alias("unique_visitors"))
    return metric_arrays_month(daily, ["host"], "event_date", month, through, HOST_METRICS)


def read_month_arrays(spark: SparkSession, path: str) -> DataFrame:
    df = read_table(spark, path)
    return df.select(F.col("month").cast("date"), "host", *HOST_METRICS)


def host_activity_reduced_month(spark: SparkSession, source_dir: str,
                                warehouse: str | None = None,
                                through: dt.date = MONTH_END) -> DataFrame:
    """Store per-host daily hit and visitor arrays for January 2023."""
    wh = Warehouse(spark, "host_activity_reduced", warehouse)
    write_partitions(month_arrays(spark, source_dir, through), wh.path("host_activity_reduced"),
                     "month")
    return read_month_arrays(spark, wh.path("host_activity_reduced"))


def host_reduced_step(spark: SparkSession, source_dir: str, path: str, day: dt.date,
                      day_hits: DataFrame | None = None) -> None:
    """Upsert one day's hits and visitors into the stored month, safe to rerun.

    The stored month is read, the day is written at its position for every
    host, and the whole month partition is written back; rows of other
    months are untouched.  ``day_hits`` is the day's :func:`day_rollup`;
    without it the day's hits are read.
    """
    month = day.replace(day=1)
    recover_partitions(spark, path, "month")
    if not table_exists(spark, f"{path}/month={month}"):
        prev = spark.createDataFrame([], "month date, host string, hit_array array<bigint>, "
                                         "unique_visitors array<bigint>")
    else:
        prev = read_partition(spark, path, "month", month).select("month", "host", *HOST_METRICS)
    if day_hits is not None:
        today = day_hits.where(F.col("host").isNotNull()).groupBy("host").agg(
            F.sum("hits").cast("bigint").alias("hit_array"),
            F.count_distinct("user_id").alias("unique_visitors"))
    else:
        ev = hits(spark, source_dir).where(day_range("event_time", day, day))
        today = host_day_metrics(ev).select("host", F.col("hits").alias("hit_array"),
                                            F.col("visitors").alias("unique_visitors"))
    merged = metric_arrays_step(prev, today, ["host"], day, HOST_METRICS)
    replace_partitions(spark, merged, path, "month")


def host_activity_reduced_step(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None,
                               day: dt.date = MONTH_END) -> DataFrame:
    """Upsert ``day`` into the stored arrays, which are built through the day before if there are none."""
    wh = Warehouse(spark, "host_reduced_step", warehouse)
    path = wh.path("host_activity_reduced")
    if not table_exists(spark, f"{path}/month={day.replace(day=1)}") and day.day > 1:
        write_partitions(month_arrays(spark, source_dir, day - dt.timedelta(days=1)), path, "month")
    host_reduced_step(spark, source_dir, path, day)
    return read_month_arrays(spark, path)


def host_activity_weekly(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Weekly hits and visitor-days per host, read from the stored monthly arrays.

    The reduced fact answers period rollups from one short row per host,
    without scanning the hits again: week w holds days 7w+1 to 7w+7 of the
    month (the fifth week of January is days 29-31).  Visitor-days add each
    day's distinct visitors; distinct visitors over a week are not additive.
    """
    wh = Warehouse(spark, "host_activity_weekly", warehouse)
    if not table_exists(spark, wh.path("host_activity_reduced")):
        write_partitions(month_arrays(spark, source_dir, MONTH_END), wh.path("host_activity_reduced"), "month")
    arrays = read_month_arrays(spark, wh.path("host_activity_reduced"))
    weeks = array_period_sums(arrays, {"hit_array": "hits", "unique_visitors": "visitor_days"},
                              7, "month")
    return weeks.select("host", F.col("period_start").alias("week_start"), "hits", "visitor_days")


def host_monthly_visitors_approx(spark: SparkSession, source_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per host over January 2023."""
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END))
    ev = ev.where(F.col("host").isNotNull() & F.col("user_id").isNotNull())
    return ev.groupBy("host").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_visitors"))


def top_hosts_approx(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts with at least ``share`` of January 2023 hits, with their hit counts.

    Per-host counts are combined map-side, so the shuffle carries one row per
    host and task; the total comes from the same counts.
    """
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END))
    counts = ev.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"))
    total = counts.select(F.sum("hits")).scalar()
    return counts.where(F.col("hits") >= F.lit(share) * total).select(
        "host", F.col("hits").cast("double").alias("approx_hits"))


# ---------------------------------------------------------------- users

def active_user_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (user_id, event_date) of January 2023 hits with a known user."""
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END))
    return daily_activity(ev, ["user_id"], "event_time").select("user_id", "event_date")


def active_user_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, 7-day and 30-day distinct active users for each day of January 2023."""
    return active_counts(active_user_days(spark, source_dir), "user_id", "event_date",
                         MONTH_START, MONTH_END, {"dau": 1, "wau": 7, "mau": 30})


def user_longest_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's longest run of consecutive active days in January 2023."""
    return longest_streaks(active_user_days(spark, source_dir), "user_id", "event_date")


def user_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, resurrected, churned and stale users on each day of January 2023."""
    return growth_states(active_user_days(spark, source_dir), "user_id", "event_date", MONTH_START, MONTH_END)


def retention_by_first_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-N retention of users grouped by their first active day in January 2023."""
    return cohort_retention(active_user_days(spark, source_dir), "user_id", "event_date", MONTH_END)


def browser_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users and hits per browser per day of January 2023.

    Hits are reduced to (day, device, user) before the device join; a device
    row with a NULL browser forms the NULL browser group.
    """
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END))
    ev = ev.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    pre = ev.groupBy(F.to_date("event_time").alias("event_date"), "device_id", "user_id").agg(
        F.count(F.lit(1)).alias("__n"))
    dev = read_raw(spark, source_dir, "devices").select("device_id", "browser_type").distinct()
    j = pre.join(dev, "device_id", "inner")
    return j.groupBy("event_date", "browser_type").agg(
        F.count_distinct("user_id").alias("users"), F.sum("__n").cast("bigint").alias("hits"))


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each user's January 2023 hits with a 30-minute inactivity gap."""
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END))
    return sessions_of(ev)


def sessions_of(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of distinct hits with a known user."""
    s = sessions(events.select(*WEB_COLUMNS), "user_id", "event_time", "host", gap_minutes,
                 distinct=True)
    return s.withColumnRenamed("n_distinct", "hosts")


def signup_conversion_by_page(spark: SparkSession, source_dir: str, goal: str = "/signup") -> DataFrame:
    """How often a user who opened a page went on to ``goal`` later the same day.

    Order within a day needs two times only: a user's first hit on the page
    and its last on the goal.  Hits are reduced to those before anything is
    joined, so a user with very many hits costs one row per page and day.
    """
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END) & F.col("user_id").isNotNull())
    pages = ev.groupBy("user_id", F.to_date("event_time").alias("day"), F.substring_index("url", "?", 1).alias("page")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    reached = pages.where(F.col("page") == goal).select("user_id", "day", F.col("last").alias("reached"))
    days = pages.where(F.col("page") != goal).join(reached, ["user_id", "day"], "left")
    out = days.groupBy("page").agg(F.count(F.lit(1)).alias("user_days"),
                                   F.count_if(F.col("reached") > F.col("first")).alias("converted"))
    return out.withColumn("conversion_rate", F.col("converted").cast("double") / F.col("user_days"))


def traffic_sources(spark: SparkSession, source_dir: str, goal: str = "/signup") -> DataFrame:
    """Sessions, users and sessions with a sign-up, by the site that the session's first hit was referred from."""
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END)).select(*WEB_COLUMNS)
    address = F.when(F.contains("referrer", F.lit("://")), F.expr("substring(referrer, locate('://', referrer) + 3)")).otherwise(F.col("referrer"))
    site = F.nullif(F.substring_index(address, "/", 1), F.lit(""))
    # Of hits at the same first time, one that names a site comes before one that doesn't.
    first = F.struct("event_time", site.isNull().alias("direct"), site.alias("site"))
    found = sessions(ev, "user_id", "event_time", "host", distinct=True, extra={
        "first": (F.min, first), "reached": (F.max, F.substring_index("url", "?", 1) == goal)})
    return found.groupBy(F.coalesce("first.site", F.lit("(direct)")).alias("source")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"), F.count_if("reached").alias("signups"))


def anonymous_hit_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each anonymous hit, the user last seen on its device until then, if any."""
    ev = hits(spark, source_dir).where(day_range("event_time", MONTH_START, MONTH_END))
    found = last_seen(ev.select("device_id", "event_time", "user_id"), "device_id", "event_time", "user_id")
    return found.where("unknown").select("device_id", "event_time", F.col("last_who").alias("user_id"), F.col("last_ts").alias("last_seen"))


# ---------------------------------------------------------------- raw hits


def web_events_validate(spark: SparkSession, source_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Split hits into a clean table by event date and a quarantine with reasons.

    'bad_time': outside January 2023; else 'no_host': NULL host.  Returns
    every raw row once, with reason NULL for clean rows.
    """
    wh = Warehouse(spark, "web_events_validate", warehouse)
    ev = hits(spark, source_dir)
    reason = (F.when(~day_range("event_time", MONTH_START, MONTH_END), F.lit("bad_time"))
               .when(F.col("host").isNull(), F.lit("no_host")))
    tagged = ev.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    write_partitions(clean.withColumn("event_date", F.to_date("event_time")),
                     wh.path("web_events_clean"), "event_date")
    replace_table(tagged.where(F.col("reason").isNotNull()), wh.path("web_events_quarantine"))
    stored_clean = read_table(spark, wh.path("web_events_clean")).select(
        *WEB_COLUMNS, F.lit(None).cast("string").alias("reason"))
    stored_bad = read_table(spark, wh.path("web_events_quarantine")).select(*WEB_COLUMNS, "reason")
    return stored_clean.unionByName(stored_bad)


def web_events_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct hit row once with its number of copies (NULLs equal)."""
    return hits(spark, source_dir).groupBy(*WEB_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------- daily run

def run_activity_days(spark: SparkSession, source_dir: str, root: str,
                      first: dt.date = MONTH_START, last: dt.date = MONTH_END,
                      stop_after: dt.date | None = None) -> None:
    """Apply the three daily steps for each day in order, resumably.

    Each day's hits are scanned once, into a stored (host, user, device)
    rollup partition of that day, and all three tables roll forward from it
    and from their own stored day before.  A day is recorded as done after
    all three tables are stored, so a restart resumes after the last done day
    and a repeated day changes nothing.
    """
    log = ProgressLog(spark, f"{root}/_progress")
    rollups = f"{root}/hits_daily_rollup"
    devices = None
    day = first
    while day <= last:
        if not log.is_done(day.isoformat()):
            devices = stored(browsers(spark, source_dir), "browsers") if devices is None else devices
            ev = hits(spark, source_dir).where(day_range("event_time", day, day))
            write_partitions(day_rollup(ev).withColumn("event_date", F.lit(day)).withColumn("delivery", F.lit("web_events")),
                             rollups, ["event_date", "delivery"])
            if table_exists(spark, f"{rollups}/event_date={day}"):
                day_hits = read_partition(spark, rollups, "event_date", day).drop("event_date", "delivery")
            else:
                day_hits = day_rollup(ev)  # a day without hits
            host_step(spark, source_dir, f"{root}/host_cumulated", day, day_hits)
            user_devices_step(spark, source_dir, f"{root}/user_devices_cumulated", day, day_hits, devices)
            host_reduced_step(spark, source_dir, f"{root}/host_activity_reduced", day, day_hits)
            log.mark_done(day.isoformat())
            if stop_after is not None and day >= stop_after:
                return
        day += dt.timedelta(days=1)


def activity_daily_run(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                       stop_after: dt.date | None = dt.date(2023, 1, 10)) -> DataFrame:
    """Daily run over January 2023, stopped once and resumed; summarises stored tables."""
    wh = Warehouse(spark, "activity_daily", warehouse)
    run_activity_days(spark, source_dir, wh.root, stop_after=stop_after)
    run_activity_days(spark, source_dir, wh.root)
    hc = read_dated(spark, wh.path("host_cumulated")).groupBy(
        F.lit("host_cumulated").alias("table_name"), F.col("date").alias("snapshot")).count()
    ud = read_dated(spark, wh.path("user_devices_cumulated")).groupBy(
        F.lit("user_devices_cumulated").alias("table_name"), F.col("date").alias("snapshot")).count()
    hr = read_month_arrays(spark, wh.path("host_activity_reduced")).groupBy(
        F.lit("host_activity_reduced").alias("table_name"), F.col("month").alias("snapshot")).count()
    return hc.unionByName(ud).unionByName(hr).withColumnRenamed("count", "n_rows")
