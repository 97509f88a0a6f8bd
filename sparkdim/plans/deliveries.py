"""Activity tables kept from deliveries of web hits, late hits included.

Hits arrive in deliveries.  Most of a delivery carries the tables on, some of
it belongs to days that are stored already.  Each delivery is first reduced to
one row per (day, host, user, device) and stored under its name, so delivering
the same hits twice stores them once.  From there:

- date lists (``host_cumulated``, ``user_devices_cumulated``) get the late days
  that they lack, in the snapshots that those days change, and are then
  extended to the new last day;
- monthly arrays (``host_activity_reduced``) get the days that the delivery
  touched written anew, counted over all deliveries;
- visitor bitmaps (``host_visitor_days``) get the delivery's visitors added to
  the days they came on.

The first delivery starts the tables; it is applied like any other.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.operators.activity import (datelist_corrected, datelist_extend, day_range, late_days,
                                         metric_arrays_month, metric_arrays_patch)
from sparkdim.operators.visitors import count_members, member_bitmaps, merge_bitmaps, number_members
from sparkdim.plans.common import Warehouse
from sparkdim.plans.web import (HOST_METRICS, MONTH_END, MONTH_START, USER_DEVICE_KEYS, browsers, host_day_metrics,
                                host_reduced_step, host_table, read_month_arrays, user_device_table)
from sparkdim.session import stored
from sparkdim.sources.bucketed import SnapshotTable
from sparkdim.sources.raw import read_raw
from sparkdim.sources.store import (ProgressLog, read_table, recover_partitions, replace_partitions, table_exists,
                                    write_partitions, write_periods)

NEXT_END = dt.date(2023, 2, 28)
HIT_DAYS = "hits_daily_rollup"
VISITOR_DAYS = "host_visitor_days"


def both_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """All hits, whichever delivery they came with."""
    return read_raw(spark, source_dir, "web_events").unionByName(read_raw(spark, source_dir, "web_events_next"))


# ---------------------------------------------------------------- applying a delivery

def store_hit_days(spark: SparkSession, events: DataFrame, path: str, delivery: str) -> None:
    """Store a delivery as one row per day, host, user and device with its number of hits."""
    rows = events.groupBy("host", "user_id", "device_id", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("hits"))
    write_partitions(rows.withColumn("delivery", F.lit(delivery)), path, ["event_date", "delivery"])


def hit_days(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Stored rows of all deliveries for the days of a range."""
    rows = read_table(spark, path).withColumn("event_date", F.col("event_date").cast("date"))
    return rows.where(F.col("event_date").between(F.lit(first), F.lit(last)))


def months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First day and last day within the range of each month that the range touches."""
    out = []
    while first <= last:
        following = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        out.append((first.replace(day=1), min(last, following - dt.timedelta(days=1))))
        first = following
    return out


def advance_dates(table: SnapshotTable, active: DataFrame, delivered: DataFrame, dates: str, first: dt.date,
                  newest: dt.date | None, last: dt.date) -> None:
    """Bring stored date lists up to ``last`` and put late days into them.

    ``active`` and ``delivered`` hold (keys, event_date): of all hits, and of
    those that may be late.  ``newest`` is the latest stored day, None for a
    new table.  Only snapshots that a late day changes are written again.
    """
    spark = table.spark
    if newest is None:
        latest, start = spark.createDataFrame([], table.schema), first
    else:
        latest, start = table.read(newest), newest + dt.timedelta(days=1)
        late = stored(late_days(latest, delivered.where(F.col("event_date").between(F.lit(first), F.lit(newest))),
                                table.keys, "event_date", dates), "late_days")
        earliest = late.agg(F.min(F.col("late")[0])).first()[0]
        if earliest is not None:
            changed = table.read().where(F.col(table.period).between(F.lit(earliest), F.lit(newest)))
            table.replace(datelist_corrected(changed, late, table.keys, newest, dates, table.period))
            latest = table.read(newest)
    if start <= last:
        new = table.by_bucket(active.where(F.col("event_date").between(F.lit(start), F.lit(last))))
        table.write(datelist_extend(latest, new, table.keys, "event_date", start, last, dates, table.period))


def advance_arrays(spark: SparkSession, path: str, days: DataFrame, delivery: str, first: dt.date,
                   newest: dt.date | None, last: dt.date) -> None:
    """Write the days that a delivery touched, and those after ``newest``, into the monthly arrays of their hosts.

    Those hosts and days are stored first, so that Spark knows how few they are
    and picks out their hits where it reads them.
    """
    recover_partitions(spark, path, "month")
    days = days.where(F.col("host").isNotNull())
    new = F.lit(True) if newest is None else F.col("event_date") > F.lit(newest)
    touched = stored(days.where((F.col("delivery") == delivery) | new).select("host", "event_date").distinct(), "touched_days")
    daily = stored(days.join(touched, ["host", "event_date"], "left_semi").groupBy("host", "event_date").agg(
        F.sum("hits").alias("hit_array"), F.count_distinct("user_id").alias("unique_visitors")), "host_days")
    for month, end in months(first, last):
        of_month = daily.where(F.col("event_date").between(F.lit(month), F.lit(end)))
        if of_month.isEmpty():
            continue
        if table_exists(spark, f"{path}/month={month}"):
            prev = read_month_arrays(spark, path).where(F.col("month") == F.lit(month))
        else:
            prev = spark.createDataFrame([], "host string, hit_array array<bigint>, unique_visitors array<bigint>")
        replace_partitions(spark, metric_arrays_patch(prev, of_month, ["host"], "event_date", month, end.day, HOST_METRICS),
                           path, "month")


def apply_delivery(spark: SparkSession, root: str, events: DataFrame, devices: DataFrame, delivery: str,
                   first: dt.date, last: dt.date) -> None:
    """Apply a delivery of hits to the activity tables under ``root`` and carry them on to ``last``.

    ``devices`` has one row per device and browser.  Hits before ``first`` or
    after ``last`` are kept for later deliveries and change nothing.  A day is
    recorded as done once all tables have it, so an interrupted delivery is
    simply applied again, and a finished one changes nothing if it is.
    """
    log = ProgressLog(spark, f"{root}/_progress")
    done = [dt.date.fromisoformat(d) for d in log.done()]
    newest = max(done, default=None)
    last = max([last, *done])
    store_hit_days(spark, events, f"{root}/{HIT_DAYS}", delivery)
    days = hit_days(spark, f"{root}/{HIT_DAYS}", first, last)

    hosts = days.where(F.col("host").isNotNull()).select("host", "event_date", "delivery").distinct()
    table = host_table(spark, f"{root}/host_cumulated")
    advance_dates(table, hosts, hosts.where(F.col("delivery") == delivery), "host_activity_datelist", first, newest, last)

    users = days.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull()).select(
        "user_id", "device_id", "event_date", "delivery").distinct()
    users = users.join(devices, "device_id").select(*USER_DEVICE_KEYS, "event_date", "delivery").distinct()
    table = user_device_table(spark, f"{root}/user_devices_cumulated")
    advance_dates(table, users, users.where(F.col("delivery") == delivery), "device_activity_datelist", first, newest, last)

    advance_arrays(spark, f"{root}/host_activity_reduced", days, delivery, first, newest, last)
    for day in range((last - first).days + 1):
        log.mark_done((first + dt.timedelta(days=day)).isoformat())


def activity_next_delivery(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                           last: dt.date = NEXT_END) -> DataFrame:
    """Apply the delivery after January's to the stored activity tables; summarise them by snapshot.

    Late January hits correct what is stored and new hits carry the tables on
    to ``last``.  Tables that ``warehouse`` holds are used as they are;
    otherwise January's delivery starts them.  ``total`` adds up the lengths
    of a snapshot's date lists, or all of a month's hits.
    """
    wh = Warehouse(spark, "activity_deliveries", warehouse)
    devices = browsers(spark, source_dir)
    if not ProgressLog(spark, wh.path("_progress")).done():
        apply_delivery(spark, wh.root, read_raw(spark, source_dir, "web_events"), devices, "web_events",
                       MONTH_START, MONTH_END)
    apply_delivery(spark, wh.root, read_raw(spark, source_dir, "web_events_next"), devices, "web_events_next",
                   MONTH_START, last)
    sizes = []
    for name, snapshot, total in [
            ("host_cumulated", "date", F.size("host_activity_datelist")),
            ("user_devices_cumulated", "date", F.size("device_activity_datelist")),
            ("host_activity_reduced", "month", F.aggregate("hit_array", F.lit(0).cast("bigint"), lambda a, x: a + x))]:
        sizes.append(read_table(spark, wh.path(name)).groupBy(
            F.lit(name).alias("table_name"), F.col(snapshot).cast("date").alias("snapshot")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(total).alias("total")))
    return reduce(DataFrame.unionByName, sizes)


# ---------------------------------------------------------------- tables over any range of days

def host_cumulated_months(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          first: dt.date = MONTH_START, last: dt.date = NEXT_END) -> DataFrame:
    """Store the daily host date lists of ``[first, last]`` from the hits of both deliveries."""
    wh = Warehouse(spark, "host_cumulated_months", warehouse)
    table = host_table(spark, wh.path("host_cumulated"))
    days = both_deliveries(spark, source_dir).where(F.col("host").isNotNull()).select(
        "host", F.to_date("event_time").alias("event_date")).distinct()
    advance_dates(table, days, days, "host_activity_datelist", first, None, last)
    return table.read().select("host", "host_activity_datelist", "date")


def host_activity_reduced_months(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                                 first: dt.date = MONTH_START, day: dt.date = NEXT_END) -> DataFrame:
    """Write ``day`` into the stored monthly arrays, which start anew when a month begins.

    Arrays that aren't stored yet are first built up to the day before, each
    month in one pass.
    """
    wh = Warehouse(spark, "host_reduced_months", warehouse)
    path = wh.path("host_activity_reduced")
    events = both_deliveries(spark, source_dir)
    if not table_exists(spark, path):
        daily = stored(host_day_metrics(events).select("host", "event_date", F.col("hits").alias("hit_array"),
                                                       F.col("visitors").alias("unique_visitors")), "host_days")
        for month, end in months(first, day - dt.timedelta(days=1)):
            write_partitions(metric_arrays_month(daily, ["host"], "event_date", month, end, HOST_METRICS), path, "month")
    today = events.where(day_range("event_time", day, day)).groupBy("host", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    host_reduced_step(spark, source_dir, path, day, today)
    return read_month_arrays(spark, path)


# ---------------------------------------------------------------- visitors

def add_visitors(spark: SparkSession, root: str, events: DataFrame, delivery: str) -> None:
    """Add a delivery's visitors to the stored bitmaps of each host and day; adding it again changes nothing.

    Visitors get their numbers first, each delivery's new ones under its name.
    A day keeps the bitmaps of each delivery that had hits of it, so late hits
    correct a stored day without its older bitmaps being read or written.
    """
    rows = events.where(F.col("host").isNotNull() & F.col("user_id").isNotNull()).select(
        "host", "user_id", F.to_date("event_time").alias("event_date"))
    numbers = f"{root}/visitor_numbers"
    if not table_exists(spark, f"{numbers}/delivery={delivery}"):
        known = read_table(spark, numbers) if table_exists(spark, numbers) else None
        write_partitions(number_members(rows, "user_id", known).withColumn("delivery", F.lit(delivery)), numbers, "delivery")
    new = member_bitmaps(rows.join(read_table(spark, numbers).select("user_id", "number"), "user_id"), ["host", "event_date"])
    write_periods(new.withColumn("delivery", F.lit(delivery)), f"{root}/{VISITOR_DAYS}", ["event_date", "delivery"])


def host_visitors_by_period(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                            first: dt.date = MONTH_START, last: dt.date = NEXT_END) -> DataFrame:
    """Exact distinct visitors of each host per day, week (from Monday) and month.

    Both deliveries go into bitmaps of each host and day; weeks and months
    merge those and never read the hits.  The stored bitmaps are dealt out
    once, by host and bucket, for all three.
    """
    wh = Warehouse(spark, "host_visitors", warehouse)
    for delivery in ("web_events", "web_events_next"):
        add_visitors(spark, wh.root, read_raw(spark, source_dir, delivery), delivery)
    days = hit_days(spark, wh.path(VISITOR_DAYS), first, last).select("host", "event_date", "bucket", "members")
    days = days.repartition("host", "bucket")
    by = ["host", "period", "period_start"]
    starts = {"day": F.col("event_date"), "week": F.trunc("event_date", "week"), "month": F.trunc("event_date", "month")}
    merged = [merge_bitmaps(days, ["host", start.alias("period_start")]).withColumn("period", F.lit(period))
              for period, start in starts.items()]
    return count_members(reduce(DataFrame.unionByName, merged), by, "visitors")
