"""Streaming versions of the web activity jobs.

Each job reads ``web_events`` as a stream with its declared schema and
writes through ``foreachBatch`` into a stored table, with a checkpoint
folder so a restart resumes from the last committed batch.  Every batch
write is keyed by what it replaces (partitions of the batch's keys or a
``batch_id`` partition), so replaying a batch after a failure rewrites the
same rows instead of adding them again.

No watermark is used: the hits include broken clocks far in the future,
which would push any event-time watermark past every real row and drop
them as late.  Visitors per host and day are counted from the stored hits of
all batches, reduced to one row per host, day, user and device, so no visitor
sets are held in memory; exact copies are found in the stored clean rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.operators.activity import day_range, sessions
from sparkdim.plans.common import Warehouse
from sparkdim.plans.deliveries import advance_arrays, hit_days, store_hit_days
from sparkdim.sources.raw import read_raw_stream
from sparkdim.sources.store import (read_table, recover_partitions, replace_partitions,
                                    table_exists, upsert, write_partitions, write_periods)

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
WEB_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]


def _run(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _touched(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column in a micro-batch (one per partition)."""
    return [r[0] for r in df.select(col).distinct().collect()]


# ---------------------------------------------------------------- host daily hits

def run_host_hits_stream(spark: SparkSession, stream: DataFrame, path: str,
                         checkpoint: str) -> None:
    """Keep per-host daily hits and distinct visitors in a table partitioned by day.

    A batch is stored like any delivery of hits, under its own name; the days
    it touched are then counted over all batches and written anew.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("host").isNotNull())
        days = _touched(known.select(F.to_date("event_time").alias("day")), "day")
        if days:
            store_hit_days(spark, known, path + "_hit_days", f"batch-{batch_id}")
            rows = read_table(spark, path + "_hit_days").where(F.col("event_date").isin(days))
            write_partitions(rows.groupBy("host", "event_date").agg(
                F.sum("hits").alias("hits"), F.count_distinct("user_id").alias("visitors")), path, "event_date")

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def host_hits_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream all hits into per-host daily windows; return the stored windows."""
    wh = Warehouse(spark, "host_hits_stream", warehouse)
    stream = read_raw_stream(spark, source_dir, "web_events", max_files_per_trigger)
    run_host_hits_stream(spark, stream, wh.path("host_hits"), wh.path("_checkpoint"))
    t = read_table(spark, wh.path("host_hits"))
    start = F.col("event_date").cast("date").cast("timestamp_ntz")
    return t.select("host", start.alias("window_start"),
                    (start + F.expr("INTERVAL 1 DAY")).alias("window_end"), "hits", "visitors")


# ---------------------------------------------------------------- host date lists

def run_host_cumulated_stream(spark: SparkSession, stream: DataFrame, path: str,
                              checkpoint: str) -> None:
    """Keep each host's distinct January hit dates in a table keyed by host."""
    ev = stream.where(F.col("host").isNotNull() & day_range("event_time", MONTH_START, MONTH_END))
    agg = ev.groupBy("host").agg(F.collect_set(F.to_date("event_time")).alias("dates"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("host", F.sort_array("dates").alias("host_activity_datelist"))
        rows = rows.withColumn("__bucket", F.pmod(F.hash("host"), F.lit(64)))
        recover_partitions(spark, path, "__bucket")
        buckets = _touched(rows, "__bucket")
        if not buckets:
            return
        if table_exists(spark, path):
            stored = read_table(spark, path).where(F.col("__bucket").isin(buckets))
            stored = stored.select("host", "host_activity_datelist", "__bucket")
            rows = upsert(stored, rows, ["host"])
        replace_partitions(spark, rows, path, "__bucket")

    _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def host_cumulated_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream hits into per-host date lists; return them as the January 31 snapshot."""
    wh = Warehouse(spark, "host_cumulated_stream", warehouse)
    stream = read_raw_stream(spark, source_dir, "web_events", max_files_per_trigger)
    run_host_cumulated_stream(spark, stream, wh.path("host_dates"), wh.path("_checkpoint"))
    t = read_table(spark, wh.path("host_dates"))
    return t.select("host", "host_activity_datelist", F.lit(MONTH_END).alias("date"))


# ---------------------------------------------------------------- monthly arrays

def run_host_reduced_stream(spark: SparkSession, stream: DataFrame, path: str,
                            checkpoint: str) -> None:
    """Keep the month's per-host hit and visitor arrays, correcting them with each batch.

    A batch is stored like any delivery of hits; the hosts and days it
    touched are counted over all batches and written to their positions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("host").isNotNull() & day_range("event_time", MONTH_START, MONTH_END))
        if not known.isEmpty():
            name = f"batch-{batch_id}"
            store_hit_days(spark, known, path + "_hit_days", name)
            days = hit_days(spark, path + "_hit_days", MONTH_START, MONTH_END)
            advance_arrays(spark, path, days, name, MONTH_START, MONTH_END, MONTH_END)

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def host_activity_reduced_stream(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream hits into the month's per-host arrays; return the stored table."""
    wh = Warehouse(spark, "host_reduced_stream", warehouse)
    stream = read_raw_stream(spark, source_dir, "web_events", max_files_per_trigger)
    run_host_reduced_stream(spark, stream, wh.path("host_activity_reduced"), wh.path("_checkpoint"))
    t = read_table(spark, wh.path("host_activity_reduced"))
    return t.select(F.col("month").cast("date"), "host", "hit_array", "unique_visitors")


# ---------------------------------------------------------------- dedupe

#: Time ranges in which stored rows are looked up for one batch.
LOOKUP_RANGES = 32


def _same_row(a: DataFrame, b: DataFrame):
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in WEB_COLUMNS])


def _around(ts: str, days: list[int | None]) -> Column:
    """Rows whose timestamp may fall on one of ``days``, counted from 1970, or is null like a null day.

    The days are joined to a few ranges, split at the widest gaps, so the scan
    can skip row groups even when broken clocks scatter a batch over decades.
    """
    known = sorted(d for d in days if d is not None)
    gaps = sorted(range(1, len(known)), key=lambda i: known[i - 1] - known[i])
    starts = [0, *sorted(gaps[:LOOKUP_RANGES - 1])] if known else []
    midnight = lambda day: F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")
    near = F.col(ts).isNull() if None in days else F.lit(False)
    for first, end in zip(starts, [*starts[1:], len(known)]):
        near |= (F.col(ts) >= midnight(known[first])) & (F.col(ts) < midnight(known[end - 1] + 1))
    return near


def run_dedupe_stream(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each distinct hit row once, however far apart its copies arrive.

    A batch leaves out the rows that other batches have stored for the days
    it touches.  Output is written under ``batch_id`` partitions and a batch
    never looks at its own, so a replayed batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*WEB_COLUMNS).distinct()
        if table_exists(spark, out_path):
            days = _touched(batch.select(F.unix_date(F.to_date("event_time")).alias("day")), "day")
            stored = spark.read.schema(batch.select(*WEB_COLUMNS, F.lit(0).alias("batch_id")).schema).parquet(out_path)
            stored = stored.where((F.col("batch_id") != batch_id) & _around("event_time", days))
            fresh = fresh.join(stored, _same_row(fresh, stored), "left_anti")
        write_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), out_path, "batch_id")

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def web_events_dedupe_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream hits, drop exact copies, and return the appended clean rows."""
    wh = Warehouse(spark, "dedupe_stream", warehouse)
    stream = read_raw_stream(spark, source_dir, "web_events", max_files_per_trigger)
    run_dedupe_stream(spark, stream, wh.path("web_events_clean"), wh.path("_checkpoint"))
    return read_table(spark, wh.path("web_events_clean")).select(*WEB_COLUMNS)


# ---------------------------------------------------------------- sessions

SESSION_BUCKETS = 64


def run_sessions_stream(spark: SparkSession, stream: DataFrame, hits_path: str,
                        sessions_path: str, checkpoint: str, gap_minutes: int = 30) -> None:
    """Store each batch's hits, then recompute the sessions of the users it touched.

    A late hit can merge or split sessions anywhere in a user's history, so
    sessions are recomputed from the stored hits of every user bucket the
    batch touched and written over those buckets only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ev = batch.where(F.col("user_id").isNotNull()
                         & day_range("event_time", MONTH_START, MONTH_END)).select(*WEB_COLUMNS)
        ev = ev.withColumn("__bucket", F.pmod(F.hash("user_id"), F.lit(SESSION_BUCKETS)))
        write_periods(ev.withColumn("batch_id", F.lit(batch_id)), hits_path, "batch_id")
        buckets = _touched(ev, "__bucket")
        if not buckets:
            return
        stored = read_table(spark, hits_path).where(F.col("__bucket").isin(buckets))
        found = sessions(stored.select(*WEB_COLUMNS), "user_id", "event_time", "host",
                         gap_minutes, distinct=True)
        found = found.withColumnRenamed("n_distinct", "hosts").withColumn(
            "__bucket", F.pmod(F.hash("user_id"), F.lit(SESSION_BUCKETS)))
        write_partitions(found, sessions_path, "__bucket")

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def user_sessions_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream hits into 30-minute-gap sessions; return the stored sessions."""
    wh = Warehouse(spark, "sessions_stream", warehouse)
    stream = read_raw_stream(spark, source_dir, "web_events", max_files_per_trigger)
    run_sessions_stream(spark, stream, wh.path("_hits"), wh.path("user_sessions"),
                        wh.path("_checkpoint"))
    return read_table(spark, wh.path("user_sessions")).select(
        "user_id", "session_start", "session_end", "hits", "hosts")
