"""Stored tables: partitioned Parquet folders written with dynamic overwrite.

A stored table is a folder of Parquet files partitioned by its period column
(year, season, date, month...).  Writing a computed period replaces exactly
the partitions present in the written rows and leaves the others alone, so a
rerun of one period is idempotent and never touches its neighbours.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Files that a task holds open while its keys' rows go to many periods, and the bytes that each gathers before it writes them.
OPEN_FILES, GATHERED_BYTES = 128, 16 << 20
#: Size of a Parquet page in such files.  Each open file sets a page's memory aside from the start.
PAGE_BYTES = 128 << 10


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one write."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_partitions(df: DataFrame, path: str, partition_by: list[str] | str) -> None:
    """Store ``df`` at ``path``, replacing only the partitions it contains.

    Rows are rebalanced by the partition columns first: adaptive execution
    groups each partition's rows into tasks of the advisory size, splitting
    large partitions and merging small ones, so each folder gets a few
    well-sized files instead of one small file per upstream task.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .parquet(path))


def write_periods(df: DataFrame, path: str, period: list[str] | str) -> None:
    """Like :func:`write_partitions`, for rows that are written as they lie, such as snapshots made from each key's rows.

    A key's snapshots repeat its history once per period, so they are far
    larger than the rows that they are made from.  They are written by the
    task that makes them, which keeps a file open for each period: they are
    neither shuffled nor sorted.
    """
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("parquet.block.size", GATHERED_BYTES)
           .option("parquet.page.size", PAGE_BYTES)
           .partitionBy(period)
           .parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole content of an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read a stored table; a filter on its partition column prunes folders."""
    df = spark.read.parquet(path)
    return df if where is None else df.where(where)


def read_partition(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Read one partition of a stored table, keeping the partition column.

    Only that partition's folder is listed, so the cost does not grow with
    the number of stored periods.
    """
    folder = os.path.join(path, f"{column}={value}")
    if not table_exists(spark, folder):
        return read_table(spark, path, F.col(column) == F.lit(value))
    df = spark.read.option("basePath", path).parquet(folder)
    return df.where(F.col(column) == F.lit(value))


def upsert(target: DataFrame, updates: DataFrame, keys: list[str],
           update_cols: list[str] | None = None) -> DataFrame:
    """Rows of ``target`` with ``updates`` applied by key.

    New keys are inserted; existing keys take the listed columns from
    ``updates`` (all non-key columns by default) and keep the rest.  The
    result is meant to be written back over the partitions it covers.
    """
    value_cols = [c for c in target.columns if c not in keys]
    update_cols = value_cols if update_cols is None else list(update_cols)
    t = target.alias("t")
    u = updates.withColumn("__upd", F.lit(True)).alias("u")
    joined = t.join(u, keys, "full")
    out = [F.col(k) for k in keys]
    for c in value_cols:
        if c in update_cols:
            out.append(F.when(F.col("u.__upd"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out).select(*target.columns)


class ProgressLog:
    """Record of completed periods of a restartable job.

    Each completed period is one small marker file written after the period's
    rows are stored, so a restart resumes after the last marker.  Markers are
    plain files in the job's table folder, on the same shared storage.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def _marker(self, period) -> object:
        return self._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, f"done-{period}"))

    def mark_done(self, period) -> None:
        self._fs.mkdirs(self._jvm.org.apache.hadoop.fs.Path(self.path))
        self._fs.create(self._marker(period), True).close()

    def is_done(self, period) -> bool:
        return self._fs.exists(self._marker(period))

    def done(self) -> list[str]:
        hpath = self._jvm.org.apache.hadoop.fs.Path(self.path)
        if not self._fs.exists(hpath):
            return []
        return sorted(s.getPath().getName()[len("done-"):] for s in self._fs.listStatus(hpath)
                      if s.getPath().getName().startswith("done-"))


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | str,
                       write: Callable[[DataFrame], None] | None = None) -> None:
    """Replace partitions of ``path`` with ``df`` when ``df`` was read from them.

    Overwriting a partition deletes the old folder and then moves the new
    files in; a crash between the two would lose the partition, and with it
    the rows the next attempt needs to read.  So the new rows are first
    written completely to a staging folder and recorded as pending, then
    copied over the partitions, then recorded as applied.  Any pending stage
    left by an interrupted run is applied again before new work starts
    (see :func:`recover_partitions`).  ``write`` stores the staged rows, by
    default with :func:`write_partitions`.
    """
    recover_partitions(spark, path, partition_by, write)
    stage_id = uuid.uuid4().hex
    stage = os.path.join(path + "_staging", stage_id)
    df.write.mode("errorifexists").parquet(stage)
    log = ProgressLog(spark, path + "_staging_log")
    log.mark_done(f"staged-{stage_id}")
    _apply_stage(spark, stage, path, partition_by, write)
    log.mark_done(f"applied-{stage_id}")
    _delete(spark, stage)  # made above, in this same call


def merge_partitions(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], partition: str,
                     placed_by: str) -> None:
    """Upsert ``updates`` by key into a partitioned table, also where a key changes its partition.

    A small table beside it records in which partitions each value of the key
    column ``placed_by`` has ever had rows.  It tells where older rows of the
    updated keys may lie, so only those partitions and the updates' own are
    read and written.  ``updates`` has one row per key.  If a merge is
    interrupted, running it again completes it; merging the same rows twice
    changes nothing.
    """
    recover_partitions(spark, path, partition)
    places, known = path + "_places", None
    pairs = lambda rows: rows.select(placed_by, F.col(partition).alias("place")).distinct()
    if not table_exists(spark, path):
        write_partitions(updates, path, partition)
        pairs(updates).write.mode("append").parquet(places)
        return
    stored = read_table(spark, path)
    stored = stored.withColumn(partition, F.col(partition).cast(updates.schema[partition].dataType)).select(*updates.columns)
    if not table_exists(spark, places):
        pairs(stored).write.mode("append").parquet(places)
    known = read_table(spark, places)
    of_updates = [r[0] for r in updates.select(partition).distinct().collect()]
    touched = known.join(updates.select(placed_by).distinct(), placed_by, "left_semi").select("place").distinct()
    elsewhere = [r[0] for r in touched.collect() if r[0] not in of_updates]
    if not of_updates:
        return
    # Places come first: one too many costs a partition's rewrite, one missing would leave an old row behind.
    pairs(updates).join(known, [placed_by, "place"], "left_anti").write.mode("append").parquet(places)
    merged = upsert(stored.where(F.col(partition).isin(of_updates + elsewhere)), updates, keys)
    left = {r[0] for r in merged.select(partition).distinct().collect()} if elsewhere else set()
    replace_partitions(spark, merged, path, partition)
    for value in elsewhere:
        if value not in left:  # all its rows have moved, so nothing was written over them
            nothing = spark.createDataFrame([], updates.drop(partition).schema)
            nothing.write.mode("overwrite").parquet(os.path.join(path, f"{partition}={value}"))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def recover_partitions(spark: SparkSession, path: str, partition_by: list[str] | str,
                       write: Callable[[DataFrame], None] | None = None) -> None:
    """Apply any staged replacement of ``path`` that an interrupted run left pending."""
    log = ProgressLog(spark, path + "_staging_log")
    done = set(log.done())
    for entry in sorted(done):
        if entry.startswith("staged-"):
            stage_id = entry[len("staged-"):]
            if f"applied-{stage_id}" not in done:
                _apply_stage(spark, os.path.join(path + "_staging", stage_id), path, partition_by, write)
                log.mark_done(f"applied-{stage_id}")


def _apply_stage(spark: SparkSession, stage: str, path: str, partition_by, write) -> None:
    rows = spark.read.parquet(stage)
    if write is None:
        write_partitions(rows, path, partition_by)
    else:
        write(rows)
