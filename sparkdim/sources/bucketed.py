"""Stored snapshots that are joined by key without moving them.

A snapshot table holds all keys once per period, so it is far larger than the
rows that a new period brings.  Its rows are kept in buckets by key.  Spark
then joins each bucket where it is read, and only the new rows are shuffled.

The files are ordinary Parquet under one folder per period: any reader can use
them without knowing of the buckets.  The number of buckets belongs to the
stored table, so it is recorded beside it and holds for all later sessions.  A
table that was stored without buckets is read and extended as it is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.sources.store import (GATHERED_BYTES, OPEN_FILES, PAGE_BYTES, ProgressLog, recover_partitions, replace_partitions,
                                    settings, table_exists, write_partitions)

#: Session setting for the buckets of new tables, and its default.  One period's rows of a bucket should suit one task.
BUCKETS_CONF, BUCKETS = "spark.sparkdim.snapshotBuckets", 8


class SnapshotTable:
    """A table at ``path`` with one partition per period and buckets by ``keys``.

    ``schema`` has all columns, the period last.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)
        self.period = schema.names[-1]
        layout = ProgressLog(spark, path + "_layout")
        known = [int(entry.removeprefix("buckets-")) for entry in layout.done()]
        exists = table_exists(spark, path)
        if not known:
            known = [0 if exists else int(spark.conf.get(BUCKETS_CONF, str(BUCKETS)))]
            layout.mark_done(f"buckets-{known[0]}")
        self.buckets = known[0]
        self.name = "snapshots_" + hashlib.md5(path.encode()).hexdigest()
        if not spark.catalog.tableExists(self.name):
            quoted = lambda names: ", ".join(f"`{n}`" for n in names)
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            by_key = f"CLUSTERED BY ({quoted(self.keys)}) INTO {self.buckets} BUCKETS"
            spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY (`{self.period}`) "
                      f"{by_key if self.buckets else ''} OPTIONS ('parquet.block.size' '{GATHERED_BYTES}', "
                      f"'parquet.page.size' '{PAGE_BYTES}') LOCATION '{path}'")
        if exists:
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            recover_partitions(spark, path, self.period, self._write_anew)

    def has(self, period) -> bool:
        """True if rows of ``period`` are stored."""
        return table_exists(self.spark, f"{self.path}/{self.period}={period}")

    def is_empty(self) -> bool:
        """True if no period was ever stored."""
        return not table_exists(self.spark, self.path) or not self.spark.sql(f"SHOW PARTITIONS {self.name}").limit(1).count()

    def read(self, period=None) -> DataFrame:
        """All rows, or those of one period."""
        rows = self.spark.table(self.name)
        return rows if period is None else rows.where(F.col(self.period) == F.lit(period))

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt to tasks as the table deals its keys to buckets."""
        return rows.repartition(self.buckets, *self.keys) if self.buckets else rows

    def write(self, rows: DataFrame) -> None:
        """Replace the periods that ``rows`` holds and leave the others alone.

        Rows that :meth:`by_bucket` dealt, or that come from a join with this
        table, are written as they lie: one file per period and bucket.
        """
        rows = rows.select(*self.schema.names)
        if not self.buckets:
            write_partitions(rows, self.path, self.period)
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.name)
            return
        # Stored rows that pass through without a join are read by bucket too, or each task would write to every bucket.
        # A file stays open for each period, as sorting all periods' rows by period would cost many times the keys' own.
        with settings(self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic",
                                   "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
                                   "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
            rows.write.insertInto(self.name, overwrite=True)

    def replace(self, rows: DataFrame) -> None:
        """Like :meth:`write`, for rows that were read from the periods that they replace; survives a stop at any point."""
        replace_partitions(self.spark, rows.select(*self.schema.names), self.path, self.period, self._write_anew)

    def _write_anew(self, rows: DataFrame) -> None:
        self.write(self.by_bucket(rows))
