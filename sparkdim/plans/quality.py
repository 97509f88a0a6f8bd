"""Data-quality report over the raw tables: the checks a primary key and an
enum type would enforce in a database, computed as Spark aggregations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.sources.raw import read_raw
from sparkdim.sources.schemas import RAW_KEYS

# Allowed values of the enumerated columns.  NULL start_position means a
# bench player and is allowed.
GAME_STATUSES = ["Final", "PPD"]
START_POSITIONS = ["F", "G", "C"]
DEVICE_TYPES = ["Other", "Phone", "Tablet", "Spider"]


def _domain(table: str) -> Column:
    if table == "games":
        return F.coalesce(~F.col("game_status_text").isin(GAME_STATUSES), F.lit(False))
    if table == "game_details":
        return F.col("start_position").isNotNull() & ~F.col("start_position").isin(START_POSITIONS)
    if table == "devices":
        return F.coalesce(~F.col("device_type").isin(DEVICE_TYPES), F.lit(False))
    return F.lit(False)


def key_report(df: DataFrame, table: str, keys: list[str], out_of_domain: Column) -> DataFrame:
    """One row of key and domain counts for one table.

    Rows are first reduced to distinct rows with their copy counts (NULLs
    equal), then to keys with their row and variant counts, then to one row;
    every step is an aggregation with map-side combining.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    rows = rows.select(*keys, "__c", null_key.alias("__null"),
                       F.when(out_of_domain, F.col("__c")).otherwise(0).alias("__ood"))
    per_key = rows.groupBy(*keys, "__null").agg(
        F.sum("__c").alias("__n"), F.count(F.lit(1)).alias("__variants"),
        F.sum("__ood").alias("__ood"))
    valid = ~F.col("__null")
    stats = per_key.agg(
        F.sum("__n").alias("n_rows"),
        F.sum(F.when(F.col("__null"), F.col("__n")).otherwise(0)).alias("null_keys"),
        F.count(F.when(valid, 1)).alias("distinct_keys"),
        F.count(F.when(valid & (F.col("__n") > 1), 1)).alias("repeated_keys"),
        F.count(F.when(valid & (F.col("__variants") > 1), 1)).alias("conflicting_keys"),
        F.sum("__ood").alias("out_of_domain"))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    null_keys = F.coalesce(F.col("null_keys"), F.lit(0))
    return stats.select(
        F.lit(table).alias("table_name"),
        n_rows.cast("bigint").alias("n_rows"),
        null_keys.cast("bigint").alias("null_keys"),
        F.col("repeated_keys").cast("bigint"),
        (n_rows - F.col("distinct_keys") - null_keys).cast("bigint").alias("extra_rows"),
        F.col("conflicting_keys").cast("bigint"),
        F.coalesce(F.col("out_of_domain"), F.lit(0)).cast("bigint").alias("out_of_domain"))


def raw_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated, NULL and conflicting keys and out-of-domain values of every raw table."""
    reports = [key_report(read_raw(spark, source_dir, t), t, keys, _domain(t))
               for t, keys in RAW_KEYS.items()]
    return reduce(DataFrame.unionByName, reports)
