"""Fact tables: deduplication, typed fact rows from detail and header, enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under a total ``order_by``.

    ``row_number() == 1`` lets Spark cut each key to one row on the map side
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing a key are identical copies."""
    return df.dropDuplicates(list(keys))


def build_fact(detail: DataFrame, header: DataFrame, on: str,
               dims: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """Join detail rows to their header row and project dimensions and measures.

    ``dims`` and ``measures`` map output names to expressions over the joined
    row, in output order.
    """
    joined = detail.join(header, on, "inner")
    return joined.select(*[e.alias(n) for n, e in dims.items()],
                         *[e.alias(n) for n, e in measures.items()])


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """All dimension columns followed by all fact columns, inner-joined on the keys."""
    j = dim.join(fact, dim[dim_key] == fact[fact_key], "inner")
    return j.select(*[dim[c] for c in dim.columns], *[fact[c] for c in fact.columns])


def trailing_mean(df: DataFrame, key: str, order_by: Sequence[str], bucket: Column,
                  value: str, rows: int, keep: Sequence[str]) -> DataFrame:
    """Mean of ``value`` over each row and up to ``rows - 1`` rows before it per ``key``.

    Spread over many tasks even when one key holds a large share of the rows:
    rows are numbered inside small (key, bucket) windows, buckets are turned
    into offsets by a window over one row per bucket, and each row then
    contributes to the ``rows`` positions it falls into, so one aggregation by
    (key, position) yields every mean.  ``bucket`` must grow with the order
    (a month of the row's date, say).  Returns ``keep`` columns plus
    ``rolling_mean`` and ``n_rows``.
    """
    d = df.withColumn("__bucket", bucket)
    in_bucket = Window.partitionBy(key, "__bucket").orderBy(*order_by)
    d = d.withColumn("__rn", F.row_number().over(in_bucket))
    sizes = d.groupBy(key, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    by_key = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "__bucket",
                           F.coalesce(F.sum("__size").over(by_key), F.lit(0)).alias("__offset"))
    d = d.join(offsets, [key, "__bucket"]).withColumn("__pos", F.col("__offset") + F.col("__rn"))
    spread = d.select(key, F.col(value).cast("double").alias("__v"),
                      F.struct(*[F.col(c) for c in keep]).alias("__row"),
                      F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("__lag"),
                      F.col("__pos"))
    spread = spread.withColumn("__target", F.col("__pos") + F.col("__lag"))
    agg = spread.groupBy(key, "__target").agg(
        F.avg("__v").alias("rolling_mean"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.max(F.when(F.col("__lag") == 0, F.col("__row"))).alias("__self"))
    out = agg.where(F.col("__self").isNotNull())
    return out.select(*[F.col("__self")[c].alias(c) for c in keep], "rolling_mean", "n_rows")
