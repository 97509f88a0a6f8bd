"""Exact distinct counts that can be merged, as bitmaps over numbered members.

A distinct count of a day can't be added to that of the next.  A bitmap with
one bit per member can: the members of a week are the bits that any of its days
has set.  Bits are cheap only if numbers are dense, so members with keys of any
kind, such as 64-bit ids, get a number once and keep it.

A bitmap is one 64-bit word and covers a bucket of 64 numbers.  A group has a
row for each bucket that it has members in: never more rows than members, so
many small groups cost no more than their members, and no row grows with the
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares that members are numbered in side by side; a large table wants more.
SLICES = 64

#: Numbers that a bitmap covers: the bits of a long.
WORD = 64


def number_members(members: DataFrame, member: str, known: DataFrame | None = None, slices: int = SLICES) -> DataFrame:
    """(member, number) of all distinct non-NULL members that ``known`` doesn't number yet.

    Numbers start at 1.  Members are dealt to slices by hash and counted
    within each, so numbering is no task for one machine, and numbers stay
    dense as slices are about equally large.
    """
    new = members.select(member).where(F.col(member).isNotNull()).distinct()
    share = F.pmod(F.xxhash64(member), F.lit(slices))
    row = F.row_number().over(Window.partitionBy("__slice").orderBy(member))
    if known is None:
        return new.withColumn("__slice", share).select(member, ((row - 1) * slices + F.col("__slice") + 1).alias("number"))
    taken = known.groupBy(F.pmod(F.col("number") - 1, F.lit(slices)).alias("__slice")).agg(
        (F.floor((F.max("number") - 1) / slices) + 1).alias("__taken"))
    new = new.join(known.select(member), member, "left_anti").withColumn("__slice", share).join(taken, "__slice", "left")
    return new.select(member, ((row - 1 + F.coalesce("__taken", F.lit(0))) * slices + F.col("__slice") + 1).alias("number"))


def member_bitmaps(rows: DataFrame, keys: Sequence[str | Column], number: str = "number") -> DataFrame:
    """(keys, bucket, members): the numbers found with each group of keys, as one bitmap per bucket."""
    at = F.col(number).cast("bigint") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(at, F.lit(WORD)).cast("int"))
    return rows.groupBy(*keys, F.floor(at / WORD).alias("bucket")).agg(F.bit_or(bit).alias("members"))


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """(keys, bucket, members): the bits that any bitmap of the group has set."""
    return bitmaps.groupBy(*keys, "bucket").agg(F.bit_or("members").alias("members"))


def count_members(bitmaps: DataFrame, keys: Sequence[str | Column], count: str) -> DataFrame:
    """(keys, count): distinct members of each group, which has at most one bitmap per bucket."""
    return bitmaps.groupBy(*keys).agg(F.sum(F.bit_count("members").cast("bigint")).alias(count))
