"""Column-level building blocks: tier labels, minutes, bit masks, JSON bags.

All of them are Spark built-in expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF


def _bit(position: Column) -> Column:
    """``1 << position`` as a bigint, for a column position."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def classify_tiers(metric: Column, tiers: Sequence[tuple[float, str]], default: str) -> Column:
    """Label ``metric`` by the first threshold it strictly exceeds.

    ``tiers`` is ``[(threshold, label), ...]`` from the highest threshold down;
    a value exactly on a threshold falls to the next label, and a NULL metric
    gets ``default``.
    """
    expr = None
    for threshold, label in tiers:
        cond = metric > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def parse_minutes(text: Column) -> Column:
    """Minutes played from ``M:SS`` text as a float.

    The first part plus the second over 60; no second part counts as 0 and
    further parts are ignored.  NULL text, or a first or present second part
    that is not one or more ASCII digits, gives NULL.
    """
    parts = F.split(text, ":", -1)
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    digits = r"^[0-9]+\z"  # \z: end of text, so a trailing newline does not pass
    ok = first.rlike(digits) & (second.isNull() | second.rlike(digits))
    value = first.cast("double") + F.coalesce(second.cast("double"), F.lit(0.0)) / F.lit(60.0)
    return F.when(text.isNotNull() & ok, value.cast("float"))


def contains_flag(text: Column, code: str) -> Column:
    """True when ``text`` contains ``code`` (case-sensitive); NULL text is False."""
    return F.coalesce(text.contains(code), F.lit(False))


def age_bitmap(dates: Column, as_of: Column, top_bit_age: int = 0, width: int = 32) -> Column:
    """Pack dates into a ``width``-bit mask, newest on the left.

    A date of age ``a`` days before ``as_of`` sets bit ``width - 1 - a +
    top_bit_age``; ages that fall outside the mask are dropped.  With
    ``top_bit_age=0`` the as-of day is the highest bit.  The result is a
    non-negative bigint below ``2**width``.
    """
    lo = top_bit_age
    hi = width - 1 + top_bit_age
    ages = F.transform(dates, lambda d: F.datediff(as_of, d))
    kept = F.filter(ages, lambda a: (a >= F.lit(lo)) & (a <= F.lit(hi)))
    return F.aggregate(
        kept,
        F.lit(0).cast("bigint"),
        lambda acc, a: acc.bitwiseOR(_bit(F.lit(hi) - a)),
    )


def weighted_bitmap(dates: Column, as_of: Column, exponent_base: int = 32, width: int = 32) -> Column:
    """Sum of ``2**(exponent_base - age)`` over the dates, keeping the low ``width`` bits.

    This is the literal weight-sum form of the activity mask: ages whose
    weight lands at or above bit ``width`` contribute nothing.
    """
    ages = F.transform(dates, lambda d: F.datediff(as_of, d))
    kept = F.filter(ages, lambda a: (F.lit(exponent_base) - a >= F.lit(0))
                    & (F.lit(exponent_base) - a < F.lit(width)))
    total = F.aggregate(
        kept,
        F.lit(0).cast("bigint"),
        lambda acc, a: acc + _bit(F.lit(exponent_base) - a),
    )
    return total.bitwiseAND(F.lit(MASK32 if width == 32 else (1 << width) - 1))


def bits_string(mask: Column, width: int = 32) -> Column:
    """``mask`` as ``width`` characters of '0'/'1', highest bit first."""
    return F.lpad(F.bin(mask), width, "0")


def any_bits(mask: Column, pattern: int) -> Column:
    """True when ``mask`` shares any set bit with ``pattern``."""
    return F.bit_count(mask.bitwiseAND(F.lit(pattern))) > F.lit(0)


def json_object(columns: dict[str, Column]) -> Column:
    """A JSON object text with the given keys, keeping NULL values as null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in columns.items()]),
                     {"ignoreNullFields": "false"})
