"""Stored tables with declared columns, types and keys, checked before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.session import stored
from sparkdim.sources.store import replace_table, write_periods


class InvalidTable(ValueError):
    """Rows that a stored table must not take."""


def check_columns(rows: DataFrame, name: str, schema: T.StructType) -> None:
    """Raise an error if the columns differ from the declared ones in names, order or types."""
    found, wanted = ([(f.name, f.dataType.simpleString()) for f in s.fields] for s in (rows.schema, schema))
    if found != wanted:
        raise InvalidTable(f"{name}: unexpected columns {sorted(set(found) - set(wanted))}, "
                           f"missing {sorted(set(wanted) - set(found))}, or another order than {[c for c, _ in wanted]}")


def check_key(rows: DataFrame, name: str, keys: list[str]) -> None:
    """Raise an error if a key repeats or holds a NULL.  Reads the key columns only.

    Hashes of the keys are compared first, as they are much shorter; the keys
    themselves are looked at only if some hash repeats.
    """
    missing = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda x: x)
    hashes = rows.groupBy(F.xxhash64(*keys).alias("hash")).agg(F.count(F.lit(1)).alias("rows"), F.max(missing).alias("missing"))
    if hashes.where(F.col("missing") | (F.col("rows") > 1)).isEmpty():
        return
    bad = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(missing | (F.col("rows") > 1)).limit(5).collect()
    if bad:
        raise InvalidTable(f"{name}: repeated or NULL keys, such as {[r.asDict() for r in bad]}")


def write_checked(rows: DataFrame, path: str, name: str, schema: T.StructType, keys: list[str],
                  partition: str | None = None) -> None:
    """Replace a stored table, or the partitions that ``rows`` holds, if the rows fit their declaration.

    Columns are checked before any work is done.  Rows are then computed once
    into the shared folder, their keys are checked there, and only a valid
    table replaces the stored one.
    """
    check_columns(rows, name, schema)
    made = stored(rows, f"checked_{name}")
    check_key(made, name, keys)
    if partition:
        write_periods(made, path, partition)
    else:
        replace_table(made, path)
