"""Type-2 slowly changing dimensions from cumulative snapshots.

A history row is one unbroken run (streak) of the same tracked state of a
key, with inclusive first and last periods, stamped with the as-of period it
was computed for.  Tracked values are compared NULL-safely, and a gap in a
key's periods starts a new streak, so the backfill and the incremental step
agree on sparse as well as dense snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _streaks(s: DataFrame, keys: list[str], tracked: list[str], period: str,
             carry: Sequence[str], start: str, end: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(period)
    state = F.struct(*tracked)
    prev_state = F.lag(state).over(w)
    prev_period = F.lag(period).over(w)
    changed = (prev_state.isNull()
               | ~state.eqNullSafe(prev_state)
               | (F.col(period) != prev_period + F.lit(1)))
    s = s.withColumn("__change", changed.cast("int"))
    s = s.withColumn("__streak", F.sum("__change").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = s.groupBy(*keys, "__streak").agg(
        *[F.first(c).alias(c) for c in tracked],
        *[F.max_by(c, period).alias(c) for c in carry],
        F.min(period).alias(start),
        F.max(period).alias(end),
    )
    return out.select(*keys, *carry, *tracked, start, end)


def scd2_backfill(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  period: str, as_of: int, carry: Sequence[str] = (),
                  start: str = "start_date", end: str = "end_date",
                  as_of_col: str = "current_year") -> DataFrame:
    """One row per key and streak of equal ``tracked`` values up to ``as_of``.

    ``carry`` columns take their value from the streak's last period.  The
    window partition is one key's snapshots, one row per period.
    """
    keys, tracked = list(keys), list(tracked)
    s = snapshots.where(F.col(period) <= F.lit(as_of)).select(*keys, period, *tracked, *carry)
    out = _streaks(s, keys, tracked, period, carry, start, end)
    return out.withColumn(as_of_col, F.lit(as_of))


def scd2_streaks(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                 period: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Runs of unchanged ``tracked`` values over all periods, without an as-of stamp."""
    keys, tracked = list(keys), list(tracked)
    s = snapshots.select(*keys, period, *tracked)
    return _streaks(s, keys, tracked, period, (), start, end)


def state_spans(snapshots: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                period: str, as_of: int, carry: Sequence[str] = (),
                start: str = "start_date", end: str = "end_date",
                as_of_col: str = "current_year") -> DataFrame:
    """First and last period each key ever held each state; spans may overlap.

    A state left and later resumed gives one row spanning both.  ``carry``
    columns take their greatest value over the state's periods.
    """
    keys, tracked = list(keys), list(tracked)
    s = snapshots.where(F.col(period) <= F.lit(as_of))
    out = s.groupBy(*keys, *tracked).agg(
        *[F.max(c).alias(c) for c in carry],
        F.min(period).alias(start),
        F.max(period).alias(end),
    )
    return out.select(*keys, *carry, *tracked, start, end, F.lit(as_of).alias(as_of_col))


def scd2_increment(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], prev_as_of: int, as_of: int,
                   carry: Sequence[str] = (), start: str = "start_date",
                   end: str = "end_date", as_of_col: str = "current_year") -> DataFrame:
    """Apply the snapshot of period ``as_of`` to a history computed as of ``prev_as_of``.

    Rows closed before ``prev_as_of`` pass through.  An open row whose state
    equals the snapshot's is extended and takes the snapshot's ``carry``
    values; a changed one stays closed and a new ``[as_of, as_of]`` row opens;
    a new key opens a row; an open row whose key is missing stays as it is.
    One full outer join of open rows to the snapshot does all four cases.
    """
    keys, tracked = list(keys), list(tracked)
    value_cols = list(carry) + tracked
    closed = history.where(F.col(end) < F.lit(prev_as_of))
    open_rows = history.where(F.col(end) >= F.lit(prev_as_of))
    h = open_rows.withColumn("__h", F.lit(True)).alias("h")
    s = snapshot.select(*keys, *value_cols).withColumn("__s", F.lit(True)).alias("s")
    j = h.join(s, keys, "full")
    has_h = F.col("h.__h").isNotNull()
    has_s = F.col("s.__s").isNotNull()
    same = F.struct(*[F.col(f"h.{c}") for c in tracked]).eqNullSafe(
        F.struct(*[F.col(f"s.{c}") for c in tracked]))

    def row(src: str, first, last):
        return F.struct(*[F.col(f"{src}.{c}").alias(c) for c in value_cols],
                        first.cast("int").alias(start), last.cast("int").alias(end))

    kept = row("h", F.col(f"h.{start}"), F.col(f"h.{end}"))
    extended = F.struct(*[F.col(f"s.{c}").alias(c) for c in carry],
                        *[F.col(f"h.{c}").alias(c) for c in tracked],
                        F.col(f"h.{start}").cast("int").alias(start),
                        F.lit(as_of).cast("int").alias(end))
    opened = row("s", F.lit(as_of), F.lit(as_of))
    rows = (F.when(has_h & ~has_s, F.array(kept))
             .when(~has_h & has_s, F.array(opened))
             .when(same, F.array(extended))
             .otherwise(F.array(kept, opened)))
    changed = j.select(*keys, F.inline(rows))
    cols = [*keys, *carry, *tracked, start, end]
    result = changed.select(*cols).unionByName(closed.select(*cols))
    return result.withColumn(as_of_col, F.lit(as_of))


def covering_rows(points: DataFrame, history: DataFrame, keys: Sequence[str], point: str, start: str = "start_date",
                  end: str = "end_date", width: int | None = None) -> DataFrame:
    """Each row of ``points`` with the columns of its key's history row that covers ``point``, or NULLs.

    Periods are whole numbers or dates, ``end`` included; a key's history
    rows must not overlap.  Time is cut into bins of ``width`` periods, by
    default the mean length of a history row.  A history row is copied to the
    bins it touches, about two, and a point has one bin, so the rest is an
    equality join on key and bin that spreads a busy key over many tasks.
    """
    keys = list(keys)
    number = lambda df, c: F.unix_date(c) if df.schema[c].dataType.typeName() == "date" else F.col(c)
    first, last = number(history, start), number(history, end)
    if width is None:
        width = int(history.agg(F.ceil(F.avg(last - first + 1))).first()[0] or 1)
    bin_of = lambda x: F.floor(x / F.lit(width))
    h = history.select(*keys, *[c for c in history.columns if c not in keys], first.alias("__first"), last.alias("__last"),
                       F.explode(F.sequence(bin_of(first), bin_of(last))).alias("__bin"))
    p = points.withColumn("__at", number(points, point)).withColumn("__bin", bin_of(F.col("__at")))
    same = [p[k] == h[k] for k in [*keys, "__bin"]] + [F.col("__at").between(F.col("__first"), F.col("__last"))]
    out = p.join(h, reduce(lambda a, b: a & b, same), "left")
    return out.select(*[p[c] for c in points.columns], *[h[c] for c in history.columns if c not in keys])
