"""Cumulative dimensions: one snapshot row per entity per period holding all history so far.

The backfill builds every snapshot of a period range in one pass, without a
join per period: source rows are first reduced to one row per (key, period)
(partial aggregation before the shuffle), a running window per key then
accumulates history and carried attributes, and each active row is expanded
over the idle periods up to the key's next active period.  A window partition
holds one row per period of one key, so its size is bounded by the number of
periods whatever the number of source rows behind a key.

The step rolls a stored snapshot forward one period with one full outer join;
repeating the step from the first period gives the backfill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ITEMS = "__items"
ACTIVE = "is_active"
SINCE = "periods_since_active"


def period_rollup(source: DataFrame, keys: Sequence[str], period: str,
                  items: Sequence[str], item_order: Sequence[str],
                  values: dict[str, Column] | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Reduce source rows to one row per (key, period).

    Returns the keys, ``period``, the period's history elements as an array
    of ``struct(*items)`` sorted by ``item_order``, one column per entry of
    ``values`` (aggregate expressions over the period's rows), and each
    ``carry`` column as its greatest non-NULL value in the period.
    """
    keys = list(keys)
    order_fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(item_order)]
    element = F.struct(*order_fields, *[F.col(c).alias(c) for c in items])
    aggs = [F.sort_array(F.collect_list(element)).alias(ITEMS)]
    aggs += [expr.alias(name) for name, expr in (values or {}).items()]
    aggs += [F.max(c).alias(c) for c in carry]
    rolled = source.groupBy(*keys, period).agg(*aggs)
    strip = F.transform(F.col(ITEMS), lambda x: F.struct(*[x[c].alias(c) for c in items]))
    return rolled.withColumn(ITEMS, strip)


def cumulative_backfill(rollup: DataFrame, keys: Sequence[str], period: str,
                        start: int, end: int, history: str = "history",
                        snapshot: str = "snapshot_period",
                        carry: Sequence[str] = ()) -> DataFrame:
    """Every snapshot from each key's first active period through ``end``.

    ``rollup`` is the output of :func:`period_rollup`.  Output columns: the
    keys, ``snapshot``, ``history`` (all elements of periods <= snapshot,
    oldest period first), ``is_active``, ``periods_since_active``, the
    rollup's value columns taken from the latest active period, and the
    ``carry`` columns as their latest non-NULL value.
    """
    keys = list(keys)
    r = rollup.where((F.col(period) >= F.lit(start)) & (F.col(period) <= F.lit(end)))
    by_key = Window.partitionBy(*keys).orderBy(period)
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value_cols = [c for c in r.columns if c not in set(keys) | {period, ITEMS} | set(carry)]
    r = r.select(
        *keys, period, *value_cols,
        F.flatten(F.collect_list(ITEMS).over(running)).alias(history),
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in carry],
        F.lead(period).over(by_key).alias("__next"),
    )
    last = F.coalesce(F.col("__next") - F.lit(1), F.lit(end))
    out = r.withColumn(snapshot, F.explode(F.sequence(F.col(period), last)))
    return out.select(
        *keys, snapshot, history,
        (F.col(snapshot) == F.col(period)).alias(ACTIVE),
        (F.col(snapshot) - F.col(period)).alias(SINCE),
        *value_cols, *carry,
    )


def cumulative_snapshot(rollup: DataFrame, keys: Sequence[str], period: str, at: int, history: str = "history",
                        snapshot: str = "snapshot_period", carry: Sequence[str] = ()) -> DataFrame:
    """The snapshot of one period, as :func:`cumulative_backfill` has it, without making those before it.

    Each key's history is gathered once, so a task holds it once and not again for every active period.
    """
    keys = list(keys)
    r = rollup.where(F.col(period) <= F.lit(at))
    value_cols = [c for c in r.columns if c not in set(keys) | {period, ITEMS} | set(carry)]
    known = lambda c: F.when(F.col(c).isNotNull(), F.col(period))
    out = r.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period).alias("at"), F.col(ITEMS).alias("items")))).alias("__all"),
        F.max(period).alias("__last"),
        *[F.max_by(c, period).alias(c) for c in value_cols], *[F.max_by(c, known(c)).alias(c) for c in carry])
    return out.select(
        *keys, F.lit(at).alias(snapshot), F.flatten(F.transform("__all", lambda x: x["items"])).alias(history),
        (F.col("__last") == F.lit(at)).alias(ACTIVE), (F.lit(at) - F.col("__last")).alias(SINCE), *value_cols, *carry)


def cumulative_step(prev: DataFrame, today: DataFrame, keys: Sequence[str],
                    period_value: int, history: str = "history",
                    snapshot: str = "snapshot_period",
                    carry: Sequence[str] = (), since: str | None = SINCE) -> DataFrame:
    """Roll a stored snapshot forward to ``period_value``.

    ``prev`` is the snapshot of the previous period (any extra columns are
    carried); ``today`` is :func:`period_rollup` restricted to the new
    period, with its value columns already named like ``prev``'s.  A key in
    both appends today's elements; a key only in ``prev`` keeps everything and
    becomes inactive; a key only in ``today`` starts its history.  ``carry``
    columns keep their latest non-NULL value; ``since`` counts periods since
    the key was last active.
    """
    keys = list(keys)
    special = set(keys) | {snapshot, history, ACTIVE, ITEMS} | set(carry)
    if since:
        special.add(since)
    value_cols = [c for c in prev.columns if c not in special]
    y = prev.alias("y")
    t = today.withColumn("__today", F.lit(True)).alias("t")
    joined = y.join(t, keys, "full")
    active = F.coalesce(F.col("t.__today"), F.lit(False))
    hist = (F.when(F.col(f"y.{history}").isNull(), F.col(f"t.{ITEMS}"))
             .when(F.col(f"t.{ITEMS}").isNull(), F.col(f"y.{history}"))
             .otherwise(F.concat(F.col(f"y.{history}"), F.col(f"t.{ITEMS}"))))
    cols = [F.col(k) for k in keys]
    cols += [F.lit(period_value).alias(snapshot), hist.alias(history), active.alias(ACTIVE)]
    if since:
        cols.append(F.when(active, F.lit(0)).otherwise(F.col(f"y.{since}") + F.lit(1)).alias(since))
    cols += [F.when(active, F.col(f"t.{c}")).otherwise(F.col(f"y.{c}")).alias(c) for c in value_cols]
    cols += [F.coalesce(F.col(f"t.{c}"), F.col(f"y.{c}")).alias(c) for c in carry]
    return joined.select(*cols)


def history_growth(history: str, field: str) -> Column:
    """Latest over first value of ``field`` in the history; a zero first value divides by 1."""
    first = F.try_element_at(F.col(history), F.lit(1))[field].cast("double")
    latest = F.try_element_at(F.col(history), F.lit(-1))[field].cast("double")
    return latest / F.when(first == F.lit(0.0), F.lit(1.0)).otherwise(first)


def unnest_history(snapshot: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """Turn a history array back into one flat row per element."""
    return snapshot.select(*keys, F.inline(F.col(history)))
