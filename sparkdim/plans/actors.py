"""Actor jobs: the cumulative actors table, its type-2 history and reports.

Source: ``actor_films``, one row per credit of an actor in a film.  Repeated
credit rows (same actorid and filmid) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.functions.expressions import classify_tiers
from sparkdim.operators.cumulative import cumulative_backfill, cumulative_snapshot, cumulative_step, period_rollup
from sparkdim.operators.scd import covering_rows, scd2_backfill, scd2_increment, state_spans
from sparkdim.plans.common import Warehouse
from sparkdim.sources.bucketed import SnapshotTable
from sparkdim.sources.raw import read_raw
from sparkdim.sources.store import (ProgressLog, read_partition, read_table, replace_table,
                                    write_partitions, write_periods)

FIRST_YEAR = 1970
LAST_YEAR = 2022
SCD_AS_OF = 2021

# Quality class of an actor's year, by the mean rating of that year's films:
# strictly above 8 is star, above 7 good, above 6 average, anything else bad.
QUALITY_TIERS = [(8.0, "star"), (7.0, "good"), (6.0, "average")]
QUALITY_DEFAULT = "bad"
QUALITY_CLASSES = ["star", "good", "average", "bad"]

FILM = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("filmid", T.StringType()),
])
ACTORS_COLUMNS = ["actorid", "current_year", "actor", "films", "is_active", "quality_class"]
ACTORS_SCHEMA = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("current_year", T.IntegerType()),
    T.StructField("actor", T.StringType()),
    T.StructField("films", T.ArrayType(FILM)),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("quality_class", T.StringType()),
])
#: Stored tables keep their period last.
ACTORS_STORED = T.StructType([f for f in ACTORS_SCHEMA if f.name != "current_year"] + [ACTORS_SCHEMA["current_year"]])
SCD_STORED = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_date", T.IntegerType()),
    T.StructField("end_date", T.IntegerType()),
    T.StructField("current_year", T.IntegerType()),
])
SCD_COLUMNS = ["actorid", "actor", "quality_class", "is_active", "start_date", "end_date",
               "current_year"]


def credits(spark: SparkSession, source_dir: str, start: int | None = None,
            end: int | None = None, by_actor: bool = True) -> DataFrame:
    """Distinct credits: one row per (actorid, filmid), hash-partitioned by actor.

    Deduplication, the per-year rollup and the per-actor window all group by
    keys that start with actorid, so one shuffle by actorid serves all three;
    neither deduplication nor collecting film lists shrinks the rows, so
    map-side combining before separate shuffles would buy nothing.  A year
    range, when given, is applied before deduplication (copies are identical)
    so it reaches the Parquet scan.  Jobs that never need all of an actor's
    credits in one place pass ``by_actor=False`` and deduplicate on the full
    credit key, which spreads a very busy actor over many tasks.
    """
    raw = read_raw(spark, source_dir, "actor_films")
    if start is not None:
        raw = raw.where(F.col("year") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("year") <= F.lit(end))
    if by_actor:
        raw = raw.repartition("actorid")
    return raw.dropDuplicates(["actorid", "filmid"])


def actor_year_rollup(credit_rows: DataFrame) -> DataFrame:
    """One row per actor and year: the year's films by filmid, actor name and class."""
    return period_rollup(
        credit_rows, ["actorid"], "year",
        items=["film", "votes", "rating", "filmid"], item_order=["filmid"],
        values={
            "actor": F.max("actor"),
            "quality_class": classify_tiers(F.avg(F.col("rating").cast("double")),
                                            QUALITY_TIERS, QUALITY_DEFAULT),
        },
    )


def actors_snapshots(credit_rows: DataFrame, start: int = FIRST_YEAR,
                     end: int = LAST_YEAR, tasks: int | None = None) -> DataFrame:
    """Every yearly snapshot of the actors table in ``[start, end]``, in one pass, dealt to ``tasks`` tasks if given."""
    rolled = actor_year_rollup(credit_rows.where(F.col("year").between(start, end)))
    if tasks is not None:
        rolled = rolled.repartition(tasks, "actorid")
    snaps = cumulative_backfill(rolled, ["actorid"], "year", start, end,
                                history="films", snapshot="current_year")
    return snaps.select(*ACTORS_COLUMNS)


def actors_snapshot(credit_rows: DataFrame, year: int) -> DataFrame:
    """The snapshot of one year from all credits up to it."""
    rolled = actor_year_rollup(credit_rows.where(F.col("year").between(FIRST_YEAR, year)))
    return cumulative_snapshot(rolled, ["actorid"], "year", year, history="films", snapshot="current_year").select(*ACTORS_COLUMNS)


def actors_year_step(prev: DataFrame, credit_rows: DataFrame, year: int) -> DataFrame:
    """The actors snapshot of ``year`` from the previous snapshot and ``year``'s credits."""
    today = actor_year_rollup(credit_rows.where(F.col("year") == F.lit(year))).drop("year")
    out = cumulative_step(prev.select(*ACTORS_COLUMNS), today, ["actorid"], year,
                          history="films", snapshot="current_year", since=None)
    return out.select(*ACTORS_COLUMNS)


def build_actors(spark: SparkSession, source_dir: str, path: str,
                 start: int = FIRST_YEAR, end: int = LAST_YEAR) -> None:
    """Store the actors table for ``[start, end]`` at ``path``, partitioned by year."""
    write_periods(actors_snapshots(credits(spark, source_dir, start, end), start, end), path, "current_year")


def read_actors(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(
        "actorid", F.col("current_year").cast("int").alias("current_year"),
        "actor", "films", "is_active", "quality_class")


def actors_cumulative_backfill(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Build and store the cumulative actors table for 1970-2022 in one pass."""
    wh = Warehouse(spark, "actors", warehouse)
    build_actors(spark, source_dir, wh.path("actors"))
    return read_actors(spark, wh.path("actors"))


def actors_tables(spark: SparkSession, wh: Warehouse) -> tuple[SnapshotTable, SnapshotTable]:
    """The stored yearly snapshots and the stored type-2 histories, one version per year."""
    return (SnapshotTable(spark, wh.path("actors"), ACTORS_STORED, ["actorid"]),
            SnapshotTable(spark, wh.path("actors_history_scd"), SCD_STORED, ["actorid"]))


def append_year(spark: SparkSession, source_dir: str, table: SnapshotTable, year: int) -> None:
    """Append the actors snapshot of ``year`` from the stored year before and that year's credits alone."""
    prev = table.read(year - 1) if table.has(year - 1) else spark.createDataFrame([], ACTORS_SCHEMA)
    rows = table.by_bucket(credits(spark, source_dir, year, year, by_actor=False))
    table.write(actors_year_step(prev, rows, year))


def store_year(spark: SparkSession, source_dir: str, table: SnapshotTable, year: int) -> None:
    """Store the actors snapshot of one year from all credits up to it, unless it is stored.

    Credits are put together in tasks of Spark's choice; only the finished rows are dealt to the buckets, which are few.
    """
    if not table.has(year):
        rows = credits(spark, source_dir, FIRST_YEAR, year, by_actor=False).repartition("actorid")
        table.write(table.by_bucket(actors_snapshot(rows, year)))


def actors_cumulative_step(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None, year: int = LAST_YEAR) -> DataFrame:
    """Roll the stored actors table forward to ``year`` and append that year.

    The snapshot of the year before is used as it is stored, and made from
    the credits only if it isn't.
    """
    table, _ = actors_tables(spark, Warehouse(spark, "actors_step", warehouse))
    store_year(spark, source_dir, table, year - 1)
    append_year(spark, source_dir, table, year)
    return table.read(year).select(*ACTORS_COLUMNS)


def run_actors_yearly(spark: SparkSession, source_dir: str, path: str,
                      start: int = FIRST_YEAR, end: int = LAST_YEAR,
                      stop_after: int | None = None) -> None:
    """Build the actors table year by year from stored snapshots, resumably.

    Each year reads only the stored previous year and that year's credits,
    stores its partition (replacing any earlier copy of it) and then records
    the year as done, so a stop at any point resumes after the last done year.
    ``stop_after`` ends the run after that year, as a stop would.
    """
    log = ProgressLog(spark, path + "_progress")
    table = SnapshotTable(spark, path, ACTORS_STORED, ["actorid"])
    for year in range(start, end + 1):
        if log.is_done(year):
            continue
        append_year(spark, source_dir, table, year)
        log.mark_done(year)
        if stop_after is not None and year >= stop_after:
            return


def actors_backfill_restart(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None, stop_after: int = 1995) -> DataFrame:
    """Year-by-year build stopped after ``stop_after`` and restarted to the end."""
    wh = Warehouse(spark, "actors_restart", warehouse)
    path = wh.path("actors")
    run_actors_yearly(spark, source_dir, path, stop_after=stop_after)
    run_actors_yearly(spark, source_dir, path)
    return read_actors(spark, path)


def actors_snapshot_read(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None, year: int = 2010) -> DataFrame:
    """One stored year of the actors table, ordered by actor then actorid."""
    table, _ = actors_tables(spark, Warehouse(spark, "actors_read", warehouse))
    store_year(spark, source_dir, table, year)
    return (table.read(year).select("actor", "actorid", "current_year", "is_active")
                .orderBy(F.col("actor").asc_nulls_last(), F.col("actorid").asc_nulls_last()))


def actors_first_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first credited year and its number of distinct credits.

    The smallest year is a scalar subquery, evaluated once before the scan
    that counts that year's credits.
    """
    raw = read_raw(spark, source_dir, "actor_films")
    first = raw.select(F.min("year")).scalar()
    year_rows = raw.where(F.col("year") == first)
    return year_rows.groupBy(F.col("year").cast("int").alias("first_year")).agg(
        F.count_distinct("actorid", "filmid").alias("n_credits"))


def snapshots_for(spark: SparkSession, source_dir: str, actors_table: str | None) -> DataFrame:
    """The yearly snapshots: read from a stored actors table, or defined from the credits.

    Jobs that only need class and activity select a few columns, so when the
    snapshots are defined rather than read, Catalyst drops the film-list
    accumulation from the plan altogether.  Credits are then averaged per actor
    and year before they meet by actor, so a very busy actor sends few rows.
    Each of those few rows becomes many snapshots in the task that gets it, so
    they go to all shuffle partitions and aren't gathered in a few by their size.
    """
    if actors_table is not None:
        return read_actors(spark, actors_table)
    return actors_snapshots(credits(spark, source_dir, FIRST_YEAR, LAST_YEAR, by_actor=False),
                            tasks=int(spark.conf.get("spark.sql.shuffle.partitions")))


def _stored_scd(spark: SparkSession, source_dir: str, wh: Warehouse, as_of: int,
                actors_table: str | None = None) -> str:
    """Store the actors' type-2 history as of ``as_of``; return its path."""
    snaps = snapshots_for(spark, source_dir, actors_table)
    hist = scd2_backfill(snaps, ["actorid"], ["quality_class", "is_active"], "current_year",
                         as_of, carry=["actor"])
    write_partitions(hist.select(*SCD_COLUMNS), wh.path("actors_history_scd"), "current_year")
    return wh.path("actors_history_scd")


def read_scd(spark: SparkSession, path: str, as_of: int) -> DataFrame:
    hist = read_partition(spark, path, "current_year", as_of)
    return hist.select(*SCD_COLUMNS[:-1], F.col("current_year").cast("int").alias("current_year"))


def actors_history_scd_backfill(spark: SparkSession, source_dir: str,
                                warehouse: str | None = None, as_of: int = SCD_AS_OF,
                                actors_table: str | None = None) -> DataFrame:
    """Store and return the type-2 history of (quality_class, is_active) as of ``as_of``."""
    wh = Warehouse(spark, "actors_scd", warehouse)
    return read_scd(spark, _stored_scd(spark, source_dir, wh, as_of, actors_table), as_of)


def actors_history_scd_increment(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None, as_of: int = LAST_YEAR,
                                 actors_table: str | None = None) -> DataFrame:
    """Apply the ``as_of`` snapshot to the stored history of the year before.

    Both are used as they are stored.  A missing history is made from the
    snapshots, and a missing snapshot from the credits.
    """
    snapshots, histories = actors_tables(spark, Warehouse(spark, "actors_scd_inc", warehouse))
    if not histories.has(as_of - 1):
        seen = snapshots_for(spark, source_dir, actors_table).select("actorid", "current_year", "actor", "quality_class", "is_active")
        histories.write(histories.by_bucket(scd2_backfill(seen, ["actorid"], ["quality_class", "is_active"], "current_year",
                                                          as_of - 1, carry=["actor"])))
    if actors_table is not None:
        snapshot = read_actors(spark, actors_table).where(F.col("current_year") == F.lit(as_of))
    else:
        store_year(spark, source_dir, snapshots, as_of)
        snapshot = snapshots.read(as_of)
    append_history(histories, snapshot, as_of)
    return histories.read(as_of).select(*SCD_COLUMNS)


def append_history(histories: SnapshotTable, snapshot: DataFrame, as_of: int) -> None:
    """Store the history as of ``as_of`` beside the one of the year before, from that and the year's snapshot."""
    if histories.has(as_of - 1):
        history = histories.read(as_of - 1)
    else:
        history = histories.spark.createDataFrame([], SCD_STORED)
    histories.write(scd2_increment(history, snapshot, ["actorid"], ["quality_class", "is_active"], as_of - 1, as_of,
                                   carry=["actor"]))


def actors_history_scd_as_of(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                             as_of: int | None = None) -> DataFrame:
    """The stored actors histories: the version of one as-of year, or all versions.

    A year that was never stored gives no rows.  Without stored versions, those
    of 2021 and 2022 are written first, one after the other.
    """
    wh = Warehouse(spark, "actors_versions", warehouse)
    _, histories = actors_tables(spark, wh)
    if histories.is_empty():
        actors_history_scd_increment(spark, source_dir, wh.root)
    return histories.read(as_of).select(*SCD_COLUMNS)


def run_actors_years(spark: SparkSession, source_dir: str, root: str, start: int = FIRST_YEAR, end: int = LAST_YEAR,
                     stop_after: int | None = None) -> None:
    """For each year append the actors snapshot and the history as of it, resumably.

    A year is recorded as done once both are stored.  It reads the stored year
    before and its own credits, nothing else.
    """
    wh = Warehouse(spark, "actors_yearly", root)
    log = ProgressLog(spark, wh.path("_progress"))
    snapshots, histories = actors_tables(spark, wh)
    for year in range(start, end + 1):
        if log.is_done(year):
            continue
        append_year(spark, source_dir, snapshots, year)
        if snapshots.has(year):
            append_history(histories, snapshots.read(year), year)
        log.mark_done(year)
        if stop_after is not None and year >= stop_after:
            return


def actors_yearly_run(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      year: int = LAST_YEAR) -> DataFrame:
    """Bring the actors table and its history up to ``year``, year by year; summarise what each year stored."""
    wh = Warehouse(spark, "actors_yearly", warehouse)
    run_actors_years(spark, source_dir, wh.root, end=year)
    snapshots, histories = actors_tables(spark, wh)
    years = spark.range(FIRST_YEAR, year + 1).select(F.col("id").cast("int").alias("current_year"))
    actors = snapshots.read().groupBy("current_year").agg(F.count(F.lit(1)).alias("n_actors"), F.count_if("is_active").alias("n_active"))
    rows = histories.read().groupBy("current_year").agg(
        F.count(F.lit(1)).alias("n_history_rows"), F.count_if(F.col("start_date") == F.col("current_year")).alias("n_opened"))
    found = years.join(actors, "current_year", "left").join(rows, "current_year", "left")
    return found.fillna(0)


def actors_state_spans(spark: SparkSession, source_dir: str, as_of: int = SCD_AS_OF,
                       actors_table: str | None = None) -> DataFrame:
    """First and last year of each (class, activity) state per actor; spans may overlap."""
    snaps = snapshots_for(spark, source_dir, actors_table)
    spans = state_spans(snaps, ["actorid"], ["quality_class", "is_active"], "current_year",
                        as_of, carry=["actor"])
    return spans.select(*SCD_COLUMNS)


def actors_class_transitions(spark: SparkSession, source_dir: str,
                             actors_table: str | None = None) -> DataFrame:
    """Actors moving from each class to each class between consecutive years."""
    snaps = snapshots_for(spark, source_dir, actors_table).select(
        "actorid", "current_year", "quality_class")
    w = Window.partitionBy("actorid").orderBy("current_year")
    moves = snaps.select(
        F.col("current_year").alias("year"),
        F.lag("current_year").over(w).alias("prev_year"),
        F.lag("quality_class").over(w).alias("from_class"),
        F.col("quality_class").alias("to_class"),
    ).where(F.col("prev_year") == F.col("year") - F.lit(1))
    return moves.groupBy("year", "from_class", "to_class").agg(F.count(F.lit(1)).alias("n_actors"))


def actor_films_validate(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    """Split raw credits into a clean distinct-credit table and a quarantine.

    Bad rows: NULL actorid, filmid or year, rating outside 0-10, or negative
    votes.  Stores the quarantine, the clean table and a one-row report of the
    number of repeated rows removed; returns the clean table.
    """
    wh = Warehouse(spark, "actor_films_validate", warehouse)
    raw = read_raw(spark, source_dir, "actor_films")
    bad = (F.col("actorid").isNull() | F.col("filmid").isNull() | F.col("year").isNull()
           | (F.coalesce(F.col("rating"), F.lit(0.0)) < F.lit(0.0))
           | (F.coalesce(F.col("rating"), F.lit(0.0)) > F.lit(10.0))
           | (F.coalesce(F.col("votes"), F.lit(0)) < F.lit(0)))
    flagged = raw.withColumn("__bad", bad)
    replace_table(flagged.where("__bad").drop("__bad"), wh.path("actor_films_quarantine"))
    good = flagged.where(~F.col("__bad")).drop("__bad")
    # One pass over the good rows both deduplicates and counts the copies removed.
    grouped = good.groupBy("actorid", "filmid").agg(
        *[F.first(c).alias(c) for c in ["actor", "film", "year", "votes", "rating"]],
        F.count(F.lit(1)).alias("__copies"))
    clean_cols = ["actor", "actorid", "film", "year", "votes", "rating", "filmid"]
    replace_table(grouped.select(*clean_cols, "__copies"), wh.path("__staged"))
    staged = read_table(spark, wh.path("__staged"))
    replace_table(staged.select(*clean_cols), wh.path("actor_films_clean"))
    report = staged.agg(F.sum(F.col("__copies") - F.lit(1)).alias("repeated_rows_removed"))
    replace_table(report, wh.path("actor_films_report"))
    return read_table(spark, wh.path("actor_films_clean")).select(*clean_cols)


def actor_top_films(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Each actor's ``k`` most-voted distinct films, ties broken by filmid.

    Spark cuts each task's rows to the top ``k`` per actor before the shuffle
    by actor, so a very busy actor sends at most ``k`` rows per task.
    """
    c = credits(spark, source_dir, by_actor=False).where(F.col("votes").isNotNull())
    w = Window.partitionBy("actorid").orderBy(F.col("votes").desc(), F.col("filmid").asc())
    ranked = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select("actorid", F.col("rank").cast("int").alias("rank"), "filmid", "film",
                         "votes", "year")


def actors_scd_point_lookup(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None, as_of: int = LAST_YEAR,
                            actors_table: str | None = None) -> DataFrame:
    """Each credit with the class and activity its actor held the year before.

    See :func:`covering_rows` for how a year finds the history row it lies in.
    """
    wh = Warehouse(spark, "actors_lookup", warehouse)
    hist = read_scd(spark, _stored_scd(spark, source_dir, wh, as_of, actors_table), as_of)
    c = credits(spark, source_dir, by_actor=False).select("actorid", "filmid", "year", (F.col("year") - 1).alias("before"))
    out = covering_rows(c, hist.select("actorid", "start_date", "end_date", "quality_class", "is_active"), ["actorid"], "before")
    return out.select("actorid", "filmid", "year", F.col("quality_class").alias("prior_class"),
                      F.col("is_active").alias("prior_active"))


def actor_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per actor: career span, films, active years, votes and mean rating.

    A compact actor dimension from the distinct credits; the mean rating is
    over credits with a rating, in double precision.
    """
    c = credits(spark, source_dir, by_actor=False)
    return c.groupBy("actorid").agg(
        F.max("actor").alias("actor"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_films"),
        F.count_distinct("year").alias("active_years"),
        F.sum("votes").cast("bigint").alias("total_votes"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"))
