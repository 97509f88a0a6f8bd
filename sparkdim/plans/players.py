"""Player jobs: the cumulative players table, its type-2 history and reports.

Source: ``player_seasons``, one row per player per season.  Repeated rows of
one (player_name, season) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.functions.expressions import classify_tiers
from sparkdim.operators.cumulative import (SINCE, cumulative_backfill, cumulative_step,
                                           history_growth, period_rollup, unnest_history)
from sparkdim.operators.scd import scd2_backfill, scd2_increment, scd2_streaks
from sparkdim.plans.common import Warehouse
from sparkdim.sources.bucketed import SnapshotTable
from sparkdim.sources.raw import read_raw
from sparkdim.sources.store import ProgressLog, read_partition, read_table, write_partitions, write_periods

FIRST_SEASON = 1996
LAST_SEASON = 2023
SCD_AS_OF = 2021

# Scoring class of a season by points per game: strictly above 20 is star,
# above 15 good, anything else bad.
SCORING_TIERS = [(20.0, "star"), (15.0, "good")]
SCORING_DEFAULT = "bad"

ATTRIBUTES = ["height", "college", "country", "draft_year", "draft_number"]
SEASON_STAT = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("gp", T.IntegerType()),
    T.StructField("pts", T.FloatType()),
    T.StructField("reb", T.FloatType()),
    T.StructField("ast", T.FloatType()),
])
PLAYERS_COLUMNS = ["player_name", "current_season", *ATTRIBUTES, "season_stats",
                   "scoring_class", "years_since_last_season", "is_active"]
PLAYERS_SCHEMA = T.StructType(
    [T.StructField("player_name", T.StringType()), T.StructField("current_season", T.IntegerType())]
    + [T.StructField(a, T.StringType()) for a in ATTRIBUTES]
    + [T.StructField("season_stats", T.ArrayType(SEASON_STAT)),
       T.StructField("scoring_class", T.StringType()),
       T.StructField("years_since_last_season", T.IntegerType()),
       T.StructField("is_active", T.BooleanType())]
)
#: Stored tables keep their period last.
PLAYERS_STORED = T.StructType([f for f in PLAYERS_SCHEMA if f.name != "current_season"] + [PLAYERS_SCHEMA["current_season"]])
SCD_STORED = T.StructType([
    T.StructField("player_name", T.StringType()),
    T.StructField("scoring_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_season", T.IntegerType()),
    T.StructField("end_season", T.IntegerType()),
    T.StructField("current_season", T.IntegerType()),
])
SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season",
               "current_season"]


def seasons(spark: SparkSession, source_dir: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Distinct player seasons of a range, by default all, hash-partitioned by player.

    One shuffle by player_name serves deduplication, the per-season rollup
    and the per-player window.
    """
    raw = read_raw(spark, source_dir, "player_seasons")
    if first is not None:
        raw = raw.where(F.col("season") >= F.lit(first))
    if last is not None:
        raw = raw.where(F.col("season") <= F.lit(last))
    return raw.repartition("player_name").dropDuplicates(["player_name", "season"])


def player_season_rollup(rows: DataFrame) -> DataFrame:
    """One row per player and season: its stats element, class and attributes."""
    return period_rollup(
        rows, ["player_name"], "season",
        items=["season", "gp", "pts", "reb", "ast"], item_order=["season"],
        values={"scoring_class": classify_tiers(F.max("pts"), SCORING_TIERS, SCORING_DEFAULT)},
        carry=ATTRIBUTES,
    )


def players_snapshots(rows: DataFrame, start: int = FIRST_SEASON,
                      end: int = LAST_SEASON) -> DataFrame:
    """Every season snapshot of the players table in ``[start, end]``, in one pass."""
    rolled = player_season_rollup(rows.where(F.col("season").between(start, end)))
    snaps = cumulative_backfill(rolled, ["player_name"], "season", start, end,
                                history="season_stats", snapshot="current_season",
                                carry=ATTRIBUTES)
    return snaps.withColumnRenamed(SINCE, "years_since_last_season").select(*PLAYERS_COLUMNS)


def players_season_step(prev: DataFrame, rows: DataFrame, season: int) -> DataFrame:
    """The players snapshot of ``season`` from the previous snapshot and its rows."""
    today = player_season_rollup(rows.where(F.col("season") == F.lit(season))).drop("season")
    out = cumulative_step(prev.select(*PLAYERS_COLUMNS), today, ["player_name"], season,
                          history="season_stats", snapshot="current_season",
                          carry=ATTRIBUTES, since="years_since_last_season")
    return out.select(*PLAYERS_COLUMNS)


def build_players(spark: SparkSession, source_dir: str, path: str,
                  start: int = FIRST_SEASON, end: int = LAST_SEASON) -> None:
    write_periods(players_snapshots(seasons(spark, source_dir), start, end), path, "current_season")


def read_players(spark: SparkSession, path: str) -> DataFrame:
    df = read_table(spark, path)
    return df.withColumn("current_season", F.col("current_season").cast("int")).select(
        *PLAYERS_COLUMNS)


def players_cumulative_backfill(spark: SparkSession, source_dir: str,
                                warehouse: str | None = None) -> DataFrame:
    """Build and store the cumulative players table for 1996-2023 in one pass."""
    wh = Warehouse(spark, "players", warehouse)
    build_players(spark, source_dir, wh.path("players"))
    return read_players(spark, wh.path("players"))


def append_season(spark: SparkSession, source_dir: str, table: SnapshotTable, season: int) -> None:
    """Append the players snapshot of ``season`` from the stored season before and that season's rows alone."""
    prev = table.read(season - 1) if table.has(season - 1) else spark.createDataFrame([], PLAYERS_SCHEMA)
    table.write(players_season_step(prev, table.by_bucket(seasons(spark, source_dir, season, season)), season))


def store_season(spark: SparkSession, source_dir: str, table: SnapshotTable, season: int) -> None:
    """Store the players snapshot of one season from all rows up to it, unless it is stored."""
    if not table.has(season):
        every = players_snapshots(seasons(spark, source_dir, FIRST_SEASON, season), FIRST_SEASON, season)
        table.write(table.by_bucket(every.where(F.col("current_season") == F.lit(season))))


def players_cumulative_step(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None, season: int = 2022) -> DataFrame:
    """Roll the stored players table forward to ``season`` and append it.

    The snapshot of the season before is used as it is stored, and made from
    the raw rows only if it isn't.
    """
    wh = Warehouse(spark, "players_step", warehouse)
    table = SnapshotTable(spark, wh.path("players"), PLAYERS_STORED, ["player_name"])
    store_season(spark, source_dir, table, season - 1)
    append_season(spark, source_dir, table, season)
    return table.read(season).select(*PLAYERS_COLUMNS)


def run_players_seasonal(spark: SparkSession, source_dir: str, path: str,
                         start: int = FIRST_SEASON, end: int = LAST_SEASON,
                         stop_after: int | None = None) -> None:
    """Build the players table season by season from stored snapshots, resumably."""
    log = ProgressLog(spark, path + "_progress")
    table = SnapshotTable(spark, path, PLAYERS_STORED, ["player_name"])
    for season in range(start, end + 1):
        if log.is_done(season):
            continue
        append_season(spark, source_dir, table, season)
        log.mark_done(season)
        if stop_after is not None and season >= stop_after:
            return


def players_backfill_restart(spark: SparkSession, source_dir: str,
                             warehouse: str | None = None, stop_after: int = 2005) -> DataFrame:
    """Season-by-season build stopped after ``stop_after`` and restarted to the end."""
    wh = Warehouse(spark, "players_restart", warehouse)
    path = wh.path("players")
    run_players_seasonal(spark, source_dir, path, stop_after=stop_after)
    run_players_seasonal(spark, source_dir, path)
    return read_players(spark, path)


def _players_table(spark: SparkSession, source_dir: str, players_table: str | None) -> DataFrame:
    """Season snapshots: read from a stored players table, or defined from the seasons.

    When defined, jobs that select a few columns let Catalyst drop the
    season-history accumulation from the plan.
    """
    if players_table is not None:
        return read_players(spark, players_table)
    return players_snapshots(seasons(spark, source_dir))


def players_scd_streaks(spark: SparkSession, source_dir: str,
                        players_table: str | None = None) -> DataFrame:
    """Runs of unchanged scoring class per player over all seasons."""
    snaps = _players_table(spark, source_dir, players_table)
    return scd2_streaks(snaps, ["player_name"], ["scoring_class"], "current_season")


def _scd(snaps: DataFrame, as_of: int) -> DataFrame:
    hist = scd2_backfill(snaps, ["player_name"], ["scoring_class", "is_active"],
                         "current_season", as_of, start="start_season", end="end_season",
                         as_of_col="current_season")
    return hist.select(*SCD_COLUMNS)


def read_players_scd(spark: SparkSession, path: str, as_of: int) -> DataFrame:
    hist = read_partition(spark, path, "current_season", as_of)
    return hist.withColumn("current_season", F.col("current_season").cast("int")).select(
        *SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, source_dir: str,
                         warehouse: str | None = None, as_of: int = SCD_AS_OF,
                         players_table: str | None = None) -> DataFrame:
    """Type-2 history of (scoring_class, is_active) per player as of ``as_of``."""
    wh = Warehouse(spark, "players_scd", warehouse)
    snaps = _players_table(spark, source_dir, players_table)
    write_partitions(_scd(snaps, as_of), wh.path("players_scd"), "current_season")
    return read_players_scd(spark, wh.path("players_scd"), as_of)


def players_scd_increment(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None, as_of: int = 2022,
                          players_table: str | None = None) -> DataFrame:
    """Apply the ``as_of`` players snapshot to the stored history of the season before.

    Both are used as they are stored.  A missing history is made from the
    snapshots, and a missing snapshot from the raw rows.
    """
    wh = Warehouse(spark, "players_scd_inc", warehouse)
    histories = SnapshotTable(spark, wh.path("players_scd"), SCD_STORED, ["player_name"])
    if not histories.has(as_of - 1):
        seen = _players_table(spark, source_dir, players_table).select("player_name", "current_season", "scoring_class", "is_active")
        histories.write(histories.by_bucket(_scd(seen, as_of - 1)))
    if players_table is not None:
        snapshot = read_players(spark, players_table).where(F.col("current_season") == F.lit(as_of))
    else:
        snapshots = SnapshotTable(spark, wh.path("players"), PLAYERS_STORED, ["player_name"])
        store_season(spark, source_dir, snapshots, as_of)
        snapshot = snapshots.read(as_of)
    histories.write(scd2_increment(
        histories.read(as_of - 1), snapshot, ["player_name"], ["scoring_class", "is_active"], as_of - 1, as_of,
        start="start_season", end="end_season", as_of_col="current_season"))
    return histories.read(as_of).select(*SCD_COLUMNS)


def player_points_growth(spark: SparkSession, source_dir: str, season: int = 2001,
                         players_table: str | None = None) -> DataFrame:
    """Latest over first season's points for each player of one snapshot, most improved first."""
    snap = _players_table(spark, source_dir, players_table).where(F.col("current_season") == F.lit(season))
    out = snap.select("player_name", history_growth("season_stats", "pts").alias("growth"))
    return out.orderBy(F.col("growth").desc_nulls_last(), F.col("player_name").asc_nulls_last())


def player_history_unnest(spark: SparkSession, source_dir: str, season: int = 2001,
                          players_table: str | None = None) -> DataFrame:
    """One snapshot's season history back as flat season rows."""
    snap = _players_table(spark, source_dir, players_table).where(F.col("current_season") == F.lit(season))
    return unnest_history(snap, ["player_name"], "season_stats")


def players_class_counts(spark: SparkSession, source_dir: str,
                         players_table: str | None = None) -> DataFrame:
    """Players per season and scoring class, and how many of them played that season."""
    snaps = _players_table(spark, source_dir, players_table)
    return snaps.groupBy("current_season", "scoring_class").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.count(F.when(F.col("is_active"), 1)).alias("n_active"))
