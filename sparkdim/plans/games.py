"""Basketball jobs: the box-score fact table, its checks and season reports.

Sources: ``game_details`` (one row per player, team and game, with repeated
copies), ``games`` (one row per game, with repeated copies) and ``teams``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdim.functions.expressions import contains_flag, parse_minutes
from sparkdim.operators.facts import build_fact, dedupe_copies, enrich, trailing_mean
from sparkdim.plans.common import Warehouse
from sparkdim.sources.raw import read_raw
from sparkdim.sources.schemas import MEASURES
from sparkdim.sources.store import merge_partitions, read_table, replace_table, write_partitions

FACT_KEYS = ["game_id", "dim_team_id", "dim_player_id"]
DETAIL_KEYS = ["game_id", "team_id", "player_id"]
MEASURE_NAMES = {m: ("m_turnovers" if m == "TO" else f"m_{m}") for m in MEASURES}
FACT_COLUMNS = (["game_id", "dim_game_date", "dim_season", "dim_team_id", "dim_player_id",
                 "dim_player_name", "dim_start_position", "dim_is_playing_at_home",
                 "dim_did_not_play", "dim_did_not_dress", "dim_not_with_team", "m_minutes"]
                + list(MEASURE_NAMES.values()))


def game_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "game_details")


def games(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per game; repeated game rows are copies."""
    return dedupe_copies(read_raw(spark, source_dir, "games"), ["game_id"])


def fact_rows(details: DataFrame, game_rows: DataFrame) -> DataFrame:
    """Typed box-score fact: one row per (game, team, player) with its game."""
    d = dedupe_copies(details, DETAIL_KEYS)
    header = game_rows.select("game_id", "game_date_est", "season", "home_team_id")
    dims = {
        "game_id": F.col("game_id"),
        "dim_game_date": F.col("game_date_est"),
        "dim_season": F.col("season"),
        "dim_team_id": F.col("team_id"),
        "dim_player_id": F.col("player_id"),
        "dim_player_name": F.col("player_name"),
        "dim_start_position": F.col("start_position"),
        "dim_is_playing_at_home": F.col("team_id") == F.col("home_team_id"),
        "dim_did_not_play": contains_flag(F.col("comment"), "DNP"),
        "dim_did_not_dress": contains_flag(F.col("comment"), "DND"),
        "dim_not_with_team": contains_flag(F.col("comment"), "NWT"),
        "m_minutes": parse_minutes(F.col("min")),
    }
    measures = {name: F.col(src) for src, name in MEASURE_NAMES.items()}
    return build_fact(d, header, "game_id", dims, measures)


def fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_rows(game_details(spark, source_dir), games(spark, source_dir))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    df = read_table(spark, path)
    return df.withColumn("dim_season", F.col("dim_season").cast("int")).select(*FACT_COLUMNS)


def fact_game_details_load(spark: SparkSession, source_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Store the deduplicated box-score fact partitioned by season and return it."""
    wh = Warehouse(spark, "fact_game_details", warehouse)
    write_partitions(fact(spark, source_dir), wh.path("fact_game_details"), "dim_season")
    return read_fact(spark, wh.path("fact_game_details"))


def fact_game_details_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row joined to every raw teams row of its team (copies repeat rows)."""
    teams = read_raw(spark, source_dir, "teams")
    return enrich(fact(spark, source_dir), teams, "dim_team_id", "team_id")


def merge_fact(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Upsert fact rows by key into the stored fact, rewriting only touched seasons.

    Touched are the seasons of the update and those in which its games stood
    before: a game whose season is corrected leaves the old one.
    """
    merge_partitions(spark, path, updates.select(*FACT_COLUMNS), FACT_KEYS, "dim_season", "game_id")


def fact_game_details_merge(spark: SparkSession, source_dir: str,
                            warehouse: str | None = None,
                            cutoff: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Load games before ``cutoff``, then merge the rest twice; return the stored fact."""
    wh = Warehouse(spark, "fact_merge", warehouse)
    path = wh.path("fact_game_details")
    g = games(spark, source_dir)
    details = game_details(spark, source_dir)
    early = g.where(F.col("game_date_est") < F.lit(cutoff)).select("game_id")
    batch1 = details.join(early, "game_id", "left_semi")
    batch2 = details.join(early, "game_id", "left_anti")
    merge_fact(spark, path, fact_rows(batch1, g))
    merge_fact(spark, path, fact_rows(batch2, g))
    merge_fact(spark, path, fact_rows(batch2, g))
    return read_fact(spark, path).select("game_id", "dim_game_date", "dim_season", "dim_team_id",
                                         "dim_player_id", "m_minutes", "m_pts")


def game_details_validate(spark: SparkSession, source_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    """Quarantine box-score rows with repeated copies, unknown games or unreadable minutes.

    One row per raw row and problem.  Stores the quarantine and the clean
    table (each distinct row without problems once); returns the quarantine.
    """
    wh = Warehouse(spark, "game_details_validate", warehouse)
    d = game_details(spark, source_dir)
    counted = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("__copies"))
    known = games(spark, source_dir).select("game_id", F.lit(True).alias("__known"))
    tagged = counted.join(known, "game_id", "left")
    bad_min = F.col("min").isNotNull() & parse_minutes(F.col("min")).isNull()
    tagged = tagged.withColumn("__unknown", F.col("__known").isNull()).withColumn("__badmin", bad_min)
    reasons = F.array(
        F.when(F.col("__copies") > 1, F.struct(F.lit("duplicate").alias("reason"),
                                                (F.col("__copies") - 1).alias("n"))),
        F.when(F.col("__unknown"), F.struct(F.lit("unknown_game").alias("reason"),
                                            F.col("__copies").alias("n"))),
        F.when(F.col("__badmin"), F.struct(F.lit("bad_minutes").alias("reason"),
                                           F.col("__copies").alias("n"))),
    )
    problems = tagged.select(*DETAIL_KEYS, "min",
                             F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("p"))
    quarantine = problems.select(*DETAIL_KEYS, "min", F.col("p.reason").alias("reason"),
                                 F.explode(F.sequence(F.lit(1), F.col("p.n"))).alias("__i"))
    replace_table(quarantine.drop("__i"), wh.path("game_details_quarantine"))
    clean = tagged.where(~F.col("__unknown") & ~F.col("__badmin")).select(*d.columns)
    replace_table(clean, wh.path("game_details_clean"))
    return read_table(spark, wh.path("game_details_quarantine")).select(*DETAIL_KEYS, "min", "reason")


def games_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per game and broken rule: repeated, postponed, same_team, unknown_team,
    winner_mismatch."""
    g = read_raw(spark, source_dir, "games")
    team_ids = read_raw(spark, source_dir, "teams").select("team_id").distinct()
    home = team_ids.select(F.col("team_id").alias("home_team_id"), F.lit(True).alias("__hk"))
    away = team_ids.select(F.col("team_id").alias("visitor_team_id"), F.lit(True).alias("__vk"))
    g = g.join(home, "home_team_id", "left").join(away, "visitor_team_id", "left")
    both = F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()
    home_won = F.coalesce(F.col("home_team_wins") == F.lit(1), F.lit(False))
    per_game = g.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max((F.col("pts_home").isNull() | F.col("pts_away").isNull()).cast("int")).alias("postponed"),
        F.max(F.coalesce(F.col("home_team_id") == F.col("visitor_team_id"), F.lit(False))
              .cast("int")).alias("same_team"),
        F.max((F.col("__hk").isNull() | F.col("__vk").isNull()).cast("int")).alias("unknown_team"),
        F.max((both & (home_won != (F.col("pts_home") > F.col("pts_away")))).cast("int"))
        .alias("winner_mismatch"),
    )
    issues = F.array(
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
        F.when(F.col("postponed") == 1, F.lit("postponed")),
        F.when(F.col("same_team") == 1, F.lit("same_team")),
        F.when(F.col("unknown_team") == 1, F.lit("unknown_team")),
        F.when(F.col("winner_mismatch") == 1, F.lit("winner_mismatch")),
    )
    return per_game.select("game_id", F.explode(F.filter(issues, lambda i: i.isNotNull()))
                           .alias("issue"), "n_rows")


def decided_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct games with a result."""
    return games(spark, source_dir).where(F.col("home_team_wins").isNotNull())


def team_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win-loss record of each team in each season, split home and away."""
    g = decided_games(spark, source_dir)
    sides = g.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"),
                 (F.col("home_team_wins") == 1).alias("win")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("home"),
                 (F.col("home_team_wins") == 0).alias("win")))))
    agg = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("win"), 1)).alias("wins"),
        F.count(F.when(F.col("win") & F.col("home"), 1)).alias("home_wins"),
        F.count(F.when(F.col("win") & ~F.col("home"), 1)).alias("away_wins"))
    return agg.select("season", "team_id", "games", "wins",
                      (F.col("games") - F.col("wins")).alias("losses"), "home_wins", "away_wins",
                      (F.col("wins").cast("double") / F.col("games")).alias("win_pct"))


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and wins of each side for every pair of teams that met in a season."""
    g = decided_games(spark, source_dir)
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(
        F.col("visitor_team_id"))
    p = g.select("season",
                 F.least("home_team_id", "visitor_team_id").alias("team_a"),
                 F.greatest("home_team_id", "visitor_team_id").alias("team_b"),
                 winner.alias("winner"))
    return p.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner") == F.col("team_a"), 1)).alias("wins_a"),
        F.count(F.when(F.col("winner") == F.col("team_b"), 1)).alias("wins_b"))


def season_totals(fact_df: DataFrame) -> DataFrame:
    g = fact_df.groupBy(F.col("dim_season").alias("season"), F.col("dim_player_id").alias("player_id"))
    return g.agg(
        F.max("dim_player_name").alias("player_name"),
        F.count("m_pts").alias("games_played"),
        F.coalesce(F.sum("m_pts"), F.lit(0)).cast("bigint").alias("total_pts"),
        F.count_distinct("dim_team_id").alias("n_teams"))


def player_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games played, points and distinct teams per player and season."""
    t = season_totals(fact(spark, source_dir))
    avg = F.when(F.col("games_played") > 0, F.col("total_pts") / F.col("games_played"))
    return t.select("season", "player_id", "player_name", "games_played", "total_pts",
                    avg.cast("double").alias("avg_pts"), "n_teams")


def top_scorers_per_season(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring players of each season, ties at the cut kept."""
    t = season_totals(fact(spark, source_dir))
    w = Window.partitionBy("season").orderBy(F.col("total_pts").desc())
    r = t.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k))
    return r.select("season", "player_id", "total_pts", F.col("rank").cast("int"))


def player_rolling_points(spark: SparkSession, source_dir: str, games_back: int = 5) -> DataFrame:
    """Mean points over each player's last ``games_back`` games played, at every game.

    Games are ordered by date, game and team; the mean is computed without
    putting one player's whole career in one task (see ``trailing_mean``).
    """
    f = fact(spark, source_dir).where(F.col("m_pts").isNotNull())
    f = f.select("game_id", F.col("dim_team_id").alias("team_id"),
                 F.col("dim_player_id").alias("player_id"),
                 F.col("dim_game_date").alias("game_date"), F.col("m_pts").alias("pts"))
    month = F.year("game_date") * F.lit(12) + F.month("game_date")
    out = trailing_mean(f, "player_id", ["game_date", "game_id", "team_id"], month, "pts",
                        games_back, keep=["game_id", "team_id", "player_id", "game_date", "pts"])
    return out.select("game_id", "team_id", "player_id", "game_date", "pts",
                      F.col("rolling_mean").alias("rolling_avg_pts"),
                      F.col("n_rows").alias("n_games"))


def game_details_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, points and wins by player and team, by player and season, and by team.

    All three groupings come from one scan.  Rows are first reduced to one per
    group and game, so a game that a player spent on both teams counts once
    and no distinct count is left for the groups themselves.
    """
    winner = games(spark, source_dir).select("game_id", F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).when(
        F.col("home_team_wins") == 0, F.col("visitor_team_id")).alias("winner"))
    rows = fact(spark, source_dir).join(winner, "game_id").select(
        "game_id", F.col("dim_player_id").alias("player_id"), F.col("dim_team_id").alias("team_id"),
        F.col("dim_season").alias("season"), "m_pts", F.coalesce(F.col("dim_team_id") == F.col("winner"), F.lit(False)).alias("won"))
    groupings = {"player_team": ["player_id", "team_id"], "player_season": ["player_id", "season"], "team": ["team_id"]}
    keys = ["player_id", "team_id", "season"]
    per_game = rows.groupingSets([[*g, "game_id"] for g in groupings.values()], *keys, "game_id").agg(
        F.grouping_id(*keys, "game_id").alias("unused"), F.sum("m_pts").alias("pts"), F.max("won").alias("won"))
    # A key that a grouping doesn't use sets its bit; the game is always used.
    names = {sum(8 >> i for i, k in enumerate(keys) if k not in g): name for name, g in groupings.items()}
    name = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("unused").cast("int"))
    return per_game.groupBy(name.alias("grouping"), *keys).agg(
        F.count(F.lit(1)).alias("games"), F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("total_pts"),
        F.count_if("won").alias("wins"))


def points_quantiles_approx(spark: SparkSession, source_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of points per player-game by season."""
    f = fact(spark, source_dir).where(F.col("m_pts").isNotNull())
    q = f.groupBy(F.col("dim_season").alias("season")).agg(
        F.percentile_approx("m_pts", [0.5, 0.9], accuracy).alias("q"))
    return q.select("season", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))
