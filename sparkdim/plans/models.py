"""Predictive jobs over the basketball tables."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdim.operators.facts import dedupe_copies
from sparkdim.plans.games import decided_games
from sparkdim.session import stored
from sparkdim.sources.raw import read_raw

FORM_FEATURES = ["home_form", "visitor_form", "home_long_form", "visitor_long_form", "home_home_form", "visitor_away_form",
                 "home_games_before", "visitor_games_before"]
#: Games that long form looks back over, as a multiple of those of form.
LONG = 5
#: How strongly weights may be held back; the last leaves little but the overall home-win rate.
PENALTIES = [0.001, 0.01, 0.1, 1.0, 10.0]


def team_form(game_rows: DataFrame, games_back: int = 10) -> DataFrame:
    """Each team's win rate over its previous ``games_back`` decided games, at every game.

    Only games strictly before the current one count (ordered by date, then
    game id), so the features never see the game's own result.  Also the
    win rate at home for home sides and away for visitors, and the number of
    earlier games.
    """
    sides = game_rows.select("game_id", "game_date_est", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"),
                 (F.col("home_team_wins") == 1).cast("double").alias("win")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("home"),
                 (F.col("home_team_wins") == 0).cast("double").alias("win")))))
    order = ["game_date_est", "game_id"]
    prior = Window.partitionBy("team_id").orderBy(*order).rowsBetween(-games_back, -1)
    long_prior = Window.partitionBy("team_id").orderBy(*order).rowsBetween(-games_back * LONG, -1)
    prior_venue = Window.partitionBy("team_id", "home").orderBy(*order).rowsBetween(-games_back, -1)
    all_before = Window.partitionBy("team_id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return sides.select(
        "game_id", "team_id", "home",
        F.coalesce(F.avg("win").over(prior), F.lit(0.5)).alias("form"),
        F.coalesce(F.avg("win").over(long_prior), F.lit(0.5)).alias("long_form"),
        F.coalesce(F.avg("win").over(prior_venue), F.lit(0.5)).alias("venue_form"),
        F.count("win").over(all_before).cast("double").alias("games_before"))


def home_win_features(game_rows: DataFrame, games_back: int = 10) -> DataFrame:
    """One row per decided game with both teams' form before it and the label."""
    form = team_form(game_rows, games_back)
    h = form.where(F.col("home")).select(
        "game_id", F.col("form").alias("home_form"), F.col("long_form").alias("home_long_form"), F.col("venue_form").alias("home_home_form"),
        F.col("games_before").alias("home_games_before"))
    v = form.where(~F.col("home")).select(
        "game_id", F.col("form").alias("visitor_form"), F.col("long_form").alias("visitor_long_form"),
        F.col("venue_form").alias("visitor_away_form"),
        F.col("games_before").alias("visitor_games_before"))
    base = game_rows.select("game_id", "game_date_est", "season", "home_team_id", "visitor_team_id",
                            F.col("home_team_wins").cast("double").alias("label"))
    return base.join(h, "game_id").join(v, "game_id")


def fit_home_win(games: DataFrame, penalty: float) -> PipelineModel:
    """A logistic regression of the home side's win on the form features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FORM_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=penalty),
    ]).fit(games)


def log_loss(scored: DataFrame) -> float:
    """Mean log loss of scored games."""
    p = vector_to_array("probability")[F.col("label").cast("int")]
    return scored.agg(F.avg(-F.log(F.greatest(p, F.lit(1e-15))))).first()[0]


def best_penalty(games: DataFrame) -> float:
    """The penalty that does best on the last fifth of the games when fitted on those before.

    Where form says nothing about results, that is one that ignores it.
    """
    day = F.unix_date("game_date_est")
    cut = games.agg(F.percentile_approx(day, 0.8)).first()[0]
    early, late = games.where(day < cut), games.where(day >= cut)
    if early.select("label").distinct().count() < 2:
        return PENALTIES[-1]
    return min(PENALTIES, key=lambda penalty: log_loss(fit_home_win(early, penalty).transform(late)))


def home_win_model(spark: SparkSession, source_dir: str,
                   train_before: dt.date = dt.date(2019, 7, 1), games_back: int = 10) -> DataFrame:
    """Fit P(home win) on games before ``train_before`` and score the games after it.

    Returns the scored later games with their features, the predicted
    probability, the 0/1 prediction and the actual result.
    """
    return score_later_games(decided_games(spark, source_dir), train_before, games_back)


def league_home_win_model(spark: SparkSession, source_dir: str,
                          train_before: dt.date = dt.date(2019, 7, 1), games_back: int = 10) -> DataFrame:
    """As :func:`home_win_model`, for the second league, whose teams differ in strength."""
    games = dedupe_copies(read_raw(spark, source_dir, "league_games"), ["game_id"])
    return score_later_games(games.where(F.col("home_team_wins").isNotNull()), train_before, games_back)


def score_later_games(games: DataFrame, train_before: dt.date, games_back: int) -> DataFrame:
    """Fit on decided games before a day, with the penalty that suits them, and score the rest."""
    feats = stored(home_win_features(games, games_back), "form_features")
    train = feats.where(F.col("game_date_est") < F.lit(train_before))
    scored = fit_home_win(train, best_penalty(train)).transform(feats.where(F.col("game_date_est") >= F.lit(train_before)))
    return scored.select(
        "game_id", "game_date_est", "season", "home_team_id", "visitor_team_id", *FORM_FEATURES,
        vector_to_array("probability")[1].alias("p_home_win"),
        F.col("prediction").cast("int").alias("predicted_home_win"),
        F.col("label").cast("int").alias("home_team_wins"))
