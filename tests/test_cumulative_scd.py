"""Cumulative tables and type-2 history on small hand-made cases."""

from pyspark.sql import functions as F

from sparkdim.operators.cumulative import history_growth, unnest_history
from sparkdim.operators.scd import scd2_backfill, scd2_increment, scd2_streaks, state_spans
from sparkdim.plans.actors import actors_snapshots, actors_year_step, ACTORS_SCHEMA
from sparkdim.plans.players import players_season_step, players_snapshots, PLAYERS_SCHEMA
from sparkdim.sources.schemas import ACTOR_FILMS, PLAYER_SEASONS


def credit_rows(spark):
    rows = [("a", "f1", 2000, 8.5), ("a", "f2", 2000, 7.5), ("a", "f3", 2002, 9.0),
            ("a", "f4", 2003, 7.5), ("b", "f5", 2001, None), ("c", "f6", 2003, 6.5),
            ("a", "f1", 2000, 8.5)]  # the last row repeats a credit
    data = [("name " + a, a, "film " + f, y, 100, r, f) for a, f, y, r in rows]
    return spark.createDataFrame(data, ACTOR_FILMS)


def snapshot_table(spark):
    return actors_snapshots(credit_rows(spark).dropDuplicates(["actorid", "filmid"]), 2000, 2003)


def test_actor_snapshots(spark):
    got = {(r.actorid, r.current_year): ([f.filmid for f in r.films], r.is_active, r.quality_class)
           for r in snapshot_table(spark).collect()}
    assert got == {
        ("a", 2000): (["f1", "f2"], True, "good"),      # a mean of exactly 8 is not star
        ("a", 2001): (["f1", "f2"], False, "good"),     # carried forward
        ("a", 2002): (["f1", "f2", "f3"], True, "star"),  # only this year's films count
        ("a", 2003): (["f1", "f2", "f3", "f4"], True, "good"),
        ("b", 2001): (["f5"], True, "bad"),             # NULL rating
        ("b", 2002): (["f5"], False, "bad"),
        ("b", 2003): (["f5"], False, "bad"),
        ("c", 2003): (["f6"], True, "average"),
    }


def test_actor_steps_equal_backfill(spark):
    credits = credit_rows(spark).dropDuplicates(["actorid", "filmid"])
    prev = spark.createDataFrame([], ACTORS_SCHEMA)
    for year in range(2000, 2004):
        prev = actors_year_step(prev, credits, year).cache()
    want = snapshot_table(spark).where(F.col("current_year") == 2003)
    assert sorted(map(repr, prev.collect())) == sorted(map(repr, want.collect()))


def _spans(df, start="start_date", end="end_date"):
    return sorted((r.actorid, r[start], r[end]) for r in df.collect())


def test_scd_backfill_streaks_and_spans(spark):
    snaps = snapshot_table(spark)
    class_only = scd2_streaks(snaps, ["actorid"], ["quality_class"], "current_year")
    assert _spans(class_only) == [("a", 2000, 2001), ("a", 2002, 2002), ("a", 2003, 2003),
                                  ("b", 2001, 2003), ("c", 2003, 2003)]
    hist = scd2_backfill(snaps, ["actorid"], ["quality_class", "is_active"], "current_year", 2003,
                         carry=["actor"])
    assert _spans(hist) == [("a", 2000, 2000), ("a", 2001, 2001), ("a", 2002, 2002),
                            ("a", 2003, 2003), ("b", 2001, 2001), ("b", 2002, 2003),
                            ("c", 2003, 2003)]
    spans = state_spans(snaps, ["actorid"], ["quality_class", "is_active"], "current_year", 2003)
    assert len(spans.collect()) == 6
    merged = spans.where((F.col("actorid") == "a") & (F.col("quality_class") == "good")
                         & F.col("is_active")).collect()
    assert [(r.start_date, r.end_date) for r in merged] == [(2000, 2003)]  # overlaps a's others


def test_scd_increment_equals_backfill(spark):
    snaps = snapshot_table(spark)
    keys, tracked = ["actorid"], ["quality_class", "is_active"]
    before = scd2_backfill(snaps, keys, tracked, "current_year", 2002, carry=["actor"])
    step = scd2_increment(before, snaps.where(F.col("current_year") == 2003), keys, tracked,
                          2002, 2003, carry=["actor"])
    after = scd2_backfill(snaps, keys, tracked, "current_year", 2003, carry=["actor"])
    cols = ["actorid", "actor", "quality_class", "is_active", "start_date", "end_date",
            "current_year"]
    assert sorted(map(tuple, step.select(cols).collect())) == \
        sorted(map(tuple, after.select(cols).collect()))


def test_scd_increment_keeps_missing_key_and_null_state(spark):
    schema = "k string, s string, start_date int, end_date int, current_year int"
    history = spark.createDataFrame([("x", None, 1, 2, 2), ("y", "p", 1, 2, 2),
                                     ("z", "q", 1, 1, 2)], schema)
    snapshot = spark.createDataFrame([("x", None), ("w", "r")], "k string, s string")
    out = scd2_increment(history, snapshot, ["k"], ["s"], 2, 3)
    got = sorted((r.k, r.s, r.start_date, r.end_date) for r in out.collect())
    # x: a NULL state equal to NULL extends; y: missing from the snapshot stays;
    # z: closed before passes; w: new key opens.
    assert got == [("w", "r", 3, 3), ("x", None, 1, 3), ("y", "p", 1, 2), ("z", "q", 1, 1)]


def player_rows(spark):
    rows = [("Pat", 1996, 0.0), ("Pat", 1998, 21.0), ("Lee", 1997, 12.0), ("Lee", 1998, 18.0)]
    data = [(n, 25, None if s == 1998 and n == "Pat" else "6-8", "None", "X", "2000", "1", 10,
             p, 1.0, 2.0, s) for n, s, p in rows]
    return spark.createDataFrame(data, PLAYER_SEASONS)


def test_player_snapshots(spark):
    snaps = players_snapshots(player_rows(spark), 1996, 1998)
    got = {(r.player_name, r.current_season): r for r in snaps.collect()}
    assert len(got) == 5
    pat97 = got[("Pat", 1997)]
    assert (pat97.is_active, pat97.scoring_class, pat97.years_since_last_season) == (False, "bad", 1)
    assert got[("Lee", 1997)].scoring_class == "bad"
    assert got[("Pat", 1998)].scoring_class == "star"
    assert got[("Pat", 1998)].height == "6-8"      # the last non-NULL value is carried
    last = snaps.where(F.col("current_season") == 1998)
    growth = {r.player_name: r.g for r in
              last.select("player_name", history_growth("season_stats", "pts").alias("g")).collect()}
    assert growth == {"Pat": 21.0, "Lee": 1.5}     # a zero first season divides by 1
    flat = unnest_history(last, ["player_name"], "season_stats")
    assert sorted((r.player_name, r.season, r.pts) for r in flat.collect()) == [
        ("Lee", 1997, 12.0), ("Lee", 1998, 18.0), ("Pat", 1996, 0.0), ("Pat", 1998, 21.0)]


def test_player_steps_equal_backfill(spark):
    rows = player_rows(spark)
    prev = spark.createDataFrame([], PLAYERS_SCHEMA)
    for season in range(1996, 1999):
        prev = players_season_step(prev, rows, season).cache()
    want = players_snapshots(rows, 1996, 1998).where(F.col("current_season") == 1998)
    assert sorted(map(repr, prev.collect())) == sorted(map(repr, want.collect()))
