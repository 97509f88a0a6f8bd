"""Box-score fact and property graph on a small hand-made case."""

import datetime as dt

import pytest

from source_data import write_source
from sparkdim.operators.graph import bfs_hops, pagerank
from sparkdim.plans import games, graph


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("graph-src"))
    g = [dict(game_id=1, game_date_est=dt.date(2023, 1, 1), season=2022, home_team_id=10,
              visitor_team_id=20, pts_home=100, pts_away=90, home_team_wins=1,
              game_status_text="Final"),
         dict(game_id=2, game_date_est=dt.date(2023, 1, 2), season=2022, home_team_id=20,
              visitor_team_id=10, pts_home=80, pts_away=95, home_team_wins=0,
              game_status_text="Final")]
    teams = [dict(team_id=10, abbreviation="TEN", nickname="Tens", city="Ten", arena="A",
                  yearfounded=1950)] * 2 + [
             dict(team_id=20, abbreviation="TWE", nickname="Twenties", city="Twe", arena=None,
                  yearfounded=1960)]

    def row(game, team, pid, name, minutes, comment, pts):
        return dict(game_id=game, team_id=team, player_id=pid, player_name=name, min=minutes,
                    comment=comment, pts=pts, team_abbreviation="TEN" if team == 10 else "TWE",
                    team_city="c", start_position="F")

    details = [row(1, 10, 1, "Ann", "30:30", None, 10), row(1, 10, 1, "Ann", "30:30", None, 10),
               row(1, 10, 2, "Ben", None, "DNP - rest", None),
               row(1, 20, 3, "Cat", "12", None, 7),
               row(2, 10, 1, "Ann", "20:15", None, 5), row(2, 20, 3, "Cat", "05:00", None, 0)]
    return write_source(spark, folder, {"games": g, "teams": teams, "game_details": details})


def test_fact_rows(spark, source):
    f = {(r.game_id, r.dim_player_id): r for r in games.fact(spark, source).collect()}
    assert len(f) == 5
    assert f[(1, 1)].m_minutes == 30.5 and f[(1, 3)].m_minutes == 12.0
    assert f[(2, 1)].m_minutes == 20.25 and f[(2, 3)].m_minutes == 5.0
    assert f[(1, 2)].m_minutes is None
    assert [k for k, r in f.items() if r.dim_did_not_play] == [(1, 2)]
    assert sorted(k for k, r in f.items() if r.dim_is_playing_at_home) == [(1, 1), (1, 2), (2, 3)]
    assert games.fact_game_details_enriched(spark, source).count() == 8


def test_minutes_rule(spark):
    from pyspark.sql import functions as F
    from sparkdim.functions.expressions import parse_minutes
    cases = {"30:30": 30.5, "12": 12.0, "05:00": 5.0, "40:00:00": 40.0, "": None, "1:x": None,
             " 5:00": None, ":30": None, "7:": None, "12\n": None, "1２": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.v for r in df.select("m", parse_minutes(F.col("m")).alias("v")).collect()}
    assert got == cases


def test_graph(spark, source):
    counts = {r.type: r.num_vertices for r in graph.vertex_counts(spark, source).collect()}
    assert counts == {"game": 2, "player": 3, "team": 2}
    gv = {r.identifier: r.winning_team for r in graph.vertices_games(spark, source).collect()}
    assert gv == {"1": 10, "2": 10}
    pv = {r.identifier: (r.number_of_games, r.total_points, r.teams)
          for r in graph.vertices_players(spark, source).collect()}
    assert pv["1"] == (3, 25, [10])  # raw rows, repeated copy included
    assert pv["2"] == (1, None, [10])
    tv = {r.identifier: r.arena for r in graph.vertices_teams(spark, source).collect()}
    assert tv == {"10": "A", "20": None}
    assert graph.edges_plays_in(spark, source).count() == 5
    pairs = sorted((r.subject_identifier, r.object_identifier, r.edge_type, r.num_games,
                    r.subject_points, r.object_points)
                   for r in graph.edges_player_pairs(spark, source).collect())
    assert pairs == [("2", "1", "shares_team", 1, None, 10), ("3", "1", "plays_against", 2, 7, 15),
                     ("3", "2", "plays_against", 1, 7, None)]
    nb = sorted((r.subject_identifier, r.games_per_point) for r in
                graph.graph_neighbors(spark, source).collect())
    assert nb == [("2", None), ("3", pytest.approx(2 / 7)), ("3", pytest.approx(2 / 7))]
    mx = [(r.player_name, r.max_pts) for r in
          graph.graph_max_points_per_player(spark, source).collect()]
    assert mx == [("Ben", None), ("Ann", 10), ("Cat", 7)]
    summary = {(r.table_name, r.kind): r.n_rows for r in graph.graph_load(spark, source).collect()}
    assert summary == {("vertices", "game"): 2, ("vertices", "player"): 3, ("vertices", "team"): 2,
                       ("edges", "plays_in"): 5, ("edges", "shares_team"): 1,
                       ("edges", "plays_against"): 2}


def test_too_few_rounds_are_an_error(spark):
    chain = spark.createDataFrame([(m, g) for g in range(5) for m in (g, g + 1)], "member bigint, team bigint")
    assert {r.member: r.hops for r in bfs_hops(chain, "member", "team", 0).collect()} == {i: i for i in range(6)}
    with pytest.raises(RuntimeError, match="reachable"):
        bfs_hops(chain, "member", "team", 0, max_rounds=3)
    links = spark.createDataFrame([x for i in range(5) for x in ((i, i + 1), (i + 1, i))], "src bigint, dst bigint")
    with pytest.raises(RuntimeError, match="change"):
        pagerank(chain.select("member").distinct(), links, "member", "src", "dst", max_rounds=5)


def test_components_hops_pagerank(spark, source):
    comp = {r.player_id: (r.component_id, r.n_members)
            for r in graph.player_components(spark, source).collect()}
    assert comp == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
    hops = {r.player_id: r.hops for r in graph.player_degrees_from(spark, source).collect()}
    assert hops == {1: 0, 2: 1, 3: 1}
    ranks = {r.player_id: r.rank for r in graph.player_pagerank(spark, source).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    assert ranks[1] == pytest.approx(1 / 3) and ranks[3] == pytest.approx(1 / 3)
    mates = {r.player_id: (r.teammates, r.opponents)
             for r in graph.player_teammate_counts(spark, source).collect()}
    assert mates == {1: (1, 1), 2: (1, 1), 3: (0, 2)}


def test_pagerank_by_groups_equals_pagerank_by_weighted_links(spark):
    members = [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (4, 3), (3, 4), (5, 4)]  # 4 is alone in its group
    rows = spark.createDataFrame(members, "member bigint, team bigint")
    shared = {}
    for a, g in members:
        for b, h in members:
            if g == h and a != b:
                shared[a, b] = shared.get((a, b), 0) + 1
    links = spark.createDataFrame([(*pair, n) for pair, n in shared.items()], "src bigint, dst bigint, n bigint")
    everyone = rows.select("member").distinct()
    want = {r.member: r["rank"] for r in pagerank(everyone, links, "member", "src", "dst", weight="n").collect()}
    got = {r.member: r["rank"] for r in pagerank(everyone, rows, "member", group="team").collect()}
    assert got == pytest.approx(want, rel=1e-9)
