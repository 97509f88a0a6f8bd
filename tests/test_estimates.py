"""Jobs without an exact SQL statement: sketches, quantiles, PageRank and the model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from source_data import data_root
from oracle import duck
from sparkdim.plans import games, graph, models, web


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.01")


def test_visitors_estimate_within_error(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute("""
        SELECT host, count(DISTINCT user_id) FROM web_events
        WHERE host IS NOT NULL AND user_id IS NOT NULL
          AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
        GROUP BY host""").fetchall())
    est = {r.host: r.approx_visitors for r in web.host_monthly_visitors_approx(spark, sf01).collect()}
    assert set(est) == set(exact)
    close = 0
    for host, n in exact.items():
        err = abs(est[host] - n)
        assert err <= (2 if n < 40 else 0.05 * n), (host, n, est[host])
        close += err <= 0.02 * n
    assert close >= 0.95 * len(exact)


def test_heavy_hitters(spark, sf01):
    con = duck(sf01)
    counts = dict(con.execute("""
        SELECT host, count(*) FROM web_events WHERE host IS NOT NULL
          AND event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'
        GROUP BY host""").fetchall())
    n = sum(counts.values())
    got = {r.host: r.approx_hits for r in web.top_hosts_approx(spark, sf01).collect()}
    for host, c in counts.items():
        if c >= 0.01 * n:
            assert host in got
        if c < 0.005 * n:
            assert host not in got
    for host, est in got.items():
        assert abs(est - counts[host]) <= 0.001 * n


def test_quantiles_within_rank_error(spark, sf01):
    fact = games.fact(spark, sf01).where(F.col("m_pts").isNotNull())
    values = {}
    for r in fact.select("dim_season", "m_pts").collect():
        values.setdefault(r.dim_season, []).append(r.m_pts)
    got = {r.season: (r.p50, r.p90) for r in games.points_quantiles_approx(spark, sf01).collect()}
    assert set(got) == set(values)
    for season, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[season]):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("job,weighted", [(graph.player_pagerank, False), (graph.player_pagerank_weighted, True)])
def test_pagerank_matches_power_iteration(spark, job, weighted):
    folder = os.path.join(data_root(), "sf0.001")
    con = duck(folder)
    players = [r[0] for r in con.execute(
        "SELECT DISTINCT player_id FROM game_details ORDER BY 1").fetchall()]
    idx = {p: i for i, p in enumerate(players)}
    links = con.execute("""
        SELECT a.player_id, b.player_id, count(DISTINCT a.game_id) FROM game_details a JOIN game_details b
        ON a.game_id = b.game_id AND a.player_id <> b.player_id GROUP BY ALL""").fetchall()
    n = len(players)
    adj = np.zeros((n, n))
    for s, d, games_shared in links:
        adj[idx[s], idx[d]] = games_shared if weighted else 1.0
    deg = adj.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(deg > 0, r / np.maximum(deg, 1), 0.0)
        dangling = r[deg == 0].sum()
        r = 0.15 / n + 0.85 * (adj.T @ spread + dangling / n)
    got = {row.player_id: row.rank for row in job(spark, folder).collect()}
    assert len(got) == n
    for p, i in idx.items():
        assert got[p] == pytest.approx(r[i], rel=1e-4)


@pytest.mark.parametrize("job,gain", [(models.home_win_model, -0.005), (models.league_home_win_model, 0.01)])
def test_home_win_models_on_later_games(spark, sf01, job, gain):
    """Form tells results in the second league only; in the first, ignoring it is best."""
    scored = job(spark, sf01).collect()
    assert scored, "no later games scored"
    p = np.array([r.p_home_win for r in scored])
    y = np.array([r.home_team_wins for r in scored], dtype=float)
    assert ((p > 0) & (p < 1)).all()
    # The best constant forecast, known only afterwards, is these games' own home-win rate.
    base_rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    logloss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    constant = -np.mean(y * np.log(base_rate) + (1 - y) * np.log(1 - base_rate))
    assert logloss <= constant - gain
