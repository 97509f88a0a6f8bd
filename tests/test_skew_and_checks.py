"""Skew-safe operators against brute force, and the graph's write checks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sparkdim.operators.facts import trailing_mean
from sparkdim.operators.graph import EDGE_TYPES, VERTEX_KEY, VERTEX_TYPES, key_violations


def test_trailing_mean_with_a_hot_key(spark):
    rnd = random.Random(11)
    rows = []
    for key, n in [(1, 400), (2, 3), (3, 17)]:   # key 1 holds most rows
        day = dt.date(2020, 1, 1)
        for i in range(n):
            day += dt.timedelta(days=rnd.choice([0, 1, 2, 40]))
            rows.append((key, day, i, rnd.randrange(0, 50)))
    df = spark.createDataFrame(rows, "k int, d date, g int, v int")
    month = F.year("d") * 12 + F.month("d")
    got = {(r.k, r.g): (r.rolling_mean, r.n_rows)
           for r in trailing_mean(df, "k", ["d", "g"], month, "v", 5, ["k", "g"]).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(mine):
            window = [x[3] for x in mine[max(0, i - 4): i + 1]]
            want[(key, r[2])] = (sum(window) / len(window), len(window))
    assert got.keys() == want.keys()
    for k, (mean, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(mean)


def test_graph_checks_find_duplicates_and_unknown_types(spark):
    vertices = spark.createDataFrame(
        [("1", "player", "{}"), ("1", "player", "{}"), ("2", "coach", "{}")],
        "identifier string, type string, properties string")
    problems = {r.problem for r in key_violations(vertices, VERTEX_KEY, {"type": VERTEX_TYPES}).collect()}
    assert problems == {"duplicate_key", "unknown_type"}
    clean = vertices.where("type = 'player'").limit(1)
    assert key_violations(clean, VERTEX_KEY, {"type": VERTEX_TYPES}).count() == 0
    assert "plays_on" in EDGE_TYPES
