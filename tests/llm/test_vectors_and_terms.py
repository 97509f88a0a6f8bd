"""Whitening, neighbour search and lexical search against plain versions, on small made-up tables with odd rows."""

import numpy as np
import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from sparkdim.llm import lexical_search, neighbour_search, whitening


def vectors_with_odd_rows(spark, n, dims, seed):
    """(table, usable rows by id): a few wide directions, copies of one vector, and rows that take no part."""
    draw = np.random.default_rng(seed)
    data = (draw.normal(size=(n, dims)) * np.linspace(3, 1, dims)).astype(np.float32)
    data[:n // 3] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    bad = [None, [], [1.0] * (dims - 1) + [None], [float("nan")] * dims, [float("inf")] * dims]
    table = spark.createDataFrame(rows + [(n + i, v) for i, v in enumerate(bad)], "vec_id long, embedding array<float>")
    return table.withColumn("vector", F.lit("another column")).repartition(5), data.astype(float)


@pytest.mark.parametrize("dims", [3, 30])
def test_whitening_equals_dense_eigenvectors(spark, dims):
    table, data = vectors_with_odd_rows(spark, 400, dims, 1)
    found = whitening.whitened_vectors(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * data)
    fit = np.unique(x, axis=0)
    k, n = min(4, dims), len(fit)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - fit.mean(0)) @ axes[:, :k] / np.sqrt(values[:k])
    got = found["whitened"].to_numpy().reshape(len(data), k)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    assert found["vec_id"].tolist() == np.repeat(np.arange(len(data)), k).tolist()
    assert np.allclose(found["explained"][:k].to_numpy(), values[:k] / values.sum()) and found["identity_error"].max() < 1e-9
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0))) for row in x]
    assert found[found["component"] == 1]["deviation"].tolist() == exact and set(found["n"]) == {n}


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(same).collect() == []
    assert whitening.whitened_vectors(same.limit(0)).collect() == []


@pytest.mark.parametrize("values", [np.logspace(0, -12, 40), np.r_[np.ones(6), np.zeros(34)], np.ones(40),
                                    np.r_[5.0, 4.99, np.linspace(1, 0.9, 38)]])
def test_leading_eigenvectors_of_hard_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0]
    matrix = (turn * values) @ turn.T
    found, axes = whitening.leading_eigenvectors(lambda block: matrix @ block, 40, 4)
    assert np.allclose(found, values[:4], atol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11 and np.allclose(axes.T @ axes, np.eye(4))


def nearest(data, ids, query, k):
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    score = unit @ unit[query]
    return sorted((-round(float(s), 12), int(i)) for s, i in zip(score, ids) if i != ids[query])[:k]


def test_neighbours_against_all_pairs(spark):
    table, data = vectors_with_odd_rows(spark, 1500, 24, 3)
    table = table.union(spark.createDataFrame([(9000, [0.0] * 24, "x")], table.schema))
    found = neighbour_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 5, block_rows=200).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((-round(r["score"], 12), r["vec_id"]))
    assert sorted(got) == list(range(0, 1500, 10)) and {len(v) for v in got.values()} == {5}
    hits = 0
    for query, rows in got.items():
        assert rows == sorted(rows)
        hits += len(set(rows) & set(nearest(data, np.arange(1500), query, 5)))
    assert hits >= 0.9 * 5 * len(got)
    assert got[30] == [(-1.0, i) for i in range(5)]


def test_few_rows_give_all_neighbours(spark):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.1]), (3, [0.0, 1e-30]), (None, [1.0, 1.0]), (1, [1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbour_search.nearest_neighbours(table, F.col("vec_id") < 3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 1), (2, 3, 1)]
    assert neighbour_search.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_substring_index_finds_every_code_within_the_radius():
    held = np.random.default_rng(5).integers(0, 1 << 63, 3000, dtype=np.uint64) & np.uint64(0xFFFFFF0000000000)
    index = neighbour_search.SubstringIndex(held, 24)
    for radius in (0, 2, 5, 9):
        for code in held[:20]:
            want = [i for i, other in enumerate(held.tolist()) if (other ^ int(code)).bit_count() <= radius]
            assert index.within(code, radius).tolist() == want


def test_second_search_keeps_to_blocks_of_rows(spark, monkeypatch):
    # Nothing lies within a radius of no bits, so every query is searched again among all rows.
    monkeypatch.setattr(neighbour_search, "measure_radius", lambda *_: 0)
    searched, search = [], neighbour_search._search
    monkeypatch.setattr(neighbour_search, "_search", lambda *of: searched.append(of[2]) or search(*of))
    data = np.random.default_rng(8).normal(size=(900, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = neighbour_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0, 5, block_rows=200).collect()
    assert searched[0] == searched[1] > 0
    for query in range(0, 900, 100):
        got = sorted((-round(r["score"], 12), r["vec_id"]) for r in found if r["query_id"] == query)
        assert got == nearest(data, np.arange(900), query, 5)


def test_lexical_search_equals_its_statement(spark, sf001):
    assert_same_rows(lexical_search.benchmark_documents(spark, sf001), duck(sf001), lexical_search.BENCHMARK_DOCUMENTS)


def test_lexical_search_with_odd_rows(spark):
    texts = ["Red fox, red\tfox", "fox\x00FOX ünï-code", None, "", "...", "red " * 60_000 + "owl", "ÜNÏ ünï 7", "red fox, red fox",
             *["the common word"] * 300, *[f"the common word {i}" for i in range(300)]]
    docs = [(i, t, "a") for i, t in enumerate(texts)] + [(None, "red fox", "b"), (3, "fox", "c")]
    items = [(1, "RED, owl"), (2, None), (3, "?!"), (4, "ünï"), (4, "7 common"), (None, "red"), (5, "nowhere"), (6, "the common word the")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {}
    for item_bytes in (1 << 18, 8):
        found = lexical_search.rank_documents(docs, items, 4, item_bytes).collect()
        got[item_bytes] = sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found)
    assert got[8] == got[1 << 18] == plain_ranking(docs.collect(), items.collect(), 4)
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def plain_ranking(docs, items, k):
    import math
    import re
    from collections import Counter

    def words(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(c.lower() if c.isascii() else c for c in w) for w in found]

    held = [(d["doc_id"], Counter(words(d["text"]))) for d in docs]
    lengths = [c.total() for _, c in held]
    n_docs, n_all = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, c in held for t in c)
    wanted = {}
    for item in items:
        if item["item_id"] is not None:
            wanted.setdefault(item["item_id"], set()).update(words(item["text"]))
    out = []
    for item, own in wanted.items():
        scores = []
        for (doc, c), n in zip(held, lengths):
            m = 50 + 50 * n * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in own if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)
