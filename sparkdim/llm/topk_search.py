"""Exact top-k search by inner product with a dual-tree walk over cover trees.

Queries and data are dealt to blocks of bounded size, and each pair of blocks
is searched in one task.  Both blocks are indexed as cover trees.  The walk
goes down both trees together and drops a pair of nodes when their centres and
covering radii show that nothing below them can beat the worst k-th score of
any query in the group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 10
QUERY_BLOCK = 8_192
DATA_BLOCK = 8_192
LEAF = 64
SCALE = 1024
#: Sums of products below this are exact in floating point.
EXACT = float(1 << 53)


@dataclass
class Node:
    """Rows of a cover tree's node, all within ``radius`` of ``center``; inner nodes have children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)
    worst: int | None = None


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Index points: each level's centres cover the node's rows within half its radius.

    A node takes centres greedily, the farthest row first, until all rows lie
    within half its radius of one or there are 16.  Rows then go to the nearest.
    """
    top = rows is None
    rows = np.arange(len(points)) if top else rows
    center = points[rows].mean(0)
    distance = np.sqrt(((points[rows] - center) ** 2).sum(1))
    root = Node(rows, center, float(distance.max()), float(np.sqrt(center @ center)))
    open_ = [root]
    while open_:
        node = open_.pop()
        if len(node.rows) <= LEAF or node.radius == 0:
            continue
        held = points[node.rows]
        nearest = np.full(len(held), np.inf)
        owner = np.zeros(len(held), np.int64)
        far = int(((held - node.center) ** 2).sum(1).argmax())
        for child in range(16):
            d = ((held - held[far]) ** 2).sum(1)
            owner[d < nearest] = child
            nearest = np.minimum(nearest, d)
            far = int(nearest.argmax())
            if nearest[far] <= node.radius ** 2 / 4:
                break
        for child in np.unique(owner):
            part = node.rows[owner == child]
            middle = points[part].mean(0)
            reach = float(np.sqrt(((points[part] - middle) ** 2).sum(1).max()))
            node.children.append(Node(part, middle, reach, float(np.sqrt(middle @ middle))))
        if len(node.children) > 1:
            open_ += node.children
        else:
            node.children = []
    return root


def bound(a: Node, b: Node) -> float:
    """No row of ``a`` has a greater inner product with a row of ``b``; rounding is allowed for."""
    most = a.center @ b.center + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
    return most + 1e-9 * (a.norm + a.radius) * (b.norm + b.radius) + 1e-6


def dual_tree_search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, id, score) of each query's best ``k`` rows with another id; ties to the smaller id.

    Vectors hold whole numbers.
    """
    q, d = queries.astype(np.float64), data.astype(np.float64)
    size = np.sqrt((q * q).sum(1).max()) * np.sqrt((d * d).sum(1).max())
    if size < EXACT:
        queries, data = q, d
    scores = np.full((len(q), k), -np.inf) if size < EXACT else np.full((len(q), k), np.iinfo(np.int64).min)
    ids = np.full((len(q), k), np.iinfo(np.int64).max)
    filled = np.zeros(len(q), np.int64)
    nothing = scores[0, 0]

    def worst(node: Node) -> float:
        return scores[node.rows, k - 1].min() if filled[node.rows].min() >= k else -np.inf

    def compare(a: Node, b: Node) -> None:
        found = queries[a.rows] @ data[b.rows].T
        own = query_ids[a.rows][:, None] == data_ids[b.rows][None, :]
        hopeful = ((found >= scores[a.rows, k - 1][:, None]) & ~own).any(1)
        rows = a.rows[hopeful]
        if not len(rows):
            return
        usable = ~own[hopeful]
        s = np.hstack([scores[rows], np.where(usable, found[hopeful], nothing)])
        i = np.hstack([ids[rows], np.where(usable, data_ids[b.rows][None, :], np.iinfo(np.int64).max)])
        order = np.lexsort((i, -s if size < EXACT else ~s), axis=1)[:, :k]
        scores[rows], ids[rows] = np.take_along_axis(s, order, 1), np.take_along_axis(i, order, 1)
        filled[rows] = np.minimum(k, filled[rows] + usable.sum(1))

    first = (cover_tree(q), cover_tree(d))
    open_ = [(bound(*first), *first)]
    while open_:
        most, a, b = open_.pop()
        if most < worst(a):
            continue
        if not a.children and not b.children:
            compare(a, b)
            continue
        split_data = b.children and (not a.children or b.radius >= a.radius)
        pairs = [(a, c) for c in b.children] if split_data else [(c, b) for c in a.children]
        # The most promising pair comes off the stack first and raises the k-th scores for the others.
        open_ += sorted(((bound(*p), *p) for p in pairs), key=lambda x: x[0])
    row, at = np.nonzero(np.arange(k)[None, :] < filled[:, None])
    return row, ids[row, at], scores[row, at].astype(np.int64)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP, query_block: int = QUERY_BLOCK,
          data_block: int = DATA_BLOCK) -> DataFrame:
    """Best ``k`` other rows per query: (query_id, rank, vec_id, score), ranks from 1.

    ``vectors`` has columns ``vec_id`` and ``vector``, an array of whole
    numbers; ``is_query`` tells which rows are queries.  Ties go to the smaller
    id.  Rows with a null id or vector take no part, and only vectors of the
    same length are compared.  Rows that repeat a query's id count as its own;
    a repeated query is answered once, by its greatest vector.  Other repeated
    rows count each.
    """
    rows = vectors.where("vec_id is not null and vector is not null and size(vector) > 0").select(
        "vec_id", "vector", F.size("vector").alias("dims"), is_query.alias("query"))
    wanted = rows.where("query").groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("dims", F.size("vector"))
    n_queries, n_rows = (-(-max(1, t.count()) // size) for t, size in ((wanted, query_block), (rows, data_block)))
    queries = wanted.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).cast("int")).withColumn(
        "d", F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))))
    spread = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_rows))
    data = rows.select("vec_id", "vector", "dims", spread.cast("int").alias("d")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = a["vec_id"].to_numpy()
        row, found, score = dual_tree_search(np.stack(a["vector"]), ids, np.stack(b["vector"]), b["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score})

    block = ["q", "d", "dims"]
    found = queries.groupBy(*block).cogroup(data.groupBy(*block)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embeddings_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    vectors = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)


EMBEDDINGS_TOP_K = """
WITH rows AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT q.vec_id AS query_id, r.vec_id,
         list_sum(list_transform(list_zip(q.v, r.v), lambda p: p[1] * p[2]))::BIGINT AS score
  FROM rows q JOIN rows r ON q.vec_id % 100 = 0 AND q.vec_id <> r.vec_id)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""
