"""Property graphs as two DataFrames, vertices and edges, with JSON property bags.

Vertices: (identifier, type, properties).  Edges: (subject_identifier,
subject_type, object_identifier, object_type, edge_type, properties).
Iterative algorithms run on the bipartite member-group graph where they
can (components, breadth-first search, PageRank weighted by shared groups), so
a large group costs work linear in its size; only unweighted PageRank, whose
definition needs distinct neighbour pairs, uses the projected pair graph.  Each iteration's result is checkpointed to
the session's checkpoint folder every few rounds so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkdim.functions.expressions import json_object
from sparkdim.operators.visitors import number_members
from sparkdim.session import stored

VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["plays_against", "shares_team", "plays_in", "plays_on"]
VERTEX_KEY = ["identifier", "type"]
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
#: Nodes of a block and links compared at once when triangles are counted in blocks; they bound a task's memory.
BLOCK_NODES, LINKS_AT_ONCE = 8_192, 8_192


def to_vertices(df: DataFrame, identifier: Column, vtype: str,
                properties: dict[str, Column]) -> DataFrame:
    """One vertex per row: identifier as text, a type and a JSON property bag."""
    return df.select(identifier.cast("string").alias("identifier"), F.lit(vtype).alias("type"),
                     json_object(properties).alias("properties"))


def aggregate_vertices(df: DataFrame, identifier: str, vtype: str,
                       aggs: dict[str, Column]) -> DataFrame:
    """One vertex per ``identifier`` group, its properties the given aggregates."""
    agg = df.groupBy(identifier).agg(*[e.alias(n) for n, e in aggs.items()])
    return to_vertices(agg, F.col(identifier), vtype, {n: F.col(n) for n in aggs})


def to_edges(df: DataFrame, subject: Column, subject_type: str, obj: Column, object_type: str,
             edge_type: Column | str, properties: dict[str, Column]) -> DataFrame:
    """One edge per row with a JSON property bag."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(subject.cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     obj.cast("string").alias("object_identifier"),
                     F.lit(object_type).alias("object_type"),
                     et.alias("edge_type"),
                     json_object(properties).alias("properties"))


def cooccurrence_pairs(rows: DataFrame, group: str, member: str, side: str,
                       measure: str, distinct_on: str | None = None) -> DataFrame:
    """Pairs of members of the same group, the greater member id as subject.

    ``side`` decides the label: equal sides are 'shares_team', otherwise
    'plays_against'.  Pairs whose ``distinct_on`` values are equal are
    dropped.  Returns (subject, object, edge_type, num_games, subject_points,
    object_points) summed over groups.
    """
    cols = [group, member, side, measure] + ([distinct_on] if distinct_on else [])
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    cond = (F.col(f"a_{group}") == F.col(f"b_{group}")) & (F.col(f"a_{member}") > F.col(f"b_{member}"))
    if distinct_on:
        cond = cond & (F.col(f"a_{distinct_on}") != F.col(f"b_{distinct_on}"))
    p = a.join(b, cond, "inner")
    label = F.when(F.col(f"a_{side}") == F.col(f"b_{side}"), F.lit("shares_team")).otherwise(
        F.lit("plays_against"))
    return p.groupBy(F.col(f"a_{member}").alias("subject"), F.col(f"b_{member}").alias("object"),
                     label.alias("edge_type")).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum(f"a_{measure}").cast("bigint").alias("subject_points"),
        F.sum(f"b_{measure}").cast("bigint").alias("object_points"))


def neighbors(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge joined to its subject vertex on (identifier, type)."""
    v = vertices.select(F.col("identifier").alias("subject_identifier"),
                        F.col("type").alias("subject_type"),
                        F.col("properties").alias("vertex_properties"))
    return edges.join(v, ["subject_identifier", "subject_type"], "inner")


def aggregate_edges(vertices: DataFrame, edges: DataFrame, by: str, prop: str, dtype: str,
                    agg=F.max) -> DataFrame:
    """Aggregate an edge property per value of a subject-vertex property.

    Edges are joined to their subject vertex; vertices sharing the ``by``
    value merge.  Edges without the property contribute NULL.
    """
    n = neighbors(vertices, edges)
    key = F.get_json_object("vertex_properties", f"$.{by}").alias(by)
    value = F.get_json_object("properties", f"$.{prop}").cast(dtype)
    return n.groupBy(key).agg(agg(value).alias(f"{agg.__name__}_{prop}"))


def key_violations(df: DataFrame, keys: Sequence[str], domains: dict[str, list[str]]) -> DataFrame:
    """Rows breaking a unique key or an enum domain; empty when the table is valid."""
    dup = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .select(F.lit("duplicate_key").alias("problem"),
                     F.to_json(F.struct(*keys)).alias("detail")))
    out = dup
    for col, allowed in domains.items():
        bad = df.where(F.col(col).isNull() | ~F.col(col).isin(allowed)).select(
            F.lit(f"unknown_{col}").alias("problem"), F.col(col).cast("string").alias("detail"))
        out = out.unionByName(bad)
    return out


def _every(i: int, n: int) -> bool:
    return i % n == 0


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph: (node, component).

    ``component`` is the smallest node reachable.  Nodes appear only if they
    have an edge to another node.  Each round replaces the edges by stars:
    first every node links its greater neighbours to the least node it knows,
    then its smaller ones, which at least halves long paths, so the rounds
    grow with the logarithm of the longest path.  Runs until no edge changes.
    """
    x, y = F.col(a), F.col(b)
    links = edges.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v"))
    links = stored(links.distinct(), "component_links")
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == before:
            break
        before = mark
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(root, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = stored(small.union(root.select("u", F.col("m").alias("v"))).distinct(), "component_links")
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v").distinct()))


def connected_components(membership: DataFrame, member: str, group: str) -> DataFrame:
    """Smallest member id reachable from each member through shared groups.

    Every member is linked to the least member of each of its groups, so a
    group costs as many links as it has members; see :func:`components`.
    """
    m = membership.select(member, group).distinct()
    least = m.groupBy(group).agg(F.min(member).alias("__least"))
    found = components(m.join(least, group), member, "__least")
    return (m.select(member).distinct()
            .join(found.withColumnRenamed("node", member), member, "left")
            .select(member, F.coalesce("component", member).alias("label")))


def triangle_counts(links: DataFrame, a: str, b: str, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Links and triangles of each node that has a link: (node, n_links, triangles).

    ``links`` has each undirected link at least once, in either direction.
    Every link is directed from the node with fewer links to that with more,
    so a node with very many links has few that start there.  Two links that
    start at one node close a triangle if their ends are linked; each triangle
    is found once, from its node with the fewest links.

    In a dense graph there are far more such pairs of links than links.  They
    are then not written out, but counted in blocks of at most ``block_nodes``
    nodes: see :func:`_triangles_in_blocks`.
    """
    x, y = F.col(a), F.col(b)
    pairs = stored(links.where(x != y).select(F.least(x, y).alias("u"), F.greatest(x, y).alias("v")).distinct(), "graph_links")
    degree = pairs.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    degree = stored(degree, "graph_degrees")
    of_u, of_v = (degree.select(F.col("node").alias(c), F.struct("n_links", "node").alias(f"of_{c}")) for c in ("u", "v"))
    ranked = pairs.join(of_u, "u").join(of_v, "v")
    low, high = F.least("of_u", "of_v"), F.greatest("of_u", "of_v")
    out = ranked.select(low["node"].alias("start"), high["node"].alias("end"), high["n_links"].alias("rank"))
    from_one = out.groupBy("start").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = from_one.agg(F.sum("n").alias("links"), F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("wedges")).first()
    nodes = degree.count()
    # A multiple of 64, as bits are counted 64 at a time; several blocks also in a small graph, so that several tasks count.
    size = 64 * max(1, min(block_nodes, -(-nodes // 8)) // 64)
    if total["links"] and total["wedges"] > total["links"] * -(-nodes // size):
        corners = _triangles_in_blocks(pairs, degree.select("node"), size)
    else:
        corners = _triangles_by_wedge(stored(out, "graph_directed"))
    return degree.join(corners, "node", "left").select("node", "n_links", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def _triangles_by_wedge(out: DataFrame) -> DataFrame:
    """(node, triangles) from directed links (start, end, rank of the end), by joining all pairs that start at one node."""
    first = out.select("start", F.col("end").alias("p"), F.struct("rank", "end").alias("at_p"))
    second = out.select("start", F.col("end").alias("q"), F.struct("rank", "end").alias("at_q"))
    wedges = first.join(second, "start").where(F.col("at_p") < F.col("at_q")).select("start", "p", "q")
    closed = wedges.join(out.select(F.col("start").alias("p"), F.col("end").alias("q")), ["p", "q"], "left_semi")
    return closed.select(F.explode(F.array("start", "p", "q")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def _triangles_in_blocks(pairs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, triangles) from distinct links (u, v), counted for every three blocks of ``size`` numbered nodes.

    A triangle has its nodes, by rising number, in some blocks a <= b <= c.
    The links between these blocks meet in one task, so a link is copied once
    per block, and a task's memory depends on ``size`` alone.
    """
    numbers = stored(number_members(nodes, "node").select("node", (F.col("number") - 1).alias("at")), "graph_numbers")
    last = (numbers.agg(F.max("at")).first()[0] or 0) // size
    of_u, of_v = (numbers.select(F.col("node").alias(c), F.col("at").alias(f"at_{c}")) for c in ("u", "v"))
    low, high = F.least("at_u", "at_v"), F.greatest("at_u", "at_v")
    block, place = lambda at: F.floor(at / size).cast("int"), lambda at: F.pmod(at, F.lit(size)).cast("smallint")
    rows = pairs.join(of_u, "u").join(of_v, "v").groupBy(block(low).alias("i"), block(high).alias("j"), place(low).alias("low")).agg(
        F.collect_list(place(high)).alias("highs"))
    three = lambda x, y, z: F.struct(x.alias("a"), y.alias("b"), z.alias("c"))
    i, j = F.col("i"), F.col("j")
    meets = F.array_distinct(F.concat(F.transform(F.sequence(j, F.lit(last).cast("int")), lambda k: three(i, j, k)),
                                      F.transform(F.sequence(F.lit(0), i), lambda k: three(k, i, j)),
                                      F.transform(F.sequence(i, j), lambda k: three(i, k, j))))

    def count_corners(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        a, b, c = key
        ends = {}
        for x, y in {(a, b), (b, c), (a, c)}:
            of = links[(links["i"] == x) & (links["j"] == y)]
            if of.empty:
                return pd.DataFrame({"at": [], "triangles": []})
            ends[x, y] = np.repeat(of["low"].to_numpy(), of["highs"].str.len()), np.concatenate(of["highs"].to_numpy())
        from_a, from_b = _common_bits(ends[a, b], ends[a, c], ends[b, c], size)
        back = lambda x, y: ends[x, y][::-1]
        from_c = _common_bits(back(b, c), back(a, c), back(a, b), size)[0]
        at = np.concatenate([np.arange(size) + size * x for x in key])
        found = np.concatenate([from_a, from_b, from_c])
        return pd.DataFrame({"at": at[found > 0], "triangles": found[found > 0]})

    met = rows.select(F.explode(meets).alias("of"), "i", "j", "low", "highs").select("of.*", "i", "j", "low", "highs")
    counts = met.groupBy("a", "b", "c").applyInPandas(count_corners, "at long, triangles long")
    return counts.groupBy("at").agg(F.sum("triangles").alias("triangles")).join(numbers, "at").select("node", "triangles")


def _common_bits(links: tuple[np.ndarray, np.ndarray], of_first: tuple[np.ndarray, np.ndarray],
                 of_second: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes linked to both ends of each link, summed by the link's first end and by its second."""
    def bits(ends: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        linked = np.zeros((size, size), bool)
        linked[ends] = True
        return np.packbits(linked, axis=1).view(np.uint64)

    first, second = bits(of_first), bits(of_second)
    sums = np.zeros((2, size))
    for start in range(0, len(links[0]), LINKS_AT_ONCE):
        x, y = (end[start:start + LINKS_AT_ONCE] for end in links)
        common = np.bitwise_count(first[x] & second[y]).sum(1)
        sums += [np.bincount(end, common, size) for end in (x, y)]
    return tuple(sums.astype(np.int64))


def bfs_hops(membership: DataFrame, member: str, group: str, source,
             checkpoint_every: int = 3, max_rounds: int | None = None) -> DataFrame:
    """Least number of shared-group links from ``source`` to each reachable member.

    Runs until no new member is reached; if ``max_rounds`` is given and does
    not suffice, an error is raised.
    """
    m = membership.select(member, group).distinct().checkpoint()
    spark = membership.sparkSession
    visited = spark.createDataFrame([(source, 0)], f"{member} bigint, hops int")
    frontier = visited.select(member)
    for hop in count(1):
        groups = frontier.join(m, member).select(group).distinct()
        reached = groups.join(m, group).select(member).distinct()
        new = reached.join(visited, member, "left_anti")
        new = new.checkpoint() if _every(hop, checkpoint_every) else new.cache()
        if new.limit(1).count() == 0:
            break
        if hop == max_rounds:
            raise RuntimeError(f"more members are reachable after {max_rounds} rounds")
        visited = visited.unionByName(new.select(member, F.lit(hop).alias("hops")))
        if _every(hop, checkpoint_every):
            visited = visited.checkpoint()
        frontier = new
    return visited


def pagerank(vertices: DataFrame, edges: DataFrame, vertex: str, src: str | None = None, dst: str | None = None,
             damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 500,
             check_every: int = 5, weight: str | None = None, group: str | None = None) -> DataFrame:
    """PageRank of an undirected graph given as directed edges in both directions.

    A vertex passes its rank on in equal parts, or in proportion to the column
    ``weight`` of its edges.
    With ``group`` instead of ``src`` and ``dst``, ``edges`` has the distinct
    (vertex, group) rows of members, and two vertices are linked by as much
    weight as they share groups.  Such links are never written out: a member
    gets what its group's other members pass on, so a group costs as many rows
    as it has members.
    Vertices without edges spread their rank evenly over all vertices.
    Every ``check_every`` rounds the ranks are checkpointed and iteration
    stops once the largest change in one round is below ``tol`` times the
    mean rank; the remaining error is then a few times ``tol`` relative.
    Each round shrinks the total change by ``damping``; at its default, the
    default rounds suffice for any number of vertices.  If ranks still change
    after ``max_rounds``, an error is raised.
    """
    n = vertices.count()
    if group is None:
        part = F.lit(1) if weight is None else F.col(weight)
        deg = edges.groupBy(src).agg(F.sum(part).alias("__deg"))
        w = edges.join(deg, src).select(src, dst, (part.cast("double") / F.col("__deg")).alias("__w")).checkpoint()
        has_out = deg.select(F.col(src).alias(vertex), F.lit(True).alias("__out"))
    else:
        in_group = Window.partitionBy(group)
        w = edges.select(vertex, group).dropna().repartition(group).withColumn("__others", F.count(F.lit(1)).over(in_group) - 1)
        w = w.where(F.col("__others") > 0).checkpoint()
        deg = w.groupBy(vertex).agg(F.sum("__others").alias("__deg")).checkpoint()
        has_out = deg.select(vertex, F.lit(True).alias("__out"))

    def received(ranks: DataFrame) -> DataFrame:
        """(vertex, __in): the rank that reaches each vertex in one round."""
        if group is None:
            passed = w.join(ranks.withColumnRenamed(vertex, src), src)
            return passed.groupBy(F.col(dst).alias(vertex)).agg(F.sum(F.col("rank") * F.col("__w")).alias("__in"))
        each = ranks.join(deg, vertex).select(vertex, (F.col("rank") / F.col("__deg")).alias("__each"))
        of_others = F.sum("__each").over(in_group) - F.col("__each")
        return w.join(each, vertex).select(vertex, of_others.alias("__in")).groupBy(vertex).agg(F.sum("__in").alias("__in"))

    ranks = vertices.select(vertex, F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_rounds + 1):
        r = ranks.join(has_out, vertex, "left")
        dangling = r.agg(F.sum(F.when(F.col("__out").isNull(), F.col("rank")))).first()[0] or 0.0
        base = (1.0 - damping) / n + damping * dangling / n
        new = (vertices.select(vertex)
               .join(received(ranks), vertex, "left")
               .select(vertex, (F.lit(base) + F.lit(damping) * F.coalesce(F.col("__in"), F.lit(0.0)))
                       .alias("rank")))
        if _every(i, check_every):
            new = new.checkpoint()
            delta = (new.join(ranks.withColumnRenamed("rank", "__old"), vertex)
                        .agg(F.max(F.abs(F.col("rank") - F.col("__old")))).first()[0])
            ranks = new
            if delta is None or delta < tol / n:
                break
        else:
            ranks = new.cache()
    else:
        raise RuntimeError(f"ranks still change by more than the tolerance after {max_rounds} rounds")
    return ranks
