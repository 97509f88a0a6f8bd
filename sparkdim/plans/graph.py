"""Property-graph jobs over the basketball tables.

Vertices: games, players and teams.  Edges: ``plays_in`` (player to game),
``shares_team`` and ``plays_against`` (player to player in one game) and
``plays_on`` (player to team).  Properties are stored as JSON text; readers
extract fields with JSON path expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.operators.facts import dedupe_copies, dedupe_first
from sparkdim.operators.graph import (EDGE_KEY, EDGE_TYPES, VERTEX_KEY, VERTEX_TYPES,
                                      aggregate_edges, aggregate_vertices, bfs_hops,
                                      connected_components, cooccurrence_pairs, key_violations,
                                      neighbors, pagerank, to_edges, to_vertices, triangle_counts)
from sparkdim.plans.common import Warehouse
from sparkdim.plans.games import games
from sparkdim.sources.raw import read_raw
from sparkdim.sources.store import read_table, write_partitions
from sparkdim.session import ensure_checkpoint_dir, stored


def _details(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "game_details")


def _prop(name: str, dtype: str = "string"):
    return F.get_json_object(F.col("properties"), f"$.{name}").cast(dtype)


# ---------------------------------------------------------------- vertices

def game_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    g = games(spark, source_dir)
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(
        F.col("visitor_team_id"))
    return to_vertices(g, F.col("game_id"), "game", {
        "pts_home": F.col("pts_home"), "pts_away": F.col("pts_away"), "winning_team": winner})


def player_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vertex per player over raw box-score rows, repeated rows counted."""
    return aggregate_vertices(_details(spark, source_dir), "player_id", "player", {
        "player_name": F.max("player_name"),
        "number_of_games": F.count(F.lit(1)),
        "total_points": F.sum("pts").cast("bigint"),
        "teams": F.sort_array(F.collect_set("team_id"))})


def team_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    t = dedupe_copies(read_raw(spark, source_dir, "teams"), ["team_id"])
    return to_vertices(t, F.col("team_id"), "team", {
        "abbreviation": F.col("abbreviation"), "nickname": F.col("nickname"),
        "city": F.col("city"), "arena": F.col("arena"), "year_founded": F.col("yearfounded")})


def _stored_vertices(spark: SparkSession, vertices: DataFrame, name: str,
                     warehouse: str | None) -> DataFrame:
    wh = Warehouse(spark, name, warehouse)
    write_partitions(vertices, wh.path("vertices"), "type")
    return read_table(spark, wh.path("vertices")).select("identifier", "type", "properties")


def vertices_games(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store game vertices and return their properties as columns."""
    v = _stored_vertices(spark, game_vertices(spark, source_dir), "vertices_games", warehouse)
    return v.select("identifier", "type", _prop("pts_home", "int").alias("pts_home"),
                    _prop("pts_away", "int").alias("pts_away"),
                    _prop("winning_team", "bigint").alias("winning_team"))


def vertices_players(spark: SparkSession, source_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    """Store player vertices and return their properties as columns."""
    v = _stored_vertices(spark, player_vertices(spark, source_dir), "vertices_players", warehouse)
    return v.select("identifier", "type", _prop("player_name").alias("player_name"),
                    _prop("number_of_games", "bigint").alias("number_of_games"),
                    _prop("total_points", "bigint").alias("total_points"),
                    F.from_json(_prop("teams"), T.ArrayType(T.LongType())).alias("teams"))


def vertices_teams(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store team vertices (NULL properties kept) and return them as columns."""
    v = _stored_vertices(spark, team_vertices(spark, source_dir), "vertices_teams", warehouse)
    return v.select("identifier", "type", *[_prop(c).alias(c) for c in
                                            ["abbreviation", "nickname", "city", "arena"]],
                    _prop("year_founded", "int").alias("year_founded"))


# ---------------------------------------------------------------- edges

def player_game_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (player, game): the row of the smaller team when a player has two."""
    d = _details(spark, source_dir).select("player_id", "game_id", "team_id", "player_name",
                                           "team_abbreviation", "start_position", "pts")
    return dedupe_first(d, ["player_id", "game_id"], [F.col("team_id").asc()])


def plays_in_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    r = player_game_rows(spark, source_dir)
    return to_edges(r, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in", {
        "start_position": F.col("start_position"), "pts": F.col("pts"),
        "team_id": F.col("team_id"), "team_abbreviation": F.col("team_abbreviation")})


def player_pair_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    r = player_game_rows(spark, source_dir)
    pairs = cooccurrence_pairs(r, "game_id", "player_id", "team_abbreviation", "pts",
                               distinct_on="player_name")
    return to_edges(pairs, F.col("subject"), "player", F.col("object"), "player",
                    F.col("edge_type"), {"num_games": F.col("num_games"),
                                         "subject_points": F.col("subject_points"),
                                         "object_points": F.col("object_points")})


def plays_on_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    d = dedupe_copies(_details(spark, source_dir), ["game_id", "team_id", "player_id"])
    agg = d.groupBy("player_id", "team_id").agg(
        F.count_distinct("game_id").alias("num_games"),
        F.sum("pts").cast("bigint").alias("total_points"))
    return to_edges(agg, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on", {
        "num_games": F.col("num_games"), "total_points": F.col("total_points")})


def _stored_edges(spark: SparkSession, edges: DataFrame, name: str,
                  warehouse: str | None) -> DataFrame:
    wh = Warehouse(spark, name, warehouse)
    write_partitions(edges, wh.path("edges"), "edge_type")
    return read_table(spark, wh.path("edges")).select(*EDGE_KEY, "properties")


EDGE_HEAD = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]


def edges_plays_in(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    e = _stored_edges(spark, plays_in_edges(spark, source_dir), "edges_plays_in", warehouse)
    return e.select(*EDGE_HEAD, _prop("start_position").alias("start_position"),
                    _prop("pts", "int").alias("pts"), _prop("team_id", "bigint").alias("team_id"),
                    _prop("team_abbreviation").alias("team_abbreviation"))


def edges_player_pairs(spark: SparkSession, source_dir: str,
                       warehouse: str | None = None) -> DataFrame:
    e = _stored_edges(spark, player_pair_edges(spark, source_dir), "edges_player_pairs", warehouse)
    return e.select(*EDGE_HEAD, _prop("num_games", "bigint").alias("num_games"),
                    _prop("subject_points", "bigint").alias("subject_points"),
                    _prop("object_points", "bigint").alias("object_points"))


def edges_plays_on(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    e = _stored_edges(spark, plays_on_edges(spark, source_dir), "edges_plays_on", warehouse)
    return e.select(*EDGE_HEAD, _prop("num_games", "bigint").alias("num_games"),
                    _prop("total_points", "bigint").alias("total_points"))


# ---------------------------------------------------------------- queries

def vertex_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of game, player and team vertices."""
    g = games(spark, source_dir).select(F.lit("game").alias("type"), "game_id")
    p = _details(spark, source_dir).select(F.lit("player").alias("type"), F.col("player_id"))
    t = read_raw(spark, source_dir, "teams").select(F.lit("team").alias("type"), F.col("team_id"))
    ids = g.toDF("type", "id").unionByName(p.toDF("type", "id")).unionByName(t.toDF("type", "id"))
    return ids.distinct().groupBy("type").agg(F.count(F.lit(1)).alias("num_vertices"))


def graph_neighbors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player-to-player edge with its subject's name and games-per-point ratio."""
    n = neighbors(player_vertices(spark, source_dir), player_pair_edges(spark, source_dir))
    vp = lambda k, t="string": F.get_json_object("vertex_properties", f"$.{k}").cast(t)
    games_n = vp("number_of_games", "double")
    points = vp("total_points", "double")
    ratio = games_n / F.when(points == F.lit(0.0), F.lit(1.0)).otherwise(points)
    return n.select("subject_identifier", "object_identifier", "edge_type",
                    vp("player_name").alias("player_name"), ratio.alias("games_per_point"),
                    _prop("subject_points", "bigint").alias("subject_points"),
                    _prop("num_games", "bigint").alias("num_games"))


def graph_max_points_per_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest single-game points per player name over plays_in edges, highest first."""
    out = aggregate_edges(player_vertices(spark, source_dir), plays_in_edges(spark, source_dir),
                          "player_name", "pts", "int", F.max)
    return out.orderBy(F.col("max_pts").desc_nulls_first(), F.col("player_name").asc_nulls_last())


def all_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game, player and team vertices."""
    return (game_vertices(spark, source_dir).unionByName(player_vertices(spark, source_dir))
            .unionByName(team_vertices(spark, source_dir)))


def all_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edges between players and games, and between players."""
    return plays_in_edges(spark, source_dir).unionByName(player_pair_edges(spark, source_dir))


def graph_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build, check and store the whole graph; return row counts per vertex and edge type.

    Refuses to write when a vertex or edge key repeats or a type is unknown.
    """
    wh = Warehouse(spark, "graph", warehouse)
    # Computed once for the checks and the write.
    vertices = stored(all_vertices(spark, source_dir), "graph_vertices")
    edges = stored(all_edges(spark, source_dir), "graph_edges")
    vbad = key_violations(vertices, VERTEX_KEY, {"type": VERTEX_TYPES})
    ebad = key_violations(edges, EDGE_KEY, {"edge_type": EDGE_TYPES, "subject_type": VERTEX_TYPES,
                                            "object_type": VERTEX_TYPES})
    problems = vbad.unionByName(ebad).limit(5).collect()
    if problems:
        raise ValueError(f"graph not written, invalid rows: {problems}")
    write_partitions(vertices, wh.path("vertices"), "type")
    write_partitions(edges, wh.path("edges"), "edge_type")
    vc = read_table(spark, wh.path("vertices")).groupBy(
        F.lit("vertices").alias("table_name"), F.col("type").alias("kind")).count()
    ec = read_table(spark, wh.path("edges")).groupBy(
        F.lit("edges").alias("table_name"), F.col("edge_type").alias("kind")).count()
    return vc.unionByName(ec).withColumnRenamed("count", "n_rows")


def _membership(spark: SparkSession, source_dir: str) -> DataFrame:
    return _details(spark, source_dir).select("player_id", "game_id").distinct()


def player_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of players linked by a shared game, labelled by least id."""
    ensure_checkpoint_dir(spark)
    labels = connected_components(_membership(spark, source_dir), "player_id", "game_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_members"))
    return labels.join(sizes, "label").select("player_id", F.col("label").alias("component_id"),
                                              "n_members")


def player_degrees_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hops from the player with the most box-score rows to every reachable player."""
    ensure_checkpoint_dir(spark)
    d = _details(spark, source_dir)
    top = (d.select("player_id", "game_id", "team_id").distinct().groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("player_id"))
            .select("player_id").first())
    if top is None:
        return spark.createDataFrame([], "player_id bigint, hops int")
    return bfs_hops(_membership(spark, source_dir), "player_id", "game_id", top[0])


def player_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of players on the undirected shared-game graph."""
    ensure_checkpoint_dir(spark)
    m = _membership(spark, source_dir)
    return pagerank(m.select("player_id").distinct(), _shared_games(m).select("src", "dst"), "player_id", "src", "dst")


def player_pagerank_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of players where a link weighs as many games as the two players shared."""
    ensure_checkpoint_dir(spark)
    m = _membership(spark, source_dir)
    return pagerank(m.select("player_id").distinct().checkpoint(), m, "player_id", group="game_id")


def _shared_games(membership: DataFrame) -> DataFrame:
    """(src, dst, games) for every two players with a common game, in both directions."""
    a = membership.select("game_id", F.col("player_id").alias("src"))
    b = membership.select("game_id", F.col("player_id").alias("dst"))
    return a.join(b, "game_id").where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("games"))


def player_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the players that each player met also met each other."""
    m = _membership(spark, source_dir)
    links = m.select("game_id", F.col("player_id").alias("u")).join(m.select("game_id", F.col("player_id").alias("v")), "game_id")
    counts = triangle_counts(links.where(F.col("u") < F.col("v")), "u", "v").withColumnRenamed("node", "player_id")
    out = m.select("player_id").distinct().join(counts, "player_id", "left").select(
        "player_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_links", "triangles")])
    pairs = F.col("n_links") * (F.col("n_links") - 1) / F.lit(2.0)
    return out.withColumn("clustering", F.when(F.col("n_links") < 2, F.lit(0.0)).otherwise(F.col("triangles") / pairs))


def player_teammate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct teammates and opponents each player shared a game with."""
    d = _details(spark, source_dir).select("game_id", "team_id", "player_id").distinct()
    a = d.select("game_id", F.col("team_id").alias("t1"), F.col("player_id").alias("p"))
    b = d.select("game_id", F.col("team_id").alias("t2"), F.col("player_id").alias("o"))
    pairs = a.join(b, "game_id").where(F.col("p") != F.col("o"))
    per_other = pairs.groupBy("p", "o").agg(
        F.max((F.col("t1") == F.col("t2")).cast("int")).alias("mate"),
        F.max((F.col("t1") != F.col("t2")).cast("int")).alias("opp"))
    counts = per_other.groupBy(F.col("p").alias("player_id")).agg(
        F.sum("mate").cast("bigint").alias("teammates"), F.sum("opp").cast("bigint").alias("opponents"))
    everyone = d.select("player_id").distinct()
    out = everyone.join(counts, "player_id", "left")
    return out.select("player_id", F.coalesce("teammates", F.lit(0)).cast("bigint").alias("teammates"),
                      F.coalesce("opponents", F.lit(0)).cast("bigint").alias("opponents"))
