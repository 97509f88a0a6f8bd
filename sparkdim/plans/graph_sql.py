"""SQL (DuckDB dialect) stating what the property-graph jobs return, used by the tests.

Components and hop counts use recursive CTEs over the shared-game links, a
different method from the iterative label propagation of the Spark jobs.
"""

VERTICES_GAMES = """
SELECT DISTINCT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type, pts_home, pts_away,
       CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END AS winning_team
FROM games
"""

VERTICES_PLAYERS = """
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type, max(player_name) AS player_name,
       CAST(count(*) AS BIGINT) AS number_of_games, CAST(sum(pts) AS BIGINT) AS total_points,
       list_sort(list(DISTINCT team_id)) AS teams
FROM game_details GROUP BY player_id
"""

VERTICES_TEAMS = """
SELECT DISTINCT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type, abbreviation, nickname,
       city, arena, yearfounded AS year_founded
FROM teams
"""

ONE_ROW_PER_PLAYER_GAME = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY team_id) AS rn
               FROM game_details) WHERE rn = 1
"""

EDGES_PLAYS_IN = f"""
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       start_position, pts, team_id, team_abbreviation
FROM ({ONE_ROW_PER_PLAYER_GAME})
"""

EDGES_PLAYER_PAIRS = f"""
WITH r AS ({ONE_ROW_PER_PLAYER_GAME})
SELECT CAST(a.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(b.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
       CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END
           AS edge_type,
       CAST(count(*) AS BIGINT) AS num_games, CAST(sum(a.pts) AS BIGINT) AS subject_points,
       CAST(sum(b.pts) AS BIGINT) AS object_points
FROM r a JOIN r b ON a.game_id = b.game_id AND a.player_id > b.player_id
                 AND a.player_name <> b.player_name
GROUP BY ALL
"""

EDGES_PLAYS_ON = """
WITH d AS (SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       CAST(count(DISTINCT game_id) AS BIGINT) AS num_games, CAST(sum(pts) AS BIGINT) AS total_points
FROM d GROUP BY player_id, team_id
"""

VERTEX_COUNTS = """
SELECT 'game' AS type, CAST(count(DISTINCT game_id) AS BIGINT) AS num_vertices FROM games
UNION ALL SELECT 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'team', count(DISTINCT team_id) FROM teams
"""

GRAPH_NEIGHBORS = f"""
WITH v AS ({VERTICES_PLAYERS}), e AS ({EDGES_PLAYER_PAIRS})
SELECT e.subject_identifier, e.object_identifier, e.edge_type, v.player_name,
       CAST(v.number_of_games AS DOUBLE) /
       CASE WHEN v.total_points = 0 THEN 1 ELSE CAST(v.total_points AS DOUBLE) END AS games_per_point,
       e.subject_points, e.num_games
FROM e JOIN v ON v.identifier = e.subject_identifier AND v.type = e.subject_type
"""

GRAPH_MAX_POINTS_PER_PLAYER = f"""
WITH v AS ({VERTICES_PLAYERS}), e AS ({EDGES_PLAYS_IN})
SELECT v.player_name, max(e.pts) AS max_pts
FROM e JOIN v ON v.identifier = e.subject_identifier AND v.type = e.subject_type
GROUP BY v.player_name ORDER BY max_pts DESC NULLS FIRST, v.player_name
"""

GRAPH_LOAD = """
SELECT 'vertices' AS table_name, 'game' AS kind, CAST(count(DISTINCT game_id) AS BIGINT) AS n_rows FROM games
UNION ALL SELECT 'vertices', 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'vertices', 'team', count(DISTINCT team_id) FROM teams
UNION ALL SELECT 'edges', 'plays_in', count(*) FROM (SELECT DISTINCT player_id, game_id FROM game_details)
UNION ALL SELECT 'edges', edge_type, count(*) FROM (
    WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY team_id) AS rn
               FROM game_details) WHERE rn = 1)
    SELECT DISTINCT a.player_id AS s, b.player_id AS o,
           CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type
    FROM r a JOIN r b ON a.game_id = b.game_id AND a.player_id > b.player_id AND a.player_name <> b.player_name)
  GROUP BY edge_type
"""

LINKS = """
SELECT DISTINCT a.player_id AS src, b.player_id AS dst
FROM (SELECT DISTINCT player_id, game_id FROM game_details) a
JOIN (SELECT DISTINCT player_id, game_id FROM game_details) b USING (game_id)
"""

PLAYER_COMPONENTS = f"""
WITH RECURSIVE links AS ({LINKS}),
reach(player_id, other) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.player_id, l.dst FROM reach r JOIN links l ON l.src = r.other
),
comp AS (SELECT player_id, min(other) AS component_id FROM reach GROUP BY player_id)
SELECT player_id, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS n_members
FROM comp
"""

PLAYER_DEGREES_FROM = f"""
WITH RECURSIVE links AS ({LINKS}),
src AS (SELECT player_id FROM (SELECT DISTINCT player_id, game_id, team_id FROM game_details)
        GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1),
bfs(player_id, hops) AS (
    SELECT player_id, 0 FROM src
    UNION
    SELECT l.dst, b.hops + 1 FROM bfs b JOIN links l ON l.src = b.player_id WHERE b.hops < 64
)
SELECT player_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY player_id
"""

PLAYER_TEAMMATE_COUNTS = """
WITH d AS (SELECT DISTINCT game_id, team_id, player_id FROM game_details),
p AS (SELECT a.player_id AS p, b.player_id AS o, bool_or(a.team_id = b.team_id) AS mate,
             bool_or(a.team_id <> b.team_id) AS opp
      FROM d a JOIN d b ON a.game_id = b.game_id AND a.player_id <> b.player_id GROUP BY ALL),
c AS (SELECT p, count(*) FILTER (WHERE mate) AS teammates, count(*) FILTER (WHERE opp) AS opponents
      FROM p GROUP BY p)
SELECT e.player_id, CAST(coalesce(c.teammates, 0) AS BIGINT) AS teammates,
       CAST(coalesce(c.opponents, 0) AS BIGINT) AS opponents
FROM (SELECT DISTINCT player_id FROM d) e LEFT JOIN c ON c.p = e.player_id
"""

PLAYER_CLUSTERING = """
WITH links AS (SELECT DISTINCT a.player_id AS u, b.player_id AS v
               FROM game_details a JOIN game_details b ON a.game_id = b.game_id AND a.player_id <> b.player_id),
counts AS (SELECT u, count(*) AS n FROM links GROUP BY u),
closed AS (SELECT x.u, count(*) // 2 AS t FROM links x JOIN links y ON x.u = y.u JOIN links z ON z.u = x.v AND z.v = y.v GROUP BY x.u)
SELECT player_id, coalesce(n, 0) AS n_links, coalesce(t, 0) AS triangles,
       CASE WHEN coalesce(n, 0) < 2 THEN 0.0 ELSE coalesce(t, 0) / (n * (n - 1) / 2.0) END::DOUBLE AS clustering
FROM (SELECT DISTINCT player_id FROM game_details)
LEFT JOIN counts ON counts.u = player_id LEFT JOIN closed ON closed.u = player_id
"""
