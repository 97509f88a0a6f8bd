"""SQL (DuckDB dialect) stating what the basketball jobs return, used by the tests."""

FACT_ROWS = """
WITH d AS (SELECT DISTINCT ON (game_id, team_id, player_id) * FROM game_details),
g AS (SELECT DISTINCT ON (game_id) * FROM games)
SELECT d.game_id, g.game_date_est AS dim_game_date, g.season AS dim_season,
       d.team_id AS dim_team_id, d.player_id AS dim_player_id, d.player_name AS dim_player_name,
       d.start_position AS dim_start_position, d.team_id = g.home_team_id AS dim_is_playing_at_home,
       coalesce(position('DNP' IN d.comment) > 0, false) AS dim_did_not_play,
       coalesce(position('DND' IN d.comment) > 0, false) AS dim_did_not_dress,
       coalesce(position('NWT' IN d.comment) > 0, false) AS dim_not_with_team,
       CASE WHEN regexp_full_match(split_part(d.min, ':', 1), '[0-9]+')
             AND (len(string_split(d.min, ':')) < 2 OR regexp_full_match(split_part(d.min, ':', 2), '[0-9]+'))
            THEN CAST(CAST(split_part(d.min, ':', 1) AS DOUBLE)
                      + coalesce(CAST(nullif(split_part(d.min, ':', 2), '') AS DOUBLE), 0) / 60 AS FLOAT)
       END AS m_minutes,
       d.fgm AS m_fgm, d.fga AS m_fga, d.fg3m AS m_fg3m, d.fg3a AS m_fg3a, d.ftm AS m_ftm,
       d.fta AS m_fta, d.oreb AS m_oreb, d.dreb AS m_dreb, d.reb AS m_reb, d.ast AS m_ast,
       d.stl AS m_stl, d.blk AS m_blk, d."TO" AS m_turnovers, d.pf AS m_pf, d.pts AS m_pts,
       d.plus_minus AS m_plus_minus
FROM d JOIN g ON g.game_id = d.game_id
"""

FACT_GAME_DETAILS_LOAD = FACT_ROWS

FACT_GAME_DETAILS_ENRICHED = f"""
SELECT t.team_id, t.abbreviation, t.nickname, t.city, t.arena, t.yearfounded, f.*
FROM teams t JOIN ({FACT_ROWS}) f ON f.dim_team_id = t.team_id
"""

FACT_GAME_DETAILS_MERGE = f"""
SELECT game_id, dim_game_date, dim_season, dim_team_id, dim_player_id, m_minutes, m_pts
FROM ({FACT_ROWS})
"""

GAME_DETAILS_VALIDATE = """
WITH c AS (SELECT *, count(*) AS k FROM game_details GROUP BY ALL),
f AS (SELECT d.*, g.game_id IS NULL AS unknown,
             d.min IS NOT NULL AND NOT (
                 coalesce(regexp_full_match(split_part(d.min, ':', 1), '[0-9]+'), false)
                 AND (len(string_split(d.min, ':')) < 2
                      OR coalesce(regexp_full_match(split_part(d.min, ':', 2), '[0-9]+'), false))) AS badmin
      FROM game_details d LEFT JOIN (SELECT DISTINCT game_id FROM games) g ON g.game_id = d.game_id)
SELECT game_id, team_id, player_id, min, 'duplicate' AS reason FROM c, range(1, c.k)
UNION ALL SELECT game_id, team_id, player_id, min, 'unknown_game' FROM f WHERE unknown
UNION ALL SELECT game_id, team_id, player_id, min, 'bad_minutes' FROM f WHERE badmin
"""

GAMES_CONSISTENCY = """
WITH t AS (SELECT DISTINCT team_id FROM teams),
g AS (SELECT g.*, h.team_id IS NULL OR v.team_id IS NULL AS unknown_team
      FROM games g LEFT JOIN t h ON h.team_id = g.home_team_id
                   LEFT JOIN t v ON v.team_id = g.visitor_team_id),
per AS (
    SELECT game_id, count(*) AS n_rows,
           bool_or(pts_home IS NULL OR pts_away IS NULL) AS postponed,
           bool_or(coalesce(home_team_id = visitor_team_id, false)) AS same_team,
           bool_or(unknown_team) AS unknown_team,
           bool_or(pts_home IS NOT NULL AND pts_away IS NOT NULL
                   AND coalesce(home_team_wins = 1, false) <> (pts_home > pts_away)) AS mismatch
    FROM g GROUP BY game_id
)
SELECT game_id, 'repeated' AS issue, CAST(n_rows AS BIGINT) AS n_rows FROM per WHERE n_rows > 1
UNION ALL SELECT game_id, 'postponed', n_rows FROM per WHERE postponed
UNION ALL SELECT game_id, 'same_team', n_rows FROM per WHERE same_team
UNION ALL SELECT game_id, 'unknown_team', n_rows FROM per WHERE unknown_team
UNION ALL SELECT game_id, 'winner_mismatch', n_rows FROM per WHERE mismatch
"""

TEAM_SEASON_STANDINGS = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL),
s AS (SELECT season, home_team_id AS team_id, true AS home, home_team_wins = 1 AS win FROM g
      UNION ALL SELECT season, visitor_team_id, false, home_team_wins = 0 FROM g)
SELECT season, team_id, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE NOT win) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE win AND home) AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE win AND NOT home) AS BIGINT) AS away_wins,
       count(*) FILTER (WHERE win) / count(*) AS win_pct
FROM s GROUP BY season, team_id
"""

HEAD_TO_HEAD_RECORDS = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games WHERE home_team_wins IS NOT NULL)
SELECT season, least(home_team_id, visitor_team_id) AS team_a,
       greatest(home_team_id, visitor_team_id) AS team_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE (CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END)
                                   = least(home_team_id, visitor_team_id)) AS BIGINT) AS wins_a,
       CAST(count(*) FILTER (WHERE (CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END)
                                   = greatest(home_team_id, visitor_team_id)) AS BIGINT) AS wins_b
FROM g GROUP BY ALL
"""

PLAYER_SEASON_TOTALS = f"""
SELECT dim_season AS season, dim_player_id AS player_id, max(dim_player_name) AS player_name,
       CAST(count(m_pts) AS BIGINT) AS games_played,
       CAST(coalesce(sum(m_pts), 0) AS BIGINT) AS total_pts,
       CASE WHEN count(m_pts) > 0 THEN coalesce(sum(m_pts), 0) / count(m_pts) END AS avg_pts,
       CAST(count(DISTINCT dim_team_id) AS BIGINT) AS n_teams
FROM ({FACT_ROWS}) GROUP BY dim_season, dim_player_id
"""

TOP_SCORERS_PER_SEASON = f"""
SELECT season, player_id, total_pts, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT season, player_id, total_pts,
           rank() OVER (PARTITION BY season ORDER BY total_pts DESC) AS rnk
    FROM ({PLAYER_SEASON_TOTALS})) WHERE rnk <= 10
"""

PLAYER_ROLLING_POINTS = f"""
SELECT game_id, dim_team_id AS team_id, dim_player_id AS player_id, dim_game_date AS game_date,
       m_pts AS pts, avg(m_pts) OVER w AS rolling_avg_pts, CAST(count(*) OVER w AS INTEGER) AS n_games
FROM ({FACT_ROWS}) WHERE m_pts IS NOT NULL
WINDOW w AS (PARTITION BY dim_player_id ORDER BY dim_game_date, game_id, dim_team_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

GAME_DETAILS_DASHBOARD = f"""
WITH g AS (
  SELECT DISTINCT game_id, CASE home_team_wins WHEN 1 THEN home_team_id WHEN 0 THEN visitor_team_id END AS winner
  FROM games),
f AS (SELECT *, CASE WHEN dim_team_id = winner THEN game_id END AS won FROM ({FACT_GAME_DETAILS_LOAD}) JOIN g USING (game_id))
SELECT CASE WHEN grouping(dim_player_id) = 1 THEN 'team' WHEN grouping(dim_team_id) = 1 THEN 'player_season'
            ELSE 'player_team' END AS grouping,
       dim_player_id AS player_id, dim_team_id AS team_id, dim_season AS season, count(DISTINCT game_id) AS games,
       CAST(coalesce(sum(m_pts), 0) AS BIGINT) AS total_pts, count(DISTINCT won) AS wins
FROM f GROUP BY GROUPING SETS ((dim_player_id, dim_team_id), (dim_player_id, dim_season), (dim_team_id))
"""
