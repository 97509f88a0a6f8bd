"""SQL (DuckDB dialect) stating what the player jobs return, used by the tests.

Snapshots come from a range join of a season calendar against each
player's seasons; carried attributes from a correlated latest-non-NULL
lookup; streaks from the islands trick.
"""

PLAYERS_SNAPSHOTS = """
WITH ps AS (
    SELECT player_name, season, any_value(height) AS height, any_value(college) AS college,
           any_value(country) AS country, any_value(draft_year) AS draft_year,
           any_value(draft_number) AS draft_number, any_value(gp) AS gp, any_value(pts) AS pts,
           any_value(reb) AS reb, any_value(ast) AS ast
    FROM player_seasons WHERE season BETWEEN 1996 AND 2023 GROUP BY player_name, season
), first_season AS (SELECT player_name, min(season) AS s0 FROM ps GROUP BY player_name),
grid AS (
    SELECT f.player_name, CAST(r.range AS INTEGER) AS current_season
    FROM first_season f JOIN range(1996, 2024) r ON r.range >= f.s0
), hist AS (
    SELECT g.player_name, g.current_season,
           list({'season': p.season, 'gp': p.gp, 'pts': p.pts, 'reb': p.reb, 'ast': p.ast}
                ORDER BY p.season) AS season_stats,
           max(p.season) AS last_season,
           arg_max(p.height, p.season) FILTER (WHERE p.height IS NOT NULL) AS height,
           arg_max(p.college, p.season) FILTER (WHERE p.college IS NOT NULL) AS college,
           arg_max(p.country, p.season) FILTER (WHERE p.country IS NOT NULL) AS country,
           arg_max(p.draft_year, p.season) FILTER (WHERE p.draft_year IS NOT NULL) AS draft_year,
           arg_max(p.draft_number, p.season) FILTER (WHERE p.draft_number IS NOT NULL) AS draft_number
    FROM grid g JOIN ps p ON p.player_name = g.player_name AND p.season <= g.current_season
    GROUP BY g.player_name, g.current_season
)
SELECT h.player_name, h.current_season, h.height, h.college, h.country, h.draft_year,
       h.draft_number, h.season_stats,
       CASE WHEN p.pts > 20 THEN 'star' WHEN p.pts > 15 THEN 'good' ELSE 'bad' END AS scoring_class,
       CAST(h.current_season - h.last_season AS INTEGER) AS years_since_last_season,
       h.current_season = h.last_season AS is_active
FROM hist h JOIN ps p ON p.player_name = h.player_name AND p.season = h.last_season
"""

PLAYERS_CUMULATIVE_BACKFILL = PLAYERS_SNAPSHOTS

PLAYERS_BACKFILL_RESTART = PLAYERS_SNAPSHOTS

PLAYERS_CUMULATIVE_STEP = f"SELECT * FROM ({PLAYERS_SNAPSHOTS}) WHERE current_season = 2022"

PLAYERS_SCD_STREAKS = f"""
WITH isl AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class ORDER BY current_season) AS grp
    FROM ({PLAYERS_SNAPSHOTS})
)
SELECT player_name, scoring_class, CAST(min(current_season) AS INTEGER) AS start_date,
       CAST(max(current_season) AS INTEGER) AS end_date
FROM isl GROUP BY player_name, scoring_class, grp
"""


def players_history_as_of(as_of: int) -> str:
    """Type-2 streaks of (scoring_class, is_active) per player up to ``as_of``."""
    return f"""
WITH isl AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS grp
    FROM ({PLAYERS_SNAPSHOTS}) WHERE current_season <= {as_of}
)
SELECT player_name, scoring_class, is_active,
       CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season,
       CAST({as_of} AS INTEGER) AS current_season
FROM isl GROUP BY player_name, scoring_class, is_active, grp
"""


PLAYERS_SCD_BACKFILL = players_history_as_of(2021)

PLAYERS_SCD_INCREMENT = players_history_as_of(2022)

PLAYER_POINTS_GROWTH = f"""
SELECT player_name,
       CAST(season_stats[-1].pts AS DOUBLE) /
       CASE WHEN season_stats[1].pts = 0 THEN 1.0 ELSE CAST(season_stats[1].pts AS DOUBLE) END
       AS growth
FROM ({PLAYERS_SNAPSHOTS}) WHERE current_season = 2001
ORDER BY growth DESC NULLS LAST, player_name
"""

PLAYER_HISTORY_UNNEST = """
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons
WHERE season <= 2001 AND season >= 1996
"""

PLAYERS_CLASS_COUNTS = f"""
SELECT current_season, scoring_class, CAST(count(*) AS BIGINT) AS n_players,
       CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS n_active
FROM ({PLAYERS_SNAPSHOTS}) GROUP BY ALL
"""
