"""SQL (DuckDB dialect) stating what the actor jobs return, used by the tests.

Each constant states what a job returns by a different method from the
Spark code: snapshots come from a range join of a calendar against each
actor's credits instead of a running window, and streaks from the
year-minus-row-number islands trick instead of change flags.
"""

# Distinct credits and every yearly snapshot of the actors table, 1970-2022.
ACTORS_SNAPSHOTS = """
WITH credit AS (
    SELECT actorid, filmid, any_value(actor) AS actor, any_value(film) AS film,
           any_value(votes) AS votes, any_value(rating) AS rating, any_value(year) AS year
    FROM actor_films GROUP BY actorid, filmid
), c AS (SELECT * FROM credit WHERE year BETWEEN 1970 AND 2022),
active AS (
    SELECT actorid, year, max(actor) AS actor, avg(CAST(rating AS DOUBLE)) AS mean_rating
    FROM c GROUP BY actorid, year
), first_year AS (SELECT actorid, min(year) AS y0 FROM active GROUP BY actorid),
grid AS (
    SELECT f.actorid, CAST(r.range AS INTEGER) AS current_year
    FROM first_year f JOIN range(1970, 2023) r ON r.range >= f.y0
), latest AS (
    SELECT g.actorid, g.current_year, max(a.year) AS last_year
    FROM grid g JOIN active a ON a.actorid = g.actorid AND a.year <= g.current_year
    GROUP BY g.actorid, g.current_year
), films AS (
    SELECT g.actorid, g.current_year,
           list({'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid}
                ORDER BY c.year, c.filmid) AS films
    FROM grid g JOIN c ON c.actorid = g.actorid AND c.year <= g.current_year
    GROUP BY g.actorid, g.current_year
)
SELECT l.actorid, l.current_year, a.actor, f.films,
       l.last_year = l.current_year AS is_active,
       CASE WHEN a.mean_rating > 8 THEN 'star' WHEN a.mean_rating > 7 THEN 'good'
            WHEN a.mean_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class
FROM latest l
JOIN active a ON a.actorid = l.actorid AND a.year = l.last_year
JOIN films f ON f.actorid = l.actorid AND f.current_year = l.current_year
"""

ACTORS_CUMULATIVE_BACKFILL = ACTORS_SNAPSHOTS

ACTORS_CUMULATIVE_STEP = f"SELECT * FROM ({ACTORS_SNAPSHOTS}) WHERE current_year = 2022"

ACTORS_SNAPSHOT_READ = f"""
SELECT actor, actorid, current_year, is_active FROM ({ACTORS_SNAPSHOTS})
WHERE current_year = 2010 ORDER BY actor, actorid
"""

ACTORS_FIRST_YEAR = """
SELECT CAST(min(year) AS INTEGER) AS first_year,
       CAST((SELECT count(*) FROM (SELECT DISTINCT actorid, filmid FROM actor_films
              WHERE year = (SELECT min(year) FROM actor_films))) AS BIGINT) AS n_credits
FROM actor_films
"""


def actors_history_as_of(as_of: int) -> str:
    """Type-2 streaks of (quality_class, is_active) per actor up to ``as_of``."""
    return f"""
WITH s AS (SELECT * FROM ({ACTORS_SNAPSHOTS}) WHERE current_year <= {as_of}),
isl AS (
    SELECT *, current_year - row_number() OVER (
        PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS grp
    FROM s
)
SELECT actorid, arg_max(actor, current_year) AS actor, quality_class, is_active,
       CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date,
       CAST({as_of} AS INTEGER) AS current_year
FROM isl GROUP BY actorid, quality_class, is_active, grp
"""


ACTORS_HISTORY_SCD_BACKFILL = actors_history_as_of(2021)

ACTORS_HISTORY_SCD_INCREMENT = actors_history_as_of(2022)

ACTORS_STATE_SPANS = f"""
SELECT actorid, max(actor) AS actor, quality_class, is_active,
       CAST(min(current_year) AS INTEGER) AS start_date,
       CAST(max(current_year) AS INTEGER) AS end_date, CAST(2021 AS INTEGER) AS current_year
FROM ({ACTORS_SNAPSHOTS}) WHERE current_year <= 2021
GROUP BY actorid, quality_class, is_active
"""

ACTORS_CLASS_TRANSITIONS = f"""
WITH s AS ({ACTORS_SNAPSHOTS})
SELECT b.current_year AS year, a.quality_class AS from_class, b.quality_class AS to_class,
       CAST(count(*) AS BIGINT) AS n_actors
FROM s a JOIN s b ON a.actorid = b.actorid AND b.current_year = a.current_year + 1
GROUP BY ALL
"""

ACTOR_FILMS_VALIDATE = """
SELECT any_value(actor) AS actor, actorid, any_value(film) AS film, any_value(year) AS year,
       any_value(votes) AS votes, any_value(rating) AS rating, filmid
FROM actor_films
WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
  AND (rating IS NULL OR rating BETWEEN 0 AND 10) AND (votes IS NULL OR votes >= 0)
GROUP BY actorid, filmid
"""

ACTOR_TOP_FILMS = """
WITH c AS (
    SELECT DISTINCT actorid, filmid, film, votes, year FROM actor_films WHERE votes IS NOT NULL
)
SELECT actorid, CAST(rnk AS INTEGER) AS rank, filmid, film, votes, year FROM (
    SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY votes DESC, filmid) AS rnk FROM c
) WHERE rnk <= 3
"""

ACTORS_SCD_POINT_LOOKUP = f"""
WITH h AS ({actors_history_as_of(2022)}),
c AS (SELECT DISTINCT actorid, filmid, year FROM actor_films)
SELECT c.actorid, c.filmid, c.year, h.quality_class AS prior_class, h.is_active AS prior_active
FROM c LEFT JOIN h ON h.actorid = c.actorid AND c.year - 1 BETWEEN h.start_date AND h.end_date
"""

ACTORS_BACKFILL_RESTART = ACTORS_SNAPSHOTS

ACTOR_CAREER_SUMMARY = """
WITH c AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films)
SELECT actorid, max(actor) AS actor, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS BIGINT) AS n_films, CAST(count(DISTINCT year) AS BIGINT) AS active_years,
       CAST(sum(votes) AS BIGINT) AS total_votes, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM c GROUP BY actorid
"""

ACTORS_HISTORY_SCD_AS_OF = f"SELECT * FROM ({ACTORS_HISTORY_SCD_BACKFILL}) UNION ALL SELECT * FROM ({ACTORS_HISTORY_SCD_INCREMENT})"

# A streak stands in the version of every year from its start on.
ACTORS_YEARLY_RUN = f"""
WITH years AS (SELECT CAST(range AS INTEGER) AS y FROM range(1970, 2023)), streaks AS ({ACTORS_HISTORY_SCD_INCREMENT}),
actors AS (SELECT current_year AS y, count(*) AS n, count(*) FILTER (WHERE is_active) AS active
           FROM ({ACTORS_SNAPSHOTS}) GROUP BY current_year)
SELECT y AS current_year, coalesce(n, 0) AS n_actors, coalesce(active, 0) AS n_active,
       (SELECT count(*) FROM streaks WHERE start_date <= y) AS n_history_rows,
       (SELECT count(*) FROM streaks WHERE start_date = y) AS n_opened
FROM years LEFT JOIN actors USING (y)
"""
