"""SQL (DuckDB dialect) stating what the stream jobs store: their final
results equal these batch queries over the whole table."""

from sparkdim.plans.web_sql import (HOST_ACTIVITY_REDUCED_MONTH, HOST_CUMULATED_BACKFILL,
                                    USER_SESSIONS)

HOST_HITS_STREAM = """
SELECT host, CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(event_time AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors
FROM web_events WHERE host IS NOT NULL GROUP BY ALL
"""

HOST_CUMULATED_STREAM = f"SELECT * FROM ({HOST_CUMULATED_BACKFILL}) WHERE date = DATE '2023-01-31'"

HOST_ACTIVITY_REDUCED_STREAM = HOST_ACTIVITY_REDUCED_MONTH

WEB_EVENTS_DEDUPE_STREAM = "SELECT DISTINCT * FROM web_events"

USER_SESSIONS_STREAM = USER_SESSIONS
