"""SQL (DuckDB dialect) stating what the delivery jobs return, used by the tests.

All of it counts over the hits of both deliveries together.
"""

HITS = """
SELECT *, CAST(event_time AS DATE) AS d FROM (SELECT * FROM web_events UNION ALL SELECT * FROM web_events_next)
WHERE event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-03-01'
"""

CALENDAR = "SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 DAY)"

HOST_CUMULATED_MONTHS = f"""
WITH a AS (SELECT DISTINCT host, d FROM ({HITS}) WHERE host IS NOT NULL)
SELECT host, list(d ORDER BY d) AS host_activity_datelist, date
FROM ({CALENDAR}) JOIN a ON d <= date GROUP BY host, date
"""

HOST_ACTIVITY_REDUCED_MONTHS = f"""
WITH daily AS (
  SELECT host, d, count(*) AS hits, count(DISTINCT user_id) AS visitors FROM ({HITS}) WHERE host IS NOT NULL GROUP BY ALL),
hosts AS (SELECT DISTINCT host, date_trunc('month', d) AS month FROM daily),
grid AS (SELECT host, month, date FROM hosts JOIN ({CALENDAR}) ON date_trunc('month', date) = month)
SELECT CAST(month AS DATE) AS month, host, list(CAST(coalesce(hits, 0) AS BIGINT) ORDER BY date) AS hit_array,
       list(CAST(coalesce(visitors, 0) AS BIGINT) ORDER BY date) AS unique_visitors
FROM grid LEFT JOIN (SELECT host, d AS date, hits, visitors FROM daily) USING (host, date)
GROUP BY month, host
"""

ACTIVITY_NEXT_DELIVERY = f"""
WITH users AS (
  SELECT DISTINCT user_id, browser_type, d FROM ({HITS}) JOIN devices USING (device_id)
  WHERE user_id IS NOT NULL AND browser_type IS NOT NULL),
user_lists AS (SELECT user_id, browser_type, date, count(*) AS n FROM ({CALENDAR}) JOIN users ON d <= date GROUP BY ALL)
SELECT 'host_cumulated' AS table_name, date AS snapshot, count(*) AS n_rows, sum(len(host_activity_datelist))::BIGINT AS total
FROM ({HOST_CUMULATED_MONTHS}) GROUP BY date
UNION ALL
SELECT 'user_devices_cumulated', date, count(*), sum(n)::BIGINT FROM user_lists GROUP BY date
UNION ALL
SELECT 'host_activity_reduced', month, count(*), sum(list_sum(hit_array))::BIGINT
FROM ({HOST_ACTIVITY_REDUCED_MONTHS}) GROUP BY month
"""

HOST_VISITORS_BY_PERIOD = " UNION ALL ".join(f"""
SELECT host, '{period}' AS period, CAST(date_trunc('{period}', d) AS DATE) AS period_start,
       count(DISTINCT user_id) AS visitors
FROM ({HITS}) WHERE host IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""" for period in ("day", "week", "month"))
