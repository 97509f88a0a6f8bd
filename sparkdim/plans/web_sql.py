"""SQL (DuckDB dialect) stating what the web activity jobs return, used by the tests.

Snapshots use a calendar joined to each key's active days; rolling counts
use a self-join over date ranges with COUNT(DISTINCT); sessions use LAG
over each user's whole ordered history.
"""

JAN = "event_time >= TIMESTAMP '2023-01-01' AND event_time < TIMESTAMP '2023-02-01'"

USER_DEVICES_DEDUPED = """
SELECT e.user_id, d.browser_type, CAST(e.event_time AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS num_events
FROM web_events e
JOIN (SELECT DISTINCT device_id, browser_type FROM devices WHERE browser_type IS NOT NULL) d
  ON d.device_id = e.device_id
WHERE e.user_id IS NOT NULL
GROUP BY ALL
"""

USER_DEVICES_CUMULATED_BACKFILL = f"""
WITH a AS (
    SELECT DISTINCT user_id, browser_type, event_date FROM ({USER_DEVICES_DEDUPED})
    WHERE event_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), cal AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY))
SELECT a.user_id, a.browser_type, list(a.event_date ORDER BY a.event_date) AS device_activity_datelist,
       cal.date
FROM cal JOIN a ON a.event_date <= cal.date
GROUP BY a.user_id, a.browser_type, cal.date
"""

USER_DEVICES_CUMULATED_STEP = f"""
SELECT * FROM ({USER_DEVICES_CUMULATED_BACKFILL}) WHERE date = DATE '2023-01-31'
"""

HOST_CUMULATED_BACKFILL = f"""
WITH a AS (
    SELECT DISTINCT host, CAST(event_time AS DATE) AS d FROM web_events
    WHERE host IS NOT NULL AND {JAN}
), cal AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY))
SELECT a.host, list(a.d ORDER BY a.d) AS host_activity_datelist, cal.date
FROM cal JOIN a ON a.d <= cal.date
GROUP BY a.host, cal.date
"""

HOST_CUMULATED_STEP = f"SELECT * FROM ({HOST_CUMULATED_BACKFILL}) WHERE date = DATE '2023-01-31'"


def _bitmap(bit_of_age: str, weekly_ages: str) -> str:
    return f"""
WITH snap AS ({USER_DEVICES_CUMULATED_STEP}),
bits AS (
    SELECT user_id, browser_type,
           CAST(coalesce(sum(CASE WHEN {bit_of_age} BETWEEN 0 AND 31
                                  THEN CAST(2 AS HUGEINT) ** ({bit_of_age}) END), 0) AS BIGINT) AS days_active,
           bool_or({weekly_ages}) AS weekly
    FROM (SELECT user_id, browser_type, DATE '2023-01-31' - unnest(device_activity_datelist) AS age
          FROM snap)
    GROUP BY user_id, browser_type
)
SELECT user_id, browser_type, days_active,
       lpad(bin(days_active), 32, '0') AS days_active_bits,
       days_active <> 0 AS dim_is_monthly_active,
       coalesce(weekly, false) AS dim_is_weekly_active
FROM bits
"""


USER_ACTIVITY_BITMAP = _bitmap("31 - age", "age BETWEEN 0 AND 6")

USER_ACTIVITY_BITMAP_AS_WRITTEN = _bitmap("32 - age", "age BETWEEN 1 AND 7")

ACTIVE_USER_DAYS = f"""
SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d FROM web_events
WHERE user_id IS NOT NULL AND {JAN}
"""

ACTIVE_USER_COUNTS_DAILY = f"""
WITH a AS ({ACTIVE_USER_DAYS}),
cal AS (SELECT CAST(range AS DATE) AS event_date FROM range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY))
SELECT cal.event_date,
       CAST(count(DISTINCT CASE WHEN a.d = cal.event_date THEN a.user_id END) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN a.d > cal.event_date - 7 THEN a.user_id END) AS BIGINT) AS wau,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS mau
FROM cal LEFT JOIN a ON a.d <= cal.event_date AND a.d > cal.event_date - 30
GROUP BY cal.event_date
"""

USER_LONGEST_STREAK = f"""
WITH a AS ({ACTIVE_USER_DAYS}),
runs AS (
    SELECT user_id, min(d) AS s, count(*) AS len FROM (
        SELECT *, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM a)
    GROUP BY user_id, grp
)
SELECT user_id, CAST(sum(len) AS INTEGER) AS active_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(s, -len * 100000 + (s - DATE '2023-01-01')) AS streak_start
FROM runs GROUP BY user_id
"""

RETENTION_BY_FIRST_DAY = f"""
WITH a AS ({ACTIVE_USER_DAYS}),
f AS (SELECT user_id, min(d) AS first_day FROM a GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS cohort_size FROM f GROUP BY first_day),
grid AS (SELECT first_day, cohort_size, CAST(n.range AS INTEGER) AS day_n FROM sizes
         JOIN range(0, 31) n ON n.range <= DATE '2023-01-31' - first_day),
hits AS (SELECT f.first_day, CAST(a.d - f.first_day AS INTEGER) AS day_n, count(*) AS retained
         FROM a JOIN f USING (user_id) GROUP BY ALL)
SELECT g.first_day, g.day_n, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(h.retained, 0) AS BIGINT) AS retained
FROM grid g LEFT JOIN hits h USING (first_day, day_n)
"""

HOST_ACTIVITY_REDUCED_MONTH = f"""
WITH daily AS (
    SELECT host, CAST(event_time AS DATE) AS d, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events WHERE host IS NOT NULL AND {JAN} GROUP BY ALL
), hosts AS (SELECT DISTINCT host FROM daily),
grid AS (SELECT host, CAST(r.range AS DATE) AS d FROM hosts
         JOIN range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY) r ON true)
SELECT DATE '2023-01-01' AS month, g.host,
       list(CAST(coalesce(daily.hits, 0) AS BIGINT) ORDER BY g.d) AS hit_array,
       list(CAST(coalesce(daily.visitors, 0) AS BIGINT) ORDER BY g.d) AS unique_visitors
FROM grid g LEFT JOIN daily USING (host, d)
GROUP BY g.host
"""

HOST_ACTIVITY_REDUCED_STEP = HOST_ACTIVITY_REDUCED_MONTH

HOST_DAILY_METRICS = """
SELECT host, CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS anonymous_hits
FROM web_events WHERE host IS NOT NULL GROUP BY ALL
"""

WEB_EVENTS_DEDUPE = """
SELECT url, referrer, user_id, device_id, host, event_time, CAST(count(*) AS BIGINT) AS copies
FROM web_events GROUP BY ALL
"""

WEB_EVENTS_VALIDATE = """
SELECT url, referrer, user_id, device_id, host, event_time,
       CASE WHEN event_time < TIMESTAMP '2023-01-01' OR event_time >= TIMESTAMP '2023-02-01'
            THEN 'bad_time' WHEN host IS NULL THEN 'no_host' END AS reason
FROM web_events
"""

BROWSER_DAILY_USERS = f"""
SELECT CAST(e.event_time AS DATE) AS event_date, d.browser_type,
       CAST(count(DISTINCT e.user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS hits
FROM web_events e JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d
  ON d.device_id = e.device_id
WHERE e.user_id IS NOT NULL AND {JAN.replace('event_time', 'e.event_time')}
GROUP BY ALL
"""

USER_SESSIONS = f"""
WITH h AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND {JAN}),
f AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
    FROM h WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), s AS (
    SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY event_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM f
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM s GROUP BY user_id, sid
"""

HOST_ACTIVITY_WEEKLY = f"""
WITH daily AS (
    SELECT host, CAST(event_time AS DATE) AS d, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM web_events WHERE host IS NOT NULL AND {JAN} GROUP BY ALL
), weeks AS (SELECT CAST(range AS INTEGER) AS w FROM range(0, 5)),
hosts AS (SELECT DISTINCT host FROM daily)
SELECT h.host, DATE '2023-01-01' + 7 * weeks.w AS week_start,
       CAST(coalesce(sum(daily.hits), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(daily.visitors), 0) AS BIGINT) AS visitor_days
FROM hosts h CROSS JOIN weeks
LEFT JOIN daily ON daily.host = h.host AND (daily.d - DATE '2023-01-01') // 7 = weeks.w
GROUP BY h.host, weeks.w
"""

SIGNUP_CONVERSION_BY_PAGE = f"""
WITH h AS (
  SELECT user_id, CAST(event_time AS DATE) AS d, event_time AS t, split_part(url, '?', 1) AS page
  FROM web_events WHERE user_id IS NOT NULL AND {JAN}),
days AS (SELECT user_id, d, page, min(t) AS first FROM h WHERE page <> '/signup' GROUP BY ALL)
SELECT page, count(*) AS user_days, count(*) FILTER (WHERE went) AS converted,
       count(*) FILTER (WHERE went) / count(*)::DOUBLE AS conversion_rate
FROM (SELECT page, EXISTS (SELECT 1 FROM h WHERE h.user_id = days.user_id AND h.d = days.d AND h.page = '/signup'
                             AND h.t > days.first) AS went FROM days)
GROUP BY page
"""

USER_GROWTH_ACCOUNTING = f"""
WITH a AS ({ACTIVE_USER_DAYS}), users AS (SELECT user_id, min(d) AS first FROM a GROUP BY user_id),
cal AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2023-01-01', DATE '2023-02-01', INTERVAL 1 DAY)),
states AS (
  SELECT date, CASE WHEN first = date THEN 'new' WHEN t.d IS NOT NULL AND y.d IS NOT NULL THEN 'retained'
                    WHEN t.d IS NOT NULL THEN 'resurrected' WHEN y.d IS NOT NULL THEN 'churned' ELSE 'stale' END AS state
  FROM cal JOIN users ON first <= date
  LEFT JOIN a t ON t.user_id = users.user_id AND t.d = date LEFT JOIN a y ON y.user_id = users.user_id AND y.d = date - 1)
SELECT date AS event_date, names.state, count(states.state) AS users
FROM cal CROSS JOIN (SELECT unnest(['new', 'retained', 'resurrected', 'churned', 'stale']) AS state) names
LEFT JOIN states USING (date, state) GROUP BY ALL
"""

ANONYMOUS_HIT_USERS = f"""
WITH h AS (SELECT DISTINCT device_id, event_time, user_id FROM web_events WHERE device_id IS NOT NULL AND {JAN}),
seen AS (SELECT device_id, event_time, min(user_id) AS user_id FROM h WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT a.device_id, a.event_time, s.user_id, s.event_time AS last_seen
FROM (SELECT DISTINCT device_id, event_time FROM h WHERE user_id IS NULL) a
ASOF LEFT JOIN seen s ON a.device_id = s.device_id AND a.event_time >= s.event_time
"""

TRAFFIC_SOURCES = f"""
WITH h AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL AND {JAN}),
named AS (SELECT *, nullif(split_part(CASE WHEN contains(referrer, '://') THEN substr(referrer, strpos(referrer, '://') + 3)
                                           ELSE referrer END, '/', 1), '') AS site FROM h),
starts AS (SELECT user_id, session_start, session_end FROM ({USER_SESSIONS})),
found AS (
  SELECT s.user_id, s.session_start, min(site) FILTER (WHERE event_time = session_start) AS site,
         bool_or(split_part(url, '?', 1) = '/signup') AS reached
  FROM starts s JOIN named n ON n.user_id = s.user_id AND event_time BETWEEN session_start AND session_end GROUP BY ALL)
SELECT coalesce(site, '(direct)') AS source, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE reached) AS signups
FROM found GROUP BY ALL
"""
