-- session_summary_per_day: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM access_log
), tok AS (
    SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM lines
), parsed AS (
    SELECT t[1] AS remote_addr, substring(t[4], 2) AS time_local, t[7] AS request,
        CASE WHEN len(t) >= 13 THEN t[12] || ' ' || t[13] ELSE t[12] END AS http_user_agent
    FROM tok
    WHERE len(t) >= 12 AND t[4] <> '' AND regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) < 400
), timed AS (
    SELECT *, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS ts FROM parsed
    WHERE regexp_full_match(time_local, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), ok AS (
    SELECT * FROM timed WHERE ts IS NOT NULL
), g AS (
    SELECT *, lag(ts) OVER (PARTITION BY remote_addr, http_user_agent ORDER BY ts) AS prev FROM ok
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY remote_addr, http_user_agent ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT strftime(session_start, '%Y-%m-%d') AS day, count(*) AS sessions, count(*) FILTER (WHERE requests = 1) AS bounces,
    avg(epoch(session_end) - epoch(session_start)) AS avg_seconds, avg(requests) AS avg_requests
FROM (
SELECT remote_addr, http_user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
    count(DISTINCT request) AS pages
FROM s GROUP BY remote_addr, http_user_agent, sid
) GROUP BY 1
