-- session_page_paths: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM access_log
), tok AS (
    SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM lines
), parsed AS (
    SELECT file_name, byte_offset, t[1] AS remote_addr, substring(t[4], 2) AS time_local, t[7] AS request,
        CASE WHEN len(t) >= 13 THEN t[12] || ' ' || t[13] ELSE t[12] END AS http_user_agent
    FROM tok
    WHERE len(t) >= 12 AND t[4] <> '' AND regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) < 400
), timed AS (
    SELECT *, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS ts FROM parsed
    WHERE regexp_full_match(time_local, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), ok AS (
    SELECT * FROM timed WHERE ts IS NOT NULL
), paired AS (
    SELECT remote_addr, http_user_agent, request AS to_page, ts,
        lag(request) OVER w AS from_page, lag(ts) OVER w AS prev_ts
    FROM ok
    WINDOW w AS (PARTITION BY remote_addr, http_user_agent ORDER BY ts, file_name, byte_offset)
)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions,
    CAST(count(DISTINCT (remote_addr, http_user_agent)) AS BIGINT) AS visitors
FROM paired
WHERE prev_ts IS NOT NULL AND epoch(ts) - epoch(prev_ts) <= 1800
GROUP BY from_page, to_page
