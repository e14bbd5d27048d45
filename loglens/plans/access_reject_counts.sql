-- access_reject_counts: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value, arrived_at FROM access_log
), tok AS (
    SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM lines
), flagged AS (
    SELECT *, (len(t) < 12 OR t[4] = '') AS m FROM tok
), parsed AS (
    SELECT file_name, byte_offset, value, arrived_at,
        CASE WHEN NOT m THEN t[1] END AS remote_addr,
        CASE WHEN NOT m THEN t[2] END AS remote_user,
        CASE WHEN NOT m THEN substring(t[4], 2) END AS time_local,
        CASE WHEN NOT m THEN t[7] END AS request,
        CASE WHEN NOT m THEN t[9] END AS status,
        CASE WHEN NOT m THEN t[10] END AS body_bytes_sent,
        CASE WHEN NOT m THEN t[11] END AS http_referer,
        CASE WHEN NOT m THEN (CASE WHEN len(t) >= 13 THEN t[12] || ' ' || t[13] ELSE t[12] END) END AS http_user_agent,
        CASE WHEN m THEN 'malformed'
             WHEN NOT regexp_full_match(t[9], '[+-]?[0-9]+') OR TRY_CAST(t[9] AS INTEGER) IS NULL THEN 'bad_status'
             WHEN TRY_CAST(t[9] AS INTEGER) >= 400 THEN 'http_error'
        END AS reject_reason
    FROM flagged
), timed AS (
    SELECT *, reject_reason IS NULL AS valid,
        CASE WHEN regexp_full_match(time_local, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') END AS request_ts
    FROM parsed
), req AS (
    SELECT *, strftime(request_ts, '%Y%m%d%H') AS hour_key, strftime(request_ts, '%Y-%m-%d') AS day,
        CASE WHEN length(http_referer) < 8 THEN http_referer
             ELSE (WITH s AS (SELECT replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') AS s)
                   SELECT CASE WHEN strpos(s, '/') > 1 THEN substring(s, 1, strpos(s, '/') - 1) ELSE s END FROM s)
        END AS referrer_domain
    FROM timed
), tracked AS (
    SELECT * FROM req WHERE valid AND request IN (SELECT page FROM tracked_pages)
)
SELECT reject_reason, count(*) AS n_lines FROM req GROUP BY reject_reason
