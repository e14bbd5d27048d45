-- app_error_rate_by_hour: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines
), tok AS (
    SELECT *, string_split(value, ' ') AS t FROM lines
), tbl AS (
    SELECT file_name, byte_offset, t[1] AS rdate, CASE WHEN t[2] IS NOT NULL THEN string_split(t[2], ',') END AS time,
        t[3] AS type, t[4] AS relateclass, t[5] AS information1, t[6] AS information2, t[7] AS information3
    FROM tok
), r AS (
    SELECT split_part(regexp_extract(file_name, '([^/]*)$', 1), '.', 1) AS service, substring(value, 1, 13) AS hour,
        upper(list_filter(t[3:], lambda x: x <> '')[1]) IN ('ERROR', 'FATAL') AS is_error
    FROM tok WHERE regexp_full_match(substring(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(substring(value, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substring(value, 20, 1) = ','
)
SELECT service, hour, count(*) AS records, count(*) FILTER (WHERE is_error) AS errors,
    (count(*) FILTER (WHERE is_error)) / count(*)::DOUBLE AS error_share
FROM r GROUP BY service, hour
