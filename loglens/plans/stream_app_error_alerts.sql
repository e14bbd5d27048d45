-- stream_app_error_alerts: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value, arrived_at FROM app_log_lines
), r AS (
    SELECT split_part(regexp_extract(file_name, '([^/]*)$', 1), '.', 1) AS service,
        strptime(substring(value, 1, 19), '%Y-%m-%d %H:%M:%S') AS ts, arrived_at,
        upper(list_filter(string_split(value, ' ')[3:], lambda x: x <> '')[1]) IN ('ERROR', 'FATAL') AS is_error
    FROM lines WHERE regexp_full_match(substring(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(substring(value, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substring(value, 20, 1) = ','
), w AS (
    SELECT service, to_timestamp(floor(epoch(ts) / 600) * 600)::TIMESTAMP AS window_start, arrived_at FROM r WHERE is_error
)
SELECT service, window_start, count(*) AS errors FROM w
WHERE arrived_at IS NOT NULL AND arrived_at < window_start + INTERVAL 70 MINUTE
GROUP BY service, window_start HAVING count(*) >= 5
