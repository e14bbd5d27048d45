-- app_error_bursts_daily: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines
), r AS (
    SELECT split_part(regexp_extract(file_name, '([^/]*)$', 1), '.', 1) AS service,
        CAST(floor(epoch(strptime(substring(value, 1, 19), '%Y-%m-%d %H:%M:%S')) / 600) * 600 AS BIGINT) AS w
    FROM lines
    WHERE regexp_full_match(substring(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(substring(value, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND substring(value, 20, 1) = ','
        AND upper(list_filter(string_split(value, ' ')[3:], lambda x: x <> '')[1]) IN ('ERROR', 'FATAL')
)
SELECT service, to_timestamp(w)::TIMESTAMP AS window_start, to_timestamp(w + 600)::TIMESTAMP AS window_end,
    count(*) AS errors
FROM r GROUP BY service, w HAVING count(*) >= 5
