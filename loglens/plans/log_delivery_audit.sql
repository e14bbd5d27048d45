-- log_delivery_audit: reference result in DuckDB SQL over the landed tables.
WITH all_lines AS (
    SELECT DISTINCT * FROM (
        SELECT 'access_log' AS log, file_name, byte_offset, value FROM access_log
        UNION ALL SELECT 'common_log', file_name, byte_offset, value FROM common_log
        UNION ALL SELECT 'feed_lines', file_name, byte_offset, value FROM feed_lines
        UNION ALL SELECT 'app_log_lines', file_name, byte_offset, value FROM app_log_lines)
), ends AS (
    SELECT *, byte_offset + strlen(value) + 1 AS line_end,
        coalesce(max(byte_offset + strlen(value) + 1) OVER (
            PARTITION BY log, file_name ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered
    FROM all_lines
), files AS (
    SELECT log, file_name, count(*) AS lines, sum(greatest(0, byte_offset - covered)) AS missing,
        list_filter(regexp_extract_all(' ' || regexp_replace(file_name, '([^0-9-])', '\1 ', 'g') || ' ', '[^0-9]([0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})[^0-9]', 1),
            lambda d: try_strptime(replace(d, '-', ''), '%Y%m%d') IS NOT NULL)[-1] AS named
    FROM ends GROUP BY log, file_name
), days AS (
    SELECT log, replace(file_name, named, '*') AS series, strptime(replace(named, '-', ''), '%Y%m%d')::DATE AS day,
        sum(lines) AS lines, sum(missing) AS missing
    FROM files WHERE named IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT log, series, unnest(generate_series(min(day), (SELECT max(day) FROM days AS l WHERE l.log = days.log), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY log, series
)
SELECT log, series, day, lines IS NOT NULL AS delivered, coalesce(lines, 0)::BIGINT AS lines, coalesce(missing, 0)::BIGINT AS missing_bytes
FROM wanted LEFT JOIN days USING (log, series, day)
