-- app_errors_by_class: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines
), tok AS (
    SELECT *, string_split(value, ' ') AS t FROM lines
), tbl AS (
    SELECT file_name, byte_offset, t[1] AS rdate, CASE WHEN t[2] IS NOT NULL THEN string_split(t[2], ',') END AS time,
        t[3] AS type, t[4] AS relateclass, t[5] AS information1, t[6] AS information2, t[7] AS information3
    FROM tok
)
SELECT t[1] AS rdate, t[3] AS type, regexp_replace(list_filter(t[4:], lambda x: x <> '')[1], ':$', '') AS class_name,
    count(*) AS n_records
FROM tok WHERE regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(t[1], '%Y-%m-%d') IS NOT NULL
    AND t[3] IN ('ERROR', 'FATAL')
GROUP BY 1, 2, 3
