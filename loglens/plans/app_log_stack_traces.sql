-- app_log_stack_traces: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines
), tok AS (
    SELECT *, string_split(value, ' ') AS t FROM lines
), tbl AS (
    SELECT file_name, byte_offset, t[1] AS rdate, CASE WHEN t[2] IS NOT NULL THEN string_split(t[2], ',') END AS time,
        t[3] AS type, t[4] AS relateclass, t[5] AS information1, t[6] AS information2, t[7] AS information3
    FROM tok
), h AS (
    SELECT *, regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]') AND try_strptime(substring(value, 1, 10), '%Y-%m-%d') IS NOT NULL AS is_head
    FROM lines
), a AS (
    SELECT *, max(CASE WHEN is_head THEN byte_offset END) OVER (PARTITION BY file_name ORDER BY byte_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head_offset FROM h
)
SELECT file_name, head_offset, count(*) AS n_trace_lines, arg_min(value, byte_offset) AS exception,
    arg_max(substring(value, 12), byte_offset) FILTER (WHERE starts_with(value, 'Caused by: ')) AS root_cause
FROM a WHERE NOT is_head AND value <> '' AND head_offset IS NOT NULL GROUP BY file_name, head_offset
