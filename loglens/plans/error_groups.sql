-- error_groups: reference result in DuckDB SQL over the landed tables.
WITH h AS (
    SELECT *, regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]') AND try_strptime(substring(value, 1, 10), '%Y-%m-%d') IS NOT NULL AS is_head
    FROM (SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines)
), a AS (
    SELECT *, max(CASE WHEN is_head THEN byte_offset END) OVER (PARTITION BY file_name ORDER BY byte_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head_offset FROM h
), traces AS (
    SELECT file_name, head_offset, arg_min(value, byte_offset) AS first_line,
        arg_min(value, byte_offset) FILTER (WHERE starts_with(value, chr(9) || 'at ')) AS frame
    FROM a WHERE NOT is_head AND value <> '' AND head_offset IS NOT NULL GROUP BY file_name, head_offset
), records AS (
    SELECT t.*, CASE WHEN NOT starts_with(first_line, chr(9)) THEN string_split(first_line, ':')[1] END AS exception_type,
        string_split(substring(frame, 5), '(')[1] AS location,
        CASE WHEN regexp_full_match(substring(value, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(replace(substring(value, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS seen
    FROM traces AS t JOIN h ON h.file_name = t.file_name AND h.byte_offset = t.head_offset
)
SELECT exception_type, location, count(*) AS occurrences, count(DISTINCT string_split(file_name, '/')[1]) AS nodes,
    min(seen) AS first_seen, max(seen) AS last_seen
FROM records GROUP BY exception_type, location
