-- app_log_level_export: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines
), tok AS (
    SELECT *, string_split(value, ' ') AS t FROM lines
), tbl AS (
    SELECT file_name, byte_offset, t[1] AS rdate, CASE WHEN t[2] IS NOT NULL THEN string_split(t[2], ',') END AS time,
        t[3] AS type, t[4] AS relateclass, t[5] AS information1, t[6] AS information2, t[7] AS information3
    FROM tok
)
SELECT rdate, time[1] AS clock, type, relateclass,
    CASE WHEN information1 IS NULL AND information2 IS NULL AND information3 IS NULL THEN NULL
         ELSE coalesce(information1, '') || coalesce(information2, '') || coalesce(information3, '') END AS information
FROM tbl WHERE type = 'ERROR' AND rdate = '2026-03-05'
