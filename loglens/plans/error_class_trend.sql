-- error_class_trend: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM app_log_lines
), tok AS (
    SELECT *, string_split(value, ' ') AS t FROM lines
), tbl AS (
    SELECT file_name, byte_offset, t[1] AS rdate, CASE WHEN t[2] IS NOT NULL THEN string_split(t[2], ',') END AS time,
        t[3] AS type, t[4] AS relateclass, t[5] AS information1, t[6] AS information2, t[7] AS information3
    FROM tok
), e AS (
    SELECT t[1] AS rdate, regexp_replace(list_filter(t[4:], lambda x: x <> '')[1], ':$', '') AS class_name
    FROM tok WHERE regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(t[1], '%Y-%m-%d') IS NOT NULL
        AND t[3] IN ('ERROR', 'FATAL')
), c AS (
    SELECT rdate, class_name, count(*) AS errors FROM e GROUP BY rdate, class_name
), w AS (
    SELECT strftime(CAST(rdate AS DATE) + INTERVAL 7 DAY, '%Y-%m-%d') AS rdate, class_name, errors AS errors_before FROM c
), b AS (
    SELECT coalesce(c.rdate, w.rdate) AS rdate, CASE WHEN c.rdate IS NOT NULL THEN c.class_name ELSE w.class_name END AS class_name,
        coalesce(c.errors, 0) AS errors, coalesce(w.errors_before, 0) AS errors_before
    FROM c FULL OUTER JOIN w ON c.rdate = w.rdate AND c.class_name IS NOT DISTINCT FROM w.class_name
)
SELECT rdate, class_name, CAST(errors AS BIGINT) AS errors, CAST(errors_before AS BIGINT) AS errors_before,
    CAST(errors - errors_before AS BIGINT) AS change
FROM b WHERE rdate IN (SELECT rdate FROM c)
