-- dedupe_observations: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM feed_lines
), f AS (
    SELECT file_name, byte_offset,
        CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'POS') THEN 'POS' ELSE 'NET' END AS feed,
        string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS x
    FROM lines
), p AS (
    SELECT file_name, byte_offset, feed,
        x[1] AS subject,
        CASE WHEN feed = 'POS' THEN x[4] ELSE x[3] END AS position,
        CASE WHEN feed = 'POS' THEN x[5] ELSE x[4] END AS time,
        len(x) < CASE WHEN feed = 'POS' THEN 5 ELSE 4 END AS short
    FROM f
), dates AS (
    SELECT DISTINCT strftime(strptime(regexp_extract(file_name, '([0-9]{8})[^/]*$', 1), '%Y%m%d'), '%Y-%m-%d') AS d
    FROM feed_lines
), c AS (
    SELECT p.*, d,
        CASE WHEN short THEN 'malformed'
             WHEN NOT starts_with(time, d) THEN 'out_of_range'
             WHEN NOT (regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
             WHEN CAST(substring(time, 12, 2) AS INTEGER) >= 24 THEN 'out_of_range'
        END AS reject_reason
    FROM p, (SELECT '2026-03-05' AS d) dsel
), acc AS (
    SELECT *, CAST(epoch(strptime(time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS epoch,
        CASE WHEN CAST(substring(time, 12, 2) AS INTEGER) < 9 THEN '00-09'
             WHEN CAST(substring(time, 12, 2) AS INTEGER) < 17 THEN '09-17' ELSE '17-24' END AS slot
    FROM c WHERE reject_reason IS NULL
), dd AS (
    SELECT d, subject, slot, epoch, max(position) AS position, count(*) AS n_rows,
        count(DISTINCT position) > 1 AS had_conflict
    FROM acc GROUP BY d, subject, slot, epoch
), g AS (
    SELECT *, coalesce(lead(epoch) OVER (PARTITION BY d, subject, slot ORDER BY epoch),
        CAST(epoch(CAST(d AS DATE)) AS BIGINT) + 3600 * CASE slot WHEN '00-09' THEN 9 WHEN '09-17' THEN 17 ELSE 24 END) AS next_epoch
    FROM dd
), gg AS (
    SELECT *, next_epoch - epoch AS gap_seconds, next_epoch - epoch < 3600 AS kept FROM g
), dw AS (
    SELECT d AS date, subject, position, slot, CAST(sum(gap_seconds) AS BIGINT) AS seconds, sum(gap_seconds) / 60.0 AS minutes
    FROM gg WHERE kept GROUP BY d, subject, position, slot
)
SELECT subject, slot, epoch, position, n_rows, had_conflict FROM dd
