-- origin_destination_trips: reference result in DuckDB SQL over the landed tables.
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
    FROM p, dates
), acc AS (
    SELECT *, CAST(epoch(strptime(time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS epoch
    FROM c WHERE reject_reason IS NULL
), dd AS (
    SELECT d, subject, epoch, max(position) AS position FROM acc GROUP BY d, subject, epoch
), marked AS (
    SELECT *, CASE WHEN lag(position) OVER w = position AND epoch - lag(epoch) OVER w < 3600 THEN 0 ELSE 1 END AS starts
    FROM dd WINDOW w AS (PARTITION BY d, subject ORDER BY epoch)
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY d, subject ORDER BY epoch) AS run FROM marked
), stays AS (
    SELECT d, subject, any_value(position) AS position, min(epoch) AS a, max(epoch) AS b
    FROM runs GROUP BY d, subject, run HAVING max(epoch) - min(epoch) >= 900
), trips AS (
    SELECT *, lead(position) OVER w AS destination, lead(a) OVER w - b AS seconds FROM stays WINDOW w AS (PARTITION BY d, subject ORDER BY a)
)
SELECT d AS date, hour(make_timestamp(b * 1000000))::INTEGER AS hour, position AS origin, destination,
    count(*) AS trips, count(DISTINCT subject) AS subjects, avg(seconds) AS avg_seconds
FROM trips WHERE destination <> position GROUP BY ALL
