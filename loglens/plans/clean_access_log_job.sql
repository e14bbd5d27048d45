-- clean_access_log_job: reference result in DuckDB SQL over the landed tables.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM common_log
), m AS (
    SELECT *, regexp_matches(value, '^(\S+) \S+ \S+ \[(\S+) [+-]\d{4}\] "(.*?)" (\d{3}) (\S+)(?: .*)?$') AS matched,
        regexp_extract(value, '^(\S+) \S+ \S+ \[(\S+) [+-]\d{4}\] "(.*?)" (\d{3}) (\S+)(?: .*)?$',
                       ['remote_addr', 'time_local', 'request_line', 'status', 'body_bytes_sent']) AS g,
        regexp_extract(file_name, '([0-9]{8})[^/]*$', 1) AS day
    FROM lines
), parsed AS (
    SELECT file_name, byte_offset, matched, day,
        CASE WHEN matched THEN g.remote_addr END AS remote_addr,
        CASE WHEN matched THEN g.time_local END AS time_local,
        CASE WHEN matched THEN g.request_line END AS request_line,
        CASE WHEN matched THEN g.status END AS status,
        CASE WHEN matched THEN g.body_bytes_sent END AS body_bytes_sent
    FROM m
), kept AS (
    SELECT *, CASE WHEN starts_with(request_line, 'GET /') THEN substring(request_line, 6) ELSE request_line END AS r1
    FROM parsed WHERE matched AND NOT starts_with(request_line, 'GET /static')
), stripped AS (
    SELECT *, CASE WHEN starts_with(r1, 'POST /') THEN substring(r1, 7) ELSE r1 END AS r2 FROM kept
)
SELECT day, file_name, byte_offset, remote_addr, time_local, r2 AS request_line, status, body_bytes_sent FROM stripped
