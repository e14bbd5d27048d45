-- heavy_hitter_ips: reference result in DuckDB SQL over the landed tables (exact counts).
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, value FROM access_log
), tok AS (
    SELECT string_split(rtrim(value, ' '), ' ') AS t FROM lines
), valid AS (
    SELECT t[1] AS remote_addr FROM tok
    WHERE len(t) >= 12 AND t[4] <> '' AND regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) < 400
), c AS (
    SELECT remote_addr, count(*) AS n FROM valid GROUP BY remote_addr
)
SELECT remote_addr, n::DOUBLE AS approx_requests, n / (SELECT sum(n) FROM c)::DOUBLE AS share
FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
