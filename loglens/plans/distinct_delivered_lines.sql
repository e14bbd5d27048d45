-- distinct_delivered_lines: reference result in DuckDB SQL over the landed tables.
SELECT file_name, byte_offset, any_value(value) AS value, any_value(arrived_at) AS arrived_at, count(*) AS n_copies
FROM access_log GROUP BY file_name, byte_offset
