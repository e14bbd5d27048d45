-- compact_log_files: reference result in DuckDB SQL over the landed tables.
WITH lines AS (SELECT DISTINCT file_name, byte_offset, value FROM access_log)
SELECT row_number() OVER (ORDER BY file_name, byte_offset) AS seq, file_name, byte_offset, value FROM lines
