-- log_store_by_day: Every version of every key once, with the day its key names.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH named AS (
  SELECT DISTINCT object_key, landed_at, size_bytes, meta_app, content,
         string_split(string_split(object_key, '/')[2], '.') AS parts
  FROM log_objects
)
SELECT object_key, landed_at, size_bytes, meta_app, content,
       CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(parts[2], '%Y-%m-%d') AS DATE) END AS log_day
FROM named
