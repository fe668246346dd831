-- json_files: Current file records as JSON.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH current_objects AS (
  SELECT object_key, landed_at, size_bytes, meta_app, content FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC) AS rn
    FROM log_objects) WHERE rn = 1
),
keyed AS (
  SELECT *,
         nullif(split_part(string_split(object_key, '/')[2], '.', 1), '') AS app,
         CASE WHEN len(string_split(string_split(object_key, '/')[2], '.')) >= 3
               AND regexp_full_match(string_split(string_split(object_key, '/')[2], '.')[2],
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(string_split(string_split(object_key, '/')[2], '.')[2], '%Y-%m-%d') AS DATE)
         END AS log_date
  FROM current_objects
)
SELECT object_key, CAST(json_object('app', app, 'content', content) AS VARCHAR) AS json
FROM keyed WHERE app IS NOT NULL
