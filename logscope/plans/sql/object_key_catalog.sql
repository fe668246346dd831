-- object_key_catalog: Every stored key with application, day, versions and status.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH versions AS (
  SELECT object_key, count(DISTINCT landed_at) AS versions, min(landed_at) AS first_landed,
         max(landed_at) AS last_landed
  FROM log_objects GROUP BY object_key
),
keyed AS (
  SELECT *,
         nullif(split_part(string_split(object_key, '/')[2], '.', 1), '') AS app,
         CASE WHEN len(string_split(string_split(object_key, '/')[2], '.')) >= 3
               AND regexp_full_match(string_split(string_split(object_key, '/')[2], '.')[2],
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(string_split(string_split(object_key, '/')[2], '.')[2], '%Y-%m-%d') AS DATE)
         END AS log_date
  FROM versions
)
SELECT object_key, app, log_date, CAST(versions AS BIGINT) AS versions, first_landed, last_landed,
       CASE WHEN app IS NOT NULL AND log_date IS NOT NULL THEN 'ok' ELSE 'bad_key' END AS status
FROM keyed
