-- log_stats_compat: Window statistics under the original job's counting rules.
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
),
pieces AS (
  SELECT app, unnest(string_split(content, chr(10))) AS piece FROM keyed WHERE app IS NOT NULL
),
tokens AS (
  SELECT app, string_split(piece, ' ') AS t FROM pieces WHERE piece <> '[run-main-0]'
),
timed AS (
  SELECT app, t[3] AS level, t[6] AS message,
         CAST(substr(t[1], 1, 2) AS BIGINT) * 3600 + CAST(substr(t[1], 4, 2) AS BIGINT) * 60
         + CAST(substr(t[1], 7, 2) AS BIGINT) AS second
  FROM tokens
  WHERE regexp_full_match(t[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
)
SELECT app, second // 30 * 30 AS windowstart, second // 30 * 30 + 30 AS windowend,
       CAST(count(message) AS BIGINT) AS numLogs,
       CAST(count(*) FILTER (WHERE level = 'WARN') AS BIGINT) AS numErrors,
       CAST(count(*) FILTER (WHERE level = 'WARN') > 10 AS BIGINT) AS flagErrors
FROM timed GROUP BY ALL
