-- late_lines_compat: Per application, lines the original job loses as late and lines it keeps.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH firsts AS (
  SELECT object_key, landed_at, size_bytes, meta_app, content FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at) AS rn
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
  FROM firsts
),
pieces AS (
  SELECT app, landed_at, unnest(string_split(content, chr(10))) AS piece FROM keyed WHERE app IS NOT NULL
),
tokens AS (
  SELECT app, landed_at, string_split(piece, ' ') AS t FROM pieces WHERE piece <> '[run-main-0]'
),
timed AS (
  SELECT app, landed_at, t[3] AS level, t[6] AS message,
         CAST(substr(t[1], 1, 2) AS BIGINT) * 3600 + CAST(substr(t[1], 4, 2) AS BIGINT) * 60
         + CAST(substr(t[1], 7, 2) AS BIGINT) AS second
  FROM tokens
  WHERE regexp_full_match(t[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
),
arrivals AS (SELECT landed_at, max(second) AS gmax FROM timed GROUP BY landed_at),
marks AS (
  SELECT landed_at,
         max(gmax) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM arrivals
),
judged AS (
  SELECT t.*, t.second // 30 * 30 AS ws, m.wm IS NOT NULL AND t.second // 30 * 30 + 30 <= m.wm AS late
  FROM timed t JOIN marks m USING (landed_at)
)
SELECT app, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE late AND level = 'WARN') AS BIGINT) AS late_errors,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS kept_lines
FROM judged GROUP BY app HAVING count(*) FILTER (WHERE late) > 0
