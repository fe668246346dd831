-- alert_episodes: Back-to-back flagged windows merged into episodes.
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
  SELECT object_key, landed_at, app, log_date, string_split(content, chr(10)) AS arr FROM keyed
),
trimmed AS (
  SELECT object_key, landed_at, app, log_date,
         CASE WHEN arr[len(arr)] = '' THEN arr[1:len(arr) - 1] ELSE arr END AS arr
  FROM pieces
),
raw_lines AS (
  SELECT object_key, landed_at, app, log_date,
         generate_subscripts(arr, 1) AS line_no, unnest(arr) AS raw FROM trimmed
),
lines AS (
  SELECT object_key, landed_at, app, log_date, CAST(line_no AS BIGINT) AS line_no,
         CASE WHEN ends_with(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line
  FROM raw_lines
),
classified AS (
  SELECT *,
    CASE WHEN app IS NULL OR log_date IS NULL THEN 'bad_key'
         WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
         WHEN contains(line, '[run-main-0]') THEN 'header'
         WHEN NOT regexp_full_match(split_part(line, ' ', 1),
                                    '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}') THEN 'bad_timestamp'
         WHEN NOT regexp_matches(line, '(?s)^(\S+) \[([^\]]*)\] +([A-Z]+) +(\S+) - ?(.*)$') THEN 'bad_layout'
         ELSE 'event' END AS kind
  FROM lines
),
parsed AS (
  SELECT object_key, landed_at, line_no, app, log_date, kind, line,
    CASE WHEN kind = 'event' THEN
      CAST(epoch(CAST(log_date AS TIMESTAMP)) AS BIGINT) * 1000
      + CAST(substr(line, 1, 2) AS BIGINT) * 3600000 + CAST(substr(line, 4, 2) AS BIGINT) * 60000
      + CAST(substr(line, 7, 2) AS BIGINT) * 1000 + CAST(substr(line, 10, 3) AS BIGINT) END AS event_ms,
    CASE WHEN kind = 'event' THEN regexp_extract(line, '(?s)^(\S+) \[([^\]]*)\] +([A-Z]+) +(\S+) - ?(.*)$', 2) END AS thread,
    CASE WHEN kind = 'event' THEN regexp_extract(line, '(?s)^(\S+) \[([^\]]*)\] +([A-Z]+) +(\S+) - ?(.*)$', 3) END AS level,
    CASE WHEN kind = 'event' THEN regexp_extract(line, '(?s)^(\S+) \[([^\]]*)\] +([A-Z]+) +(\S+) - ?(.*)$', 4) END AS logger,
    CASE WHEN kind = 'event' THEN regexp_extract(line, '(?s)^(\S+) \[([^\]]*)\] +([A-Z]+) +(\S+) - ?(.*)$', 5) END AS message
  FROM classified
),
std_stats AS (
  SELECT app, event_ms // 30000 * 30 AS windowstart,
         count(*) AS numLogs, count(*) FILTER (WHERE level IN ('WARN', 'ERROR')) AS numErrors
  FROM parsed WHERE kind = 'event' GROUP BY ALL
),
flagged AS (SELECT * FROM std_stats WHERE numErrors > 10),
marked AS (
  SELECT *, CASE WHEN lag(windowstart + 30) OVER (PARTITION BY app ORDER BY windowstart) = windowstart
                 THEN 0 ELSE 1 END AS is_start
  FROM flagged
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY app ORDER BY windowstart ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT app, min(windowstart) AS episode_start, max(windowstart) + 30 AS episode_end,
       CAST(count(*) AS BIGINT) AS windows, CAST(sum(numErrors) AS BIGINT) AS errors,
       CAST(sum(numLogs) AS BIGINT) AS logs
FROM numbered GROUP BY app, episode
