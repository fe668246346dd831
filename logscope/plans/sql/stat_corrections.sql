-- stat_corrections: Closed windows whose published counts differ from those of all current files.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH versions AS (
  SELECT object_key, landed_at, size_bytes, meta_app, content FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key, landed_at) AS rn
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
  FROM versions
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
spans AS (SELECT object_key, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM log_objects GROUP BY object_key),
events AS (
  SELECT app, landed_at, event_ms, event_ms // 30000 * 30 AS ws, level IN ('WARN', 'ERROR') AS problem,
         landed_at = first_landed AS is_first, landed_at = last_landed AS is_last
  FROM parsed JOIN spans USING (object_key) WHERE kind = 'event'
),
arrivals AS (SELECT landed_at, max(event_ms) AS latest FROM events WHERE is_first GROUP BY landed_at),
marks AS (
  SELECT landed_at,
         max(latest) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000 AS mark
  FROM arrivals
),
closed AS (
  SELECT events.*, is_first AND (mark IS NULL OR (ws + 30) * 1000 > mark) AS is_published
  FROM events LEFT JOIN marks USING (landed_at)
  WHERE (ws + 30) * 1000 <= (SELECT max(latest) - 300000 FROM arrivals)
),
counts AS (
  SELECT app, ws AS windowstart, ws + 30 AS windowend,
         count(*) FILTER (WHERE is_last) AS numLogs, count(*) FILTER (WHERE is_last AND problem) AS numErrors,
         CAST(count(*) FILTER (WHERE is_last AND problem) > 10 AS BIGINT) AS flagErrors,
         count(*) FILTER (WHERE is_published) AS old_logs, count(*) FILTER (WHERE is_published AND problem) AS old_errors,
         CAST(count(*) FILTER (WHERE is_published AND problem) > 10 AS BIGINT) AS old_flag
  FROM closed GROUP BY app, ws
)
SELECT *, flagErrors = 1 AND old_flag = 0 AS new_alert FROM counts WHERE numLogs <> old_logs OR numErrors <> old_errors
