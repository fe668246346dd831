-- notices_to_alerts: Alerts of the whole service: accepted notices fetch files as of their receipt, fetches are arrivals of a windowed statistics stream.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH validated AS (
  SELECT notice_id, received_at, body,
    CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN json_type(body, '$.appId') IS NULL OR json_type(body, '$.appId') = 'NULL'
           OR json_type(body, '$.key') IS NULL OR json_type(body, '$.key') = 'NULL' THEN 'missing_field'
         WHEN json_type(body, '$.appId') <> 'VARCHAR'
           OR NOT regexp_full_match(json_extract_string(body, '$.appId'),
                '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'Not UUID'
         WHEN json_type(body, '$.key') <> 'VARCHAR' THEN 'bad_type'
    END AS error
  FROM arrival_notices
),
ingested AS (
  SELECT notice_id, received_at,
         CASE WHEN error IS NULL THEN lower(json_extract_string(body, '$.appId')) END AS app_id,
         CASE WHEN error IS NULL THEN json_extract_string(body, '$.key') END AS key,
         error
  FROM validated
),
accepted AS (SELECT * FROM ingested WHERE error IS NULL),
versions AS (SELECT DISTINCT object_key, landed_at FROM log_objects),
stored AS (SELECT DISTINCT object_key, landed_at, content FROM log_objects),
fetched AS (
  SELECT a.notice_id, a.received_at, a.key, v.landed_at
  FROM accepted a ASOF LEFT JOIN versions v ON a.key = v.object_key AND a.received_at >= v.landed_at
),
arrived AS (
  SELECT f.key AS object_key, f.received_at AS landed_at, s.content
  FROM fetched f JOIN stored s ON s.object_key = f.key AND s.landed_at = f.landed_at
  WHERE nullif(split_part(string_split(f.key, '/')[2], '.', 1), '') IS NOT NULL
),
keyed AS (
  SELECT *,
         nullif(split_part(string_split(object_key, '/')[2], '.', 1), '') AS app,
         CASE WHEN len(string_split(string_split(object_key, '/')[2], '.')) >= 3
               AND regexp_full_match(string_split(string_split(object_key, '/')[2], '.')[2],
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(string_split(string_split(object_key, '/')[2], '.')[2], '%Y-%m-%d') AS DATE)
         END AS log_date
  FROM arrived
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
ev AS (
  SELECT app, landed_at, event_ms, event_ms // 30000 * 30 AS ws, level FROM parsed WHERE kind = 'event'
),
arrivals AS (SELECT landed_at, max(event_ms) AS gmax FROM ev GROUP BY landed_at),
marks AS (
  SELECT landed_at,
         max(gmax) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000 AS wm
  FROM arrivals
),
judged AS (
  SELECT ev.*, m.wm IS NOT NULL AND (ev.ws + 30) * 1000 <= m.wm AS late
  FROM ev JOIN marks m USING (landed_at)
),
closed AS (
  SELECT app, ws AS windowstart, ws + 30 AS windowend, CAST(count(*) AS BIGINT) AS numLogs,
         CAST(count(*) FILTER (WHERE level IN ('WARN', 'ERROR')) AS BIGINT) AS numErrors
  FROM judged
  WHERE NOT late AND (ws + 30) * 1000 <= (SELECT max(event_ms) - 300000 FROM ev)
  GROUP BY app, ws
),
flagged AS (SELECT * FROM closed WHERE numErrors > 10)
SELECT sha256(CAST(json_object('app', app, 'start', windowstart, 'end', windowend) AS VARCHAR)) AS alert_id,
       app, windowstart, windowend, numLogs, numErrors,
       'log-alerts@example.com' AS sender, 'log-alerts@example.com' AS recipient,
       'Warnings and errors above the threshold' AS subject, 'UTF-8' AS charset,
       printf('<h3>For your notice!</h3>' || chr(10) || '<p>There are %d errors from %d log messages in your application - %s; between %d and %d</p>' || chr(10) || chr(10) || '<p>This is an automated email. Please do not reply.</p>', numErrors, numLogs, replace(replace(replace(app, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), windowstart, windowend) AS body
FROM flagged
