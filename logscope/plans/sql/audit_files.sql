-- audit_files: Audit entry for every fetched file.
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
resolved AS (
  SELECT a.notice_id, a.key, a.received_at, v.landed_at
  FROM accepted a ASOF LEFT JOIN versions v ON a.key = v.object_key AND a.received_at >= v.landed_at
),
fetched AS (
  SELECT f.notice_id, f.key, nullif(split_part(string_split(f.key, '/')[2], '.', 1), '') AS app,
         f.landed_at, s.content
  FROM resolved f LEFT JOIN stored s ON s.object_key = f.key AND s.landed_at = f.landed_at
),
statused AS (
  SELECT *, CASE WHEN landed_at IS NULL THEN 'missing' WHEN app IS NULL THEN 'bad_key' ELSE 'ok' END AS status
  FROM fetched
)
SELECT notice_id, 'message-logger' AS stage, 'WARN' AS level,
       'Message received: ' || CAST(json_object('app', app, 'content', content) AS VARCHAR) AS text
FROM statused WHERE status = 'ok'
