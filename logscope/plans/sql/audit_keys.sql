-- audit_keys: Audit entry for every accepted notice.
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
accepted AS (SELECT * FROM ingested WHERE error IS NULL)
SELECT notice_id, 'key-logger' AS stage, 'WARN' AS level,
       'S3 Key is ' || CAST(json_object('appId', app_id, 'key', key) AS VARCHAR) AS text
FROM accepted
