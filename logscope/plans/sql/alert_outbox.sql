-- alert_outbox: Alert rows of flagged statistics records, one per distinct record.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH typed AS (
  SELECT topic_partition, topic_offset, published_at, value,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'bad_json'
         WHEN list_bool_or([json_type(value, '$.' || f) IS NULL OR json_type(value, '$.' || f) = 'NULL'
                            FOR f IN ['app', 'windowstart', 'windowend', 'numLogs', 'numErrors', 'flagErrors']])
           THEN 'missing_field'
         WHEN json_type(value, '$.app') <> 'VARCHAR'
           OR NOT list_bool_and([json_type(value, '$.' || f) IN ('BIGINT', 'UBIGINT')
                                 AND regexp_full_match(json_extract(value, '$.' || f)::VARCHAR, '-?[0-9]+')
                                 AND TRY_CAST(json_extract(value, '$.' || f)::VARCHAR AS BIGINT) IS NOT NULL
                                 FOR f IN ['windowstart', 'windowend', 'numLogs', 'numErrors', 'flagErrors']])
           THEN 'bad_type'
    END AS error
  FROM stat_records
),
decoded AS (
  SELECT topic_partition, topic_offset, published_at,
         CASE WHEN error IS NULL THEN json_extract_string(value, '$.app') END AS app,
         CASE WHEN error IS NULL THEN CAST(json_extract(value, '$.windowstart') AS BIGINT) END AS windowstart,
         CASE WHEN error IS NULL THEN CAST(json_extract(value, '$.windowend') AS BIGINT) END AS windowend,
         CASE WHEN error IS NULL THEN CAST(json_extract(value, '$.numLogs') AS BIGINT) END AS numLogs,
         CASE WHEN error IS NULL THEN CAST(json_extract(value, '$.numErrors') AS BIGINT) END AS numErrors,
         CASE WHEN error IS NULL THEN CAST(json_extract(value, '$.flagErrors') AS BIGINT) END AS flagErrors,
         error
  FROM typed
),
flagged AS (
  SELECT DISTINCT app, windowstart, windowend, numLogs, numErrors FROM decoded
  WHERE error IS NULL AND flagErrors = 1
)
SELECT sha256(CAST(json_object('app', app, 'start', windowstart, 'end', windowend) AS VARCHAR)) AS alert_id,
       app, windowstart, windowend, numLogs, numErrors,
       'log-alerts@example.com' AS sender, 'log-alerts@example.com' AS recipient,
       'Warnings and errors above the threshold' AS subject, 'UTF-8' AS charset,
       printf('<h3>For your notice!</h3>' || chr(10) || '<p>There are %d errors from %d log messages in your application - %s; between %d and %d</p>' || chr(10) || chr(10) || '<p>This is an automated email. Please do not reply.</p>', numErrors, numLogs, replace(replace(replace(app, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), windowstart, windowend) AS body
FROM flagged
