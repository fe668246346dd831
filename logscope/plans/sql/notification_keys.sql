-- notification_keys: Created-object records of storage notifications as keys.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH recs AS (
  SELECT event_id, unnest(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS i, payload
  FROM bucket_events
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Records') = 'ARRAY'
)
SELECT event_id, CAST(i AS INTEGER) AS record_index,
       '00000000-0000-4000-8000-000000000000' AS app_id,
       url_decode(replace(json_extract_string(payload, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS key,
       CAST(CAST(json_extract_string(payload, '$.Records[' || i || '].eventTime') AS TIMESTAMPTZ) AS TIMESTAMPTZ) AS event_time
FROM recs
WHERE starts_with(json_extract_string(payload, '$.Records[' || i || '].eventName'), 'ObjectCreated')
