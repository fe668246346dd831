-- stat_records_compacted: Latest statistics record per application and window, with deliveries.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app, windowstart, windowend
                               ORDER BY published_at DESC, topic_partition DESC, topic_offset DESC) AS rn,
         count(*) OVER (PARTITION BY app, windowstart, windowend) AS deliveries
  FROM decoded WHERE error IS NULL
)
SELECT app, windowstart, windowend, numLogs, numErrors, flagErrors, published_at,
       CAST(deliveries AS BIGINT) AS deliveries
FROM ranked WHERE rn = 1
