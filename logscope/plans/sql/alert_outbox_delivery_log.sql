-- alert_outbox_delivery_log: Alerts with the attempts to deliver them.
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
),
attempts AS (
  SELECT app, windowstart, windowend, message_id, min(occurred_at) AS first_at,
         arg_max(struct_pack(o := outcome, t := occurred_at, d := detail), struct_pack(t := occurred_at, r := report_id)) AS l
  FROM delivery_reports
  WHERE app IS NOT NULL AND windowstart IS NOT NULL AND windowend IS NOT NULL
  GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY app, windowstart, windowend ORDER BY first_at, message_id) AS attempt_no,
         bool_or(l.o = 'delivered') OVER (PARTITION BY app, windowstart, windowend) AS delivered
  FROM attempts
)
SELECT sha256(CAST(json_object('app', f.app, 'start', f.windowstart, 'end', f.windowend) AS VARCHAR)) AS alert_id,
       f.app, f.windowstart, f.windowend, numLogs, numErrors, message_id, attempt_no, first_at,
       l.o AS outcome, l.t AS outcome_at, l.d AS detail, coalesce(delivered, false) AS delivered
FROM flagged f LEFT JOIN numbered n USING (app, windowstart, windowend)
