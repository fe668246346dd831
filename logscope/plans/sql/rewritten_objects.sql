-- rewritten_objects: Keys stored more than once and whether each rewrite extended the file.
-- DuckDB SQL over the stored tables, registered as views under their names.
WITH versions AS (
  SELECT DISTINCT object_key, landed_at, size_bytes, content FROM log_objects
),
multi AS (
  SELECT object_key FROM versions GROUP BY object_key HAVING count(*) >= 2
),
ordered AS (
  SELECT v.*, lag(content) OVER (PARTITION BY object_key ORDER BY landed_at) AS prev
  FROM versions v JOIN multi USING (object_key)
)
SELECT object_key, CAST(count(*) AS BIGINT) AS versions, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, arg_min(size_bytes, landed_at) AS first_bytes,
       arg_max(size_bytes, landed_at) AS last_bytes,
       bool_and(prev IS NULL OR starts_with(content, prev)) AS grows
FROM ordered GROUP BY object_key
