-- messages of database factory with phase and log position
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log
  WHERE topic <> 'plant.transaction' AND value IS NOT NULL
), e AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
)
SELECT topic, partition, "offset", json_extract_string(env, '$.op') AS op,
       CASE WHEN json_extract_string(env, '$.source.snapshot') IN ('true', 'last') THEN 'snapshot' ELSE 'log' END AS phase,
       json_extract_string(env, '$.source.file') AS log_file,
       TRY_CAST(json_extract_string(env, '$.source.pos') AS BIGINT) AS log_pos,
       TRY_CAST(json_extract_string(env, '$.source.row') AS INT) AS log_row
FROM e WHERE json_extract_string(env, '$.source.db') = 'factory'
