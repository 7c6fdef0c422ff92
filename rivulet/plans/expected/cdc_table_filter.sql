-- change messages of database factory and its three tables, each message once
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log
  WHERE topic <> 'plant.transaction' AND value IS NOT NULL
), e AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), s AS (
  SELECT topic, partition, "offset", json_extract_string(env, '$.source.db') AS db,
         json_extract_string(env, '$.source.table') AS table_name
  FROM e
)
SELECT * FROM s
WHERE db IN ('factory') AND db || '.' || table_name IN ('factory.device', 'factory.work_order', 'factory.tag')
