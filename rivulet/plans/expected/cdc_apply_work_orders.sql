-- last event per order_id in log order; deleted orders absent
WITH m AS (
  SELECT DISTINCT partition, "offset", value FROM change_log
  WHERE topic = 'plant.factory.work_order' AND value IS NOT NULL
), e AS (
  SELECT CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), w AS (
  SELECT env, json_extract_string(env, '$.op') AS op,
         json_extract_string(env, '$.source.file') AS f,
         TRY_CAST(json_extract_string(env, '$.source.pos') AS BIGINT) AS p,
         TRY_CAST(json_extract_string(env, '$.source.row') AS INT) AS r,
         TRY_CAST(CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract_string(env, '$.before.order_id')
                       ELSE json_extract_string(env, '$.after.order_id') END AS BIGINT) AS order_id
  FROM e
  WHERE json_extract_string(env, '$.op') IN ('r', 'c', 'u', 'd')
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY f DESC, p DESC, r DESC) AS rn FROM w
                WHERE order_id IS NOT NULL)
  WHERE rn = 1
)
SELECT order_id,
       TRY_CAST(json_extract_string(env, '$.after.device_id') AS BIGINT) AS device_id,
       json_extract_string(env, '$.after.state') AS state,
       TRY_CAST(json_extract_string(env, '$.after.priority') AS INT) AS priority,
       json_extract_string(env, '$.after.note') AS note,
       TRY_CAST(json_extract_string(env, '$.after.opened_at') AS BIGINT) AS opened_at
FROM l WHERE op <> 'd'
