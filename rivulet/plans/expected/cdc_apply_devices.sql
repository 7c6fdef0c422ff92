-- last event per device_id in log order, in the widest device schema; deleted devices absent
WITH m AS (
  SELECT DISTINCT partition, "offset", value FROM change_log
  WHERE topic = 'plant.factory.device' AND value IS NOT NULL
), e AS (
  SELECT CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), w AS (
  SELECT env, json_extract_string(env, '$.op') AS op,
         json_extract_string(env, '$.source.file') AS f,
         TRY_CAST(json_extract_string(env, '$.source.pos') AS BIGINT) AS p,
         TRY_CAST(json_extract_string(env, '$.source.row') AS INT) AS r,
         TRY_CAST(CASE WHEN json_extract_string(env, '$.op') = 'd' THEN json_extract_string(env, '$.before.device_id')
                       ELSE json_extract_string(env, '$.after.device_id') END AS BIGINT) AS device_id
  FROM e
  WHERE json_extract_string(env, '$.op') IN ('r', 'c', 'u', 'd')
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY f DESC, p DESC, r DESC) AS rn FROM w
                WHERE device_id IS NOT NULL)
  WHERE rn = 1
)
SELECT device_id,
       json_extract_string(env, '$.after.name') AS name,
       json_extract_string(env, '$.after.site') AS site,
       json_extract_string(env, '$.after.status') AS status,
       TRY_CAST(json_extract_string(env, '$.after.threshold') AS DOUBLE) AS threshold,
       TRY_CAST(json_extract_string(env, '$.after.updated_at') AS BIGINT) AS updated_at,
       json_extract_string(env, '$.after.firmware') AS firmware
FROM l WHERE op <> 'd'
