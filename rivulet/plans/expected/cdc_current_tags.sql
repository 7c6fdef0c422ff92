-- net copies of each distinct tag row
WITH m AS (
  SELECT DISTINCT partition, "offset", value FROM change_log
  WHERE topic = 'plant.factory.tag' AND value IS NOT NULL
), e AS (
  SELECT CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), o AS (SELECT env, json_extract_string(env, '$.op') AS op FROM e), w AS (
  SELECT TRY_CAST(json_extract_string(env, '$.after.code') AS INT) AS code,
         json_extract_string(env, '$.after.table') AS "table", 1 AS w
  FROM o WHERE op IN ('r', 'c', 'u')
  UNION ALL
  SELECT TRY_CAST(json_extract_string(env, '$.before.code') AS INT), json_extract_string(env, '$.before.table'), -1
  FROM o WHERE op IN ('u', 'd')
)
SELECT code, "table", sum(w)::BIGINT AS copies FROM w GROUP BY code, "table" HAVING sum(w) > 0
