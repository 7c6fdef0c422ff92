-- changelog rows of the tag table: +I, -U/+U, -D
WITH m AS (
  SELECT DISTINCT partition, "offset", value FROM change_log
  WHERE topic = 'plant.factory.tag' AND value IS NOT NULL
), e AS (
  SELECT partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), o AS (SELECT partition, "offset", env, json_extract_string(env, '$.op') AS op FROM e)
SELECT partition, "offset", 0 AS sub, '+I' AS row_kind,
       TRY_CAST(json_extract_string(env, '$.after.code') AS INT) AS code, json_extract_string(env, '$.after.table') AS "table"
FROM o WHERE op IN ('r', 'c')
UNION ALL
SELECT partition, "offset", 0, '-U', TRY_CAST(json_extract_string(env, '$.before.code') AS INT), json_extract_string(env, '$.before.table')
FROM o WHERE op = 'u'
UNION ALL
SELECT partition, "offset", 1, '+U', TRY_CAST(json_extract_string(env, '$.after.code') AS INT), json_extract_string(env, '$.after.table')
FROM o WHERE op = 'u'
UNION ALL
SELECT partition, "offset", 0, '-D', TRY_CAST(json_extract_string(env, '$.before.code') AS INT), json_extract_string(env, '$.before.table')
FROM o WHERE op = 'd'
