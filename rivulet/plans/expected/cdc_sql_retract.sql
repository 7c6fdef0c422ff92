-- add (true) and withdraw (false) rows of the tag table's code column
WITH m AS (
  SELECT DISTINCT partition, "offset", value FROM change_log
  WHERE topic = 'plant.factory.tag' AND value IS NOT NULL
), e AS (
  SELECT partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), o AS (SELECT partition, "offset", env, json_extract_string(env, '$.op') AS op FROM e)
SELECT partition, "offset", 0 AS sub, true AS is_add, TRY_CAST(json_extract_string(env, '$.after.code') AS INT) AS code
FROM o WHERE op IN ('r', 'c')
UNION ALL
SELECT partition, "offset", 0, false, TRY_CAST(json_extract_string(env, '$.before.code') AS INT) FROM o WHERE op IN ('u', 'd')
UNION ALL
SELECT partition, "offset", 1, true, TRY_CAST(json_extract_string(env, '$.after.code') AS INT) FROM o WHERE op = 'u'
