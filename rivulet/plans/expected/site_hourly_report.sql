-- valid readings by the site of their sensor's device and by hour
WITH r AS (
  WITH f AS (
    SELECT line_id, value,
           CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ','), ',') END AS fs
    FROM sensor_lines
  ), t AS (
    SELECT line_id, value, fs,
           regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
           regexp_replace(fs[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM f
  )
  SELECT line_id, fs[1] AS id, TRY_CAST(f2 AS BIGINT) AS timestamp, TRY_CAST(f3 AS DOUBLE) AS temperature
  FROM t
  WHERE value IS NOT NULL AND len(fs) >= 3
    AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
    AND regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
), d AS (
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
)
SELECT d.site, make_timestamp((r.timestamp // 3600) * 3600000000) AS hour_start, count(DISTINCT lower(trim(r.id, ' '))) AS sensors,
       count(*) AS readings, avg(r.temperature) AS avg_temp, max(r.temperature) AS max_temp
FROM r LEFT JOIN sensor_devices s ON lower(trim(r.id, ' ')) = s.id LEFT JOIN d ON d.device_id = s.device_id
GROUP BY 1, 2
