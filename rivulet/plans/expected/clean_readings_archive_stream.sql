-- distinct valid readings with unified names, and the UTC hour that each belongs to
WITH parsed AS (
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
)
SELECT DISTINCT lower(trim(id, ' ')) AS id, timestamp, temperature + 0.0 AS temperature,
       make_timestamp((timestamp - ((timestamp % 3600) + 3600) % 3600) * 1000000) AS hour_start
FROM parsed
