-- ten-second windows per id over the valid lines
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
), v AS (
  SELECT fs[1] AS id, TRY_CAST(f2 AS BIGINT) AS ts, TRY_CAST(f3 AS DOUBLE) AS temperature
  FROM t
  WHERE value IS NOT NULL AND len(fs) >= 3
    AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
    AND regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT id, make_timestamp((ts - ((ts % 10) + 10) % 10 + 10) * 1000000) AS window_end,
       count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp
FROM v GROUP BY id, ts - ((ts % 10) + 10) % 10
