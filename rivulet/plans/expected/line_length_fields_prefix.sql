-- labelled union: line lengths, comma fields, and lines starting with sensor_1
WITH f AS (
  SELECT line_id, value, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(value, ','), ',') END AS fs
  FROM sensor_lines WHERE value IS NOT NULL
)
SELECT 'map' AS label, line_id, 0 AS pos, NULL::VARCHAR AS text,
       (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INT AS length
FROM f
UNION ALL
SELECT 'flatMap', line_id, unnest(generate_series(1, len(fs)))::INT, unnest(fs), NULL::INT
FROM f WHERE len(fs) > 0
UNION ALL
SELECT 'filter', line_id, 0, value, NULL::INT FROM f WHERE starts_with(value, 'sensor_1')
