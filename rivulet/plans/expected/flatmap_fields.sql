-- one row per comma field (trailing empty fields dropped)
WITH t AS (
  SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM sensor_lines WHERE value IS NOT NULL
)
SELECT line_id, unnest(generate_series(1, len(f)))::INT AS pos, unnest(f) AS field
FROM t WHERE len(f) > 0
