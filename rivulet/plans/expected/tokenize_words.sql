-- one row per token with its 1-based position
WITH t AS (
  SELECT line_no, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT line_no, unnest(generate_series(1, len(toks)))::INT AS pos, unnest(toks) AS word, 1 AS one
FROM t WHERE len(toks) > 0
