-- for every token occurrence, its word and the number of occurrences so far
WITH t AS (
  SELECT line_no, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), u AS (
  SELECT line_no, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS word
  FROM t WHERE len(toks) > 0
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY line_no, pos))::BIGINT AS count FROM u
