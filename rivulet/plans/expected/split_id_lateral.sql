-- tokens of each id split on '_' (trailing empty tokens dropped)
WITH t AS (
  SELECT seq, id, timestamp AS ts,
         CASE WHEN id <> '' AND rtrim(id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(id, '_'), '_') END AS toks
  FROM sensor_readings
), u AS (
  SELECT seq, id, ts, unnest(generate_series(1, len(toks)))::INT AS pos, unnest(toks) AS word
  FROM t WHERE len(toks) > 0
)
SELECT seq, id, ts, pos, word,
       (length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INT AS length
FROM u
