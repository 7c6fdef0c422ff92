-- total occurrences per space-separated token (trailing empty tokens dropped)
SELECT word, count(*)::BIGINT AS count
FROM (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)
GROUP BY word
