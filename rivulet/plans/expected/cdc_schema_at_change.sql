-- per change and column of the definition in force at its log position, both values as text
WITH d AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log
  WHERE topic <> 'plant.transaction' AND value IS NOT NULL
), m AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env FROM d
), h AS (
  SELECT line_no, record->>'$.position.file' AS f, (record->>'$.position.pos')::BIGINT AS p,
         unnest(from_json(record->'$.tableChanges', '["json"]')) AS c
  FROM schema_history
), v AS (
  SELECT line_no, f, p, replace(c->>'$.id', '"', '') AS id, c FROM h
), best AS (
  SELECT m.topic, m.partition, m."offset", m.env, v.c,
         row_number() OVER (PARTITION BY m.topic, m.partition, m."offset" ORDER BY v.f DESC, v.p DESC, v.line_no DESC) AS rn
  FROM m JOIN v ON v.id = (env->>'$.source.db') || '.' || (env->>'$.source.table')
   AND (v.f, v.p) <= (env->>'$.source.file', (env->>'$.source.pos')::BIGINT)
), cols AS (
  SELECT topic, partition, "offset", env, unnest(from_json(c->'$.table.columns', '["json"]')) AS col
  FROM best WHERE rn = 1 AND c->>'$.type' <> 'DROP'
)
SELECT topic, partition, "offset", col->>'$.name' AS column_name, col->>'$.typeName' AS type_name,
       json_extract_string(env, '$.before."' || (col->>'$.name') || '"') AS before_value,
       json_extract_string(env, '$.after."' || (col->>'$.name') || '"') AS after_value
FROM cols
