-- change messages that don't follow from the row's last message
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log WHERE value IS NOT NULL AND topic IN ('plant.factory.device', 'plant.factory.work_order', 'plant.audit.login')
), v AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), e AS (
  SELECT topic, partition, "offset", env->>'$.op' AS op, env->'$.before' AS b, env->'$.after' AS a,
         (env->>'$.source.ts_ms')::BIGINT AS ms, env->>'$.source.file' AS f,
         (env->>'$.source.pos')::BIGINT AS p, (env->>'$.source.row')::INT AS r
  FROM v
), i AS (
  SELECT topic, partition, "offset", op, f, p, r, [b->>'$.id', b->>'$.device_id', b->>'$.order_id', b->>'$.name', b->>'$.site', b->>'$.status', b->>'$.updated_at', b->>'$.firmware', b->>'$.state', b->>'$.priority', b->>'$.note', b->>'$.opened_at', b->>'$.user_name', b->>'$.ok', b->>'$.at', (b->>'$.threshold')::DOUBLE::VARCHAR] AS old, [a->>'$.id', a->>'$.device_id', a->>'$.order_id', a->>'$.name', a->>'$.site', a->>'$.status', a->>'$.updated_at', a->>'$.firmware', a->>'$.state', a->>'$.priority', a->>'$.note', a->>'$.opened_at', a->>'$.user_name', a->>'$.ok', a->>'$.at', (a->>'$.threshold')::DOUBLE::VARCHAR] AS new,
         CASE WHEN op = 'd' THEN b ELSE a END AS row_image
  FROM e
), k AS (
  SELECT *, (row_image->>CASE topic WHEN 'plant.factory.device' THEN '$.device_id'
                              WHEN 'plant.factory.work_order' THEN '$.order_id' ELSE '$.id' END)::BIGINT AS row_key
  FROM i
), l AS (
  SELECT *, lag(op) OVER w AS last_op, lag(new) OVER w AS last FROM k WINDOW w AS (PARTITION BY topic, row_key ORDER BY f, p, r)
), j AS (
  SELECT topic, partition, "offset", row_key,
         CASE WHEN op IN ('u', 'd') AND coalesce(last_op, 'd') = 'd' THEN 'unknown row'
              WHEN op IN ('u', 'd') AND old IS DISTINCT FROM last THEN 'changed row'
              WHEN op = 'c' AND coalesce(last_op, 'd') <> 'd' THEN 'existing row' END AS kind
  FROM l
)
SELECT * FROM j WHERE kind IS NOT NULL
