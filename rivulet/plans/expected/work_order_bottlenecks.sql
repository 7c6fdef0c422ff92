-- stays of work orders in a state: runs of equal states in log order
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log WHERE value IS NOT NULL AND topic IN ('plant.factory.work_order')
), v AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), e AS (
  SELECT topic, partition, "offset", env->>'$.op' AS op, env->'$.before' AS b, env->'$.after' AS a,
         (env->>'$.source.ts_ms')::BIGINT AS ms, env->>'$.source.file' AS f,
         (env->>'$.source.pos')::BIGINT AS p, (env->>'$.source.row')::INT AS r
  FROM v
), k AS (
  SELECT CASE WHEN op = 'd' THEN b->>'$.order_id' ELSE a->>'$.order_id' END::BIGINT AS order_id, op,
         CASE WHEN op <> 'd' THEN coalesce('=' || (a->>'$.state'), 'none') END AS state, ms, f, p, r
  FROM e
), l AS (
  SELECT *, lag(state) OVER w AS before FROM k WINDOW w AS (PARTITION BY order_id ORDER BY f, p, r)
), s AS (
  SELECT *, lead(ms) OVER (PARTITION BY order_id ORDER BY f, p, r) AS until
  FROM l WHERE state IS DISTINCT FROM before
)
SELECT CASE WHEN state <> 'none' THEN substr(state, 2) END AS state, count(*) FILTER (until IS NULL) AS ongoing,
       count(*) FILTER (until IS NOT NULL AND op <> 'r') AS finished,
       avg((until - ms) / 1000) FILTER (op <> 'r') AS avg_seconds, max((until - ms) / 1000) FILTER (op <> 'r') AS max_seconds
FROM s WHERE state IS NOT NULL GROUP BY ALL
