-- each reading with the threshold of its device at that time
WITH m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log WHERE value IS NOT NULL AND topic IN ('plant.factory.device')
), v AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), e AS (
  SELECT topic, partition, "offset", env->>'$.op' AS op, env->'$.before' AS b, env->'$.after' AS a,
         (env->>'$.source.ts_ms')::BIGINT AS ms, env->>'$.source.file' AS f,
         (env->>'$.source.pos')::BIGINT AS p, (env->>'$.source.row')::INT AS r
  FROM v
), c AS (
  SELECT CASE WHEN op = 'd' THEN b->>'$.device_id' ELSE a->>'$.device_id' END::BIGINT AS device_id,
         CASE WHEN op <> 'd' THEN (a->>'$.threshold')::DOUBLE END AS threshold, ms, (f, p, r) AS log
  FROM e
), t AS (
  SELECT q.seq, max_by(struct_pack(x := c.threshold), c.log).x AS threshold
  FROM sensor_readings q JOIN sensor_devices d ON lower(trim(q.id, ' ')) = d.id
  JOIN c ON c.device_id = d.device_id AND c.ms <= q.timestamp * 1000
  GROUP BY q.seq
)
SELECT q.seq, q.id, q.timestamp, q.temperature, d.device_id, t.threshold, coalesce(q.temperature > t.threshold, false) AS breach
FROM sensor_readings q LEFT JOIN sensor_devices d ON lower(trim(q.id, ' ')) = d.id LEFT JOIN t ON t.seq = q.seq
