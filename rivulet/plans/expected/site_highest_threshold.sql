-- per site and log position with a device change, the highest threshold among the devices there,
-- compared with the one before
WITH d AS (
  SELECT DISTINCT partition, "offset", value FROM change_log
  WHERE topic = 'plant.factory.device' AND value IS NOT NULL
), m AS (
  SELECT CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env FROM d
), e AS (
  SELECT env->>'$.op' AS op, env->>'$.source.file' AS f, (env->>'$.source.pos')::BIGINT AS p, (env->>'$.source.row')::INT AS r,
         CASE WHEN env->>'$.op' = 'd' THEN env->'$.before' ELSE env->'$.after' END AS i FROM m
), s AS (
  SELECT *, (i->>'$.device_id')::BIGINT AS device_id, i->>'$.site' AS site, (i->>'$.threshold')::DOUBLE AS t FROM e
), v AS (
  SELECT *, (f, p, r) AS since, lead((f, p, r)) OVER (PARTITION BY device_id ORDER BY f, p, r) AS until
  FROM s WHERE device_id IS NOT NULL
), live AS (SELECT * FROM v WHERE op <> 'd'),
pts AS (
  SELECT DISTINCT site, since AS pt FROM live UNION SELECT DISTINCT site, until FROM live WHERE until IS NOT NULL
), best AS (
  SELECT pts.site, pts.pt, max(live.t) AS t FROM pts
  LEFT JOIN live ON live.site IS NOT DISTINCT FROM pts.site AND live.since <= pts.pt AND (live.until IS NULL OR live.until > pts.pt)
  GROUP BY 1, 2
), c AS (SELECT *, lag(t) OVER (PARTITION BY site ORDER BY pt) AS old FROM best), u AS (
  SELECT pt, site, false AS is_add, old AS t FROM c WHERE old IS NOT NULL AND old IS DISTINCT FROM t
  UNION ALL SELECT pt, site, true, t FROM c WHERE t IS NOT NULL AND old IS DISTINCT FROM t
)
SELECT pt[1] AS log_file, pt[2] AS log_pos, pt[3] AS log_row, site, is_add, t AS max_threshold FROM u
