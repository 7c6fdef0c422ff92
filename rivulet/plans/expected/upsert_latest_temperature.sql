-- sensor_temp with each id's latest non-null reading (largest seq) upserted
WITH l AS (
  SELECT id, arg_max(temperature, seq) AS temp FROM sensor_readings
  WHERE temperature IS NOT NULL GROUP BY id
)
SELECT coalesce(l.id, t.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.temp ELSE t.temp END AS temp
FROM l FULL OUTER JOIN sensor_temp t ON l.id = t.id
