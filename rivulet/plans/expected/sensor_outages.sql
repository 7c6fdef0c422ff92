-- gaps of more than 60 s between reports of a sensor, and sensors silent until the end
WITH r AS (SELECT DISTINCT lower(trim(id, ' ')) AS id, timestamp AS t FROM sensor_readings),
g AS (SELECT id, t AS last_seen, lead(t) OVER (PARTITION BY id ORDER BY t) AS back_at FROM r)
SELECT id, last_seen, back_at, coalesce(back_at, (SELECT max(t) FROM r)) - last_seen AS seconds
FROM g WHERE coalesce(back_at, (SELECT max(t) FROM r)) - last_seen > 60
