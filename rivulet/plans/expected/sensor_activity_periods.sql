-- series of a sensor's readings that follow each other within 60 s
WITH r AS (SELECT lower(trim(id, ' ')) AS id, timestamp AS t, temperature AS v FROM sensor_readings),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t) <= 60 THEN 0 ELSE 1 END AS new FROM r),
n AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT id, min(t) AS started, max(t) AS ended, count(*) AS readings, avg(v) AS avg_temp FROM n GROUP BY id, n
