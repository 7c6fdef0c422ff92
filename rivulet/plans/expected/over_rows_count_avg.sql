-- each row and its id's two previous rows ordered by (timestamp, seq)
SELECT seq, id, timestamp, count(id) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
