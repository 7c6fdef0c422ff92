-- readings more than ten degrees from the sensor's previous one, in order of arrival
WITH p AS (
  SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temp, temperature
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT * FROM p WHERE abs(temperature - previous_temp) > 10
