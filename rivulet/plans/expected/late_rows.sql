-- rows at or behind max(earlier timestamps) - 2, and whether their window had closed
WITH w AS (
  SELECT seq, id, timestamp,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS watermark
  FROM sensor_readings
)
SELECT seq, id, timestamp, watermark, ((timestamp // 10) * 10 + 10) <= watermark AS window_closed
FROM w WHERE timestamp <= watermark
