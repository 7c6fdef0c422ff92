-- ten-second windows per id over the rows not behind a closed window of the
-- per-row watermark (largest earlier timestamp in seq order minus 2 s)
WITH w AS (
  SELECT seq, id, timestamp, temperature,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM sensor_readings
)
SELECT id, make_timestamp(((timestamp // 10) * 10 + 10) * 1000000) AS window_end,
       count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp
FROM w WHERE wm IS NULL OR ((timestamp // 10) * 10 + 10) > wm
GROUP BY id, timestamp // 10
