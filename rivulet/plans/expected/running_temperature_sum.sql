-- running sum of non-null temperatures per id in seq order
SELECT seq, id, sum(temperature) OVER (PARTITION BY id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM sensor_readings
