-- ten-second epoch-aligned windows per id
SELECT id, make_timestamp(((timestamp // 10) * 10 + 10) * 1000000) AS window_end,
       count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp
FROM sensor_readings
GROUP BY id, (timestamp // 10)
