-- renamed columns plus the UTC instant of the epoch seconds
SELECT seq, id, timestamp AS ts, temperature AS temp, make_timestamp(timestamp * 1000000) AS rt
FROM sensor_readings
