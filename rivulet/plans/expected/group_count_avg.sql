-- rows and mean temperature per exact id
SELECT id, count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp
FROM sensor_readings GROUP BY id
