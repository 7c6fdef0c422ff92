-- mean of non-null temperatures per exact id
SELECT id, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY id
