-- id and temperature of sensor_1 rows, as the (id, temp) output table
SELECT id, temperature AS temp FROM sensor_readings WHERE id = 'sensor_1'
