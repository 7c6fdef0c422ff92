-- rows of sensor_6 from the typed table
SELECT seq, id, temperature AS temp FROM sensor_readings WHERE id = 'sensor_6'
