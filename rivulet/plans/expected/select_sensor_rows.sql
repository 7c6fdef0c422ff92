-- one sensor's rows, exact comparison
SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'
