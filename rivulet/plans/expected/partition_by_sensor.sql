-- the rows themselves are unchanged
SELECT seq, id, timestamp, temperature FROM sensor_readings
