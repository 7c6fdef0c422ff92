-- lines starting with the literal text sensor_1
SELECT line_id, value FROM sensor_lines WHERE starts_with(value, 'sensor_1')
