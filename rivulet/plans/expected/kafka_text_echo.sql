-- every message of the sensor topic, value unchanged
SELECT line_id, value FROM sensor_lines WHERE source = 'topic:sensor'
