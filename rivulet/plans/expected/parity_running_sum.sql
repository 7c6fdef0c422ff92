-- key = low 32 bits as a signed int, remainder 2 with the dividend's sign
WITH k AS (
  SELECT seq, timestamp,
         ((timestamp % 4294967296) + 4294967296) % 4294967296 AS u
  FROM sensor_readings
), p AS (
  SELECT seq, timestamp, ((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 2)::INT AS parity
  FROM k
)
SELECT seq, parity, (sum(timestamp) OVER (PARTITION BY parity ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_sum
FROM p
