-- the record with the highest temperature so far per id (earliest on ties, nulls lowest)
WITH r AS (
  SELECT seq AS in_seq,
         max({'has': CASE WHEN temperature IS NULL THEN 0 ELSE 1 END,
              'v': coalesce(temperature, 0), 'neg': -seq, 's': seq})
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings
)
SELECT r.in_seq, b.seq, b.id, b.timestamp, b.temperature
FROM r JOIN sensor_readings b ON b.seq = r.best.s
