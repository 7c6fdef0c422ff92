-- per id and UTC day: readings, highest and lowest temperature and the seq that first reached each
WITH d AS (
  SELECT seq, id, temperature, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day FROM sensor_readings
), hi AS (
  SELECT id, day, temperature AS max_temp, seq AS max_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY temperature DESC, seq) AS rn
    FROM d WHERE temperature IS NOT NULL) WHERE rn = 1
), lo AS (
  SELECT id, day, temperature AS min_temp, seq AS min_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY id, day ORDER BY temperature, seq) AS rn
    FROM d WHERE temperature IS NOT NULL) WHERE rn = 1
), n AS (SELECT id, day, count(*)::BIGINT AS n_readings FROM d GROUP BY id, day)
SELECT n.id, n.day, n.n_readings, hi.max_temp, hi.max_seq, lo.min_temp, lo.min_seq
FROM n LEFT JOIN hi ON n.id = hi.id AND n.day = hi.day LEFT JOIN lo ON n.id = lo.id AND n.day = lo.day
