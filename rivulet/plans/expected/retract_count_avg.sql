-- per id: (true, new result) for each row, preceded by (false, previous result) after the first
WITH r AS (
  SELECT seq, id,
         count(*) OVER w AS cnt,
         count(temperature) OVER w AS nn,
         sum(temperature) OVER w AS s
  FROM sensor_readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), p AS (
  SELECT *, lag(cnt) OVER v AS pcnt, lag(nn) OVER v AS pnn, lag(s) OVER v AS ps
  FROM r WINDOW v AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, true AS is_add, id, cnt::BIGINT AS cnt, CASE WHEN nn > 0 THEN s / nn END AS avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, pcnt::BIGINT AS cnt, CASE WHEN pnn > 0 THEN ps / pnn END AS avg_temp
FROM p WHERE pcnt IS NOT NULL
