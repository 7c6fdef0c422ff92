-- change messages outside of transactions, and those of transactions that arrived whole
WITH l AS (SELECT DISTINCT topic, partition, "offset", value FROM change_log WHERE value IS NOT NULL),
e AS (
  SELECT *, CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM l WHERE topic <> 'plant.transaction'
), d AS (
  SELECT topic, partition, "offset", env->>'$.transaction.id' AS txn_id, (env->>'$.transaction.total_order')::BIGINT AS txn_order, value FROM e
), m AS (
  SELECT value->>'$.id' AS txn_id, max((value->>'$.event_count')::BIGINT) AS n
  FROM l WHERE topic = 'plant.transaction' AND value->>'$.status' = 'END' GROUP BY 1
), w AS (
  SELECT d.txn_id FROM d JOIN m USING (txn_id) GROUP BY d.txn_id, m.n HAVING count(*) = m.n
)
SELECT * FROM d WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM w)
