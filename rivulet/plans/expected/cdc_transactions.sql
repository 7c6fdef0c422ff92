-- per transaction: markers seen, announced and received events, completeness
WITH mk AS (
  SELECT json_extract_string(value, '$.id') AS txn_id, json_extract_string(value, '$.status') AS status,
         TRY_CAST(json_extract_string(value, '$.event_count') AS BIGINT) AS ec
  FROM change_log WHERE topic = 'plant.transaction' AND value IS NOT NULL
), markers AS (
  SELECT txn_id, bool_or(status = 'BEGIN') AS begin_seen, bool_or(status = 'END') AS end_seen,
         max(CASE WHEN status = 'END' THEN ec END) AS expected_events
  FROM mk WHERE txn_id IS NOT NULL GROUP BY txn_id
), m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM change_log
  WHERE topic <> 'plant.transaction' AND value IS NOT NULL
), e AS (
  SELECT CASE WHEN json_exists(value, '$.payload') THEN json_extract(value, '$.payload') ELSE value::JSON END AS env
  FROM m
), d AS (
  SELECT json_extract_string(env, '$.transaction.id') AS txn_id, count(*) AS n
  FROM e WHERE json_extract_string(env, '$.transaction.id') IS NOT NULL GROUP BY 1
)
SELECT coalesce(markers.txn_id, d.txn_id) AS txn_id,
       coalesce(begin_seen, false) AS begin_seen, coalesce(end_seen, false) AS end_seen,
       expected_events, coalesce(n, 0)::BIGINT AS received_events,
       coalesce(coalesce(end_seen, false) AND coalesce(n, 0) = expected_events, false) AS complete
FROM markers FULL OUTER JOIN d ON markers.txn_id = d.txn_id
