-- work-order messages (tombstones included) and transaction markers, as stored
SELECT DISTINCT topic, partition, "offset", key, value FROM change_log
WHERE topic IN ('plant.factory.work_order', 'plant.transaction')
