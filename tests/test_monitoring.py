"""Jobs that watch the plant, on small tables made up for the tests."""

from __future__ import annotations

import json

from rivulet.plans import monitoring

READINGS = "seq long, id string, timestamp long, temperature double"
CHANGES = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def change(offset, op, before, after, at=0, topic="plant.factory.device"):
    source = {"file": "binlog.000001", "pos": offset, "row": 0, "ts_ms": at * 1000}
    return topic, 0, offset, None, None, json.dumps({"op": op, "before": before, "after": after, "source": source})


def test_a_jump_is_seen_across_files_and_restarts(spark, tmp_path):
    rows = [(1, "a", 5, 10.0), (2, "a", 6, None), (3, "a", 7, 20.5), (4, "b", 8, 99.0), (5, "a", 3, 20.5), (6, "a", 9, 1.0)]
    table, work = tmp_path / "sensor_readings.parquet", str(tmp_path / "work")
    spark.createDataFrame(rows[:2], READINGS).coalesce(1).write.parquet(str(table))
    assert monitoring.temperature_jump_alerts(spark, str(tmp_path), work).count() == 0
    spark.createDataFrame(rows[2:], READINGS).coalesce(1).write.mode("append").parquet(str(table))
    for _ in range(2):
        found = monitoring.temperature_jump_alerts(spark, str(tmp_path), work)
        assert sorted(map(tuple, found.collect())) == [(3, "a", 10.0, 20.5), (6, "a", 20.5, 1.0)]


def test_lost_changes_compare_numbers_by_value_and_missing_fields_as_null(spark, tmp_path):
    one, same, other = {"device_id": 1, "threshold": 5}, {"device_id": 1, "threshold": 5.0, "name": None}, {"device_id": 1, "threshold": "5"}
    rows = [change(1, "r", None, one), change(2, "u", same, one), change(3, "u", other, one), change(4, "c", None, one),
            change(5, "d", one, None), change(6, "u", one, one), change(7, "c", None, {"device_id": 2})]
    spark.createDataFrame([*rows, rows[2]], CHANGES).write.parquet(str(tmp_path / "change_log.parquet"))
    found = {r.offset: r.kind for r in monitoring.cdc_lost_changes(spark, str(tmp_path)).collect()}
    assert found == {3: "changed row", 4: "existing row", 6: "unknown row"}


def test_thresholds_count_from_their_change_on(spark, tmp_path):
    device = lambda t: {"device_id": 7, "threshold": t}
    rows = [change(1, "r", None, device(50.0)), change(2, "u", device(50.0), device(10.0), 100), change(3, "d", device(10.0), None, 200)]
    spark.createDataFrame(rows, CHANGES).write.parquet(str(tmp_path / "change_log.parquet"))
    spark.createDataFrame([("a", 7), ("b", None)], "id string, device_id long").write.parquet(str(tmp_path / "sensor_devices.parquet"))
    seen = [(1, " A", 99, 20.0), (2, "a", 100, 20.0), (3, "a", 200, 20.0), (4, "b", 100, 20.0), (5, "a", 150, None)]
    spark.createDataFrame(seen, READINGS).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    found = {r.seq: (r.threshold, r.breach) for r in monitoring.device_threshold_breaches(spark, str(tmp_path)).collect()}
    assert found == {1: (50.0, False), 2: (10.0, True), 3: (None, False), 4: (None, False), 5: (10.0, False)}
