"""Sinks write through injected clients; these ones append to local files
(made up for the test) so the rows each task sent can be read back."""

from __future__ import annotations

import glob
import json
import os
import sqlite3
import uuid

import pytest
from pyspark.sql import types as T

from rivulet.plans import connectors, streams
from rivulet.sinks import files, kvhash
from rivulet.sinks.console import labelled
from tests.fixtures import write_tables


class FileClient:
    """Stands in for a key-value, search or database client."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def _log(self, rec):
        with open(self.path, "a") as f:
            f.write(json.dumps(rec) + "\n")

    def hset(self, name, mapping):
        self._log({"hset": name, "mapping": mapping})

    def hmget(self, name, fields):
        found = {}
        for r in records(os.path.dirname(self.path)):
            if r.get("hset") == name:
                found.update(r["mapping"])
        return [found.get(f) for f in fields]

    def bulk(self, actions):
        for a in actions:
            self._log({"bulk": a})


def records(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p) as f:
            out += [json.loads(x) for x in f]
    return out


@pytest.fixture
def small(tmp_path):
    return write_tables(str(tmp_path / "small"))


def test_hash_sink_is_idempotent(spark, small, tmp_path):
    folder = str(tmp_path / "hash")
    os.makedirs(folder)
    for _ in range(2):  # a replay writes the same final values
        connectors.latest_temperature_hash(spark, small, connect=lambda: FileClient(folder))
    state = {}
    early = spark.createDataFrame([("sensor_1", "35.8", 1)], "field string, value string, order long")
    kvhash.write_hash(early, lambda: FileClient(folder))  # replaying a part of the input
    for r in records(folder):
        if r["hset"] == "sensor_temp":
            state.update(r["mapping"])
    assert state == {"sensor_1": "37.1", "sensor_6": "15.4", "sensor_7": "6.7", "sensor_10": "38.1"}


def test_search_sink_sets_document_ids(spark, small, tmp_path):
    folder = str(tmp_path / "es")
    os.makedirs(folder)
    for _ in range(2):
        connectors.readings_to_search_index(spark, small, connect=lambda: FileClient(folder))
    docs = {}
    for r in records(folder):
        docs[r["bulk"]["_id"]] = r["bulk"]["_source"]
    assert len(docs) == 7
    assert docs["1"] == {"id": "sensor_1", "temp": "35.8", "ts": "1547718199"}


class FakeCursor:
    def __init__(self, log):
        self.log, self.rowcount = log, 0

    def execute(self, sql, params):
        self.log.append((sql, params))
        self.rowcount = 0


class FakeConnection:
    """Records statements to a file; every UPDATE matches no row."""

    def __init__(self, folder):
        self.folder, self.log = folder, []

    def cursor(self):
        return FakeCursor(self.log)

    def commit(self):
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.jsonl"), "a") as f:
            for s, p in self.log:
                f.write(json.dumps({"sql": s, "params": p}) + "\n")
        self.log.clear()

    def close(self):
        pass


def test_jdbc_upsert_updates_then_inserts_latest(spark, small, tmp_path):
    folder = str(tmp_path / "db")
    os.makedirs(folder)
    connectors.upsert_latest_temperature(spark, small, connect=lambda: FakeConnection(folder))
    stmts = [(r["sql"].split()[0], r["params"]) for r in records(folder)]
    inserts = {p[0]: p[1] for s, p in stmts if s == "INSERT"}
    assert inserts == {"sensor_1": 37.1, "sensor_6": 15.4, "sensor_7": 6.7, "sensor_10": 38.1}
    assert sum(1 for s, _ in stmts if s == "UPDATE") == 4


def test_stream_upsert_skips_older_readings_that_come_late(spark, tmp_path):
    database = str(tmp_path / "db.sqlite")
    with sqlite3.connect(database) as con:
        con.execute("CREATE TABLE sensor_temp (id TEXT PRIMARY KEY, temp REAL NOT NULL)")
    spark.createDataFrame([("b", 5.0)], "id string, temp double").write.parquet(str(tmp_path / "sensor_temp.parquet"))
    readings, work = str(tmp_path / "sensor_readings.parquet"), str(tmp_path / "work")
    for rows in ([(9, "a", 1, 9.0)], [(1, "a", 2, 1.0), (2, "b", 2, 7.0)]):
        batch = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
        batch.coalesce(1).write.mode("append").parquet(readings)
        found = streams.upsert_latest_temperature_stream(spark, str(tmp_path), work, connect=lambda: sqlite3.connect(database))
    assert sorted(map(tuple, found.collect())) == [("a", 9.0), ("b", 7.0)]
    with sqlite3.connect(database) as con:
        assert sorted(con.execute("SELECT id, temp FROM sensor_temp")) == [("a", 9.0), ("b", 7.0)]


def test_insert_by_position_checks(spark):
    sink = T.StructType([T.StructField("id", T.StringType()), T.StructField("temp", T.DoubleType())])
    ok = spark.createDataFrame([("a", 1)], "id string, temperature int")
    assert files.insert_by_position(ok, sink).columns == ["id", "temp"]
    with pytest.raises(ValueError):
        files.insert_by_position(spark.createDataFrame([("a",)], "id string"), sink)
    with pytest.raises(TypeError):
        files.insert_by_position(spark.createDataFrame([("a", "x")], "id string, t string"), sink)


def test_console_labels(spark):
    df = spark.createDataFrame([("x",), (None,)], "value string")
    assert [r.line for r in labelled(df, "out").collect()] == ["out> x", "out> null"]


def test_csv_files_in_and_out(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    # made-up sensor file
    (src / "sensor.txt").write_text("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\n\nsensor_1,1547718207,\n")
    got = connectors.csv_files_filter_to_csv(spark, str(src), out_dir=str(tmp_path / "out"))
    assert sorted((r.id, r.temp) for r in got.collect() if r.temp is not None) == [("sensor_1", 35.8)]
    assert got.where("temp IS NULL").count() == 1


def database(path: str, *tables: str):
    with sqlite3.connect(path) as con:
        for table in tables:
            con.execute(f"CREATE TABLE {table}")
    return lambda: sqlite3.connect(path, timeout=60)


def test_archive_shows_whole_micro_batches_once(spark, tmp_path):
    lines = [(i, "in", f" Sensor_{i % 3} ,{3600 * (i % 4)},{i % 5}.0") for i in range(60)] + [(60, "in", "# junk"), (61, "in", None)]
    work = str(tmp_path / "work")
    for part in range(3):
        df = spark.createDataFrame(lines[part * 20:] if part == 2 else lines[part * 20:part * 20 + 25], "line_id long, source string, value string")
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "sensor_lines.parquet"))
        found = streams.clean_readings_archive_stream(spark, str(tmp_path), work)
    want = {(f"sensor_{i % 3}", 3600 * (i % 4), float(i % 5), i % 4) for i in range(60)}
    got = [(r.id, r.timestamp, r.temperature, r.hour_start.hour) for r in found.collect()]
    assert set(got) == want and len(got) == len(want)
    assert {r.line_id for r in spark.read.parquet(f"{work}/quarantine").collect()} == {60, 61}
    # As after a failure between publishing and Spark's own note of it: the last micro-batch runs again.
    newest = max((tmp_path / "work" / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    newest.unlink()
    (newest.parent / f".{newest.name}.crc").unlink(missing_ok=True)
    assert streams.clean_readings_archive_stream(spark, str(tmp_path), work).count() == len(want)
