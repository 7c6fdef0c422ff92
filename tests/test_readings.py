"""Reading jobs on seven hand-checked readings, and on brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators import aggregates, windows
from rivulet.operators.scan import RunningAgg, running
from rivulet.plans import connectors, readings
from tests.fixtures import write_tables
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture
def small(tmp_path):
    return write_tables(str(tmp_path / "small"))


def test_select_and_sql_agree(spark, small):
    a = readings.select_sensor_rows(spark, small)
    b = readings.select_sensor_rows_sql(spark, small)
    assert [r.seq for r in a.orderBy("seq").collect()] == [1, 5, 6, 7]
    assert rows_of(a) == rows_of(b)


def test_running_max_by_keeps_whole_records(spark, small):
    got = readings.running_max_by(spark, small).orderBy("in_seq")
    assert [r.seq for r in got.collect()] == [1, 2, 3, 4, 5, 5, 7]


def test_running_max_by_ties_keep_earliest_and_nulls_rank_lowest(spark, tmp_path):
    rows = [(1, "a", 1, 5.0), (2, "a", 2, 5.0), (3, "a", 3, 4.0),
            (4, "b", 1, None), (5, "b", 2, None), (6, "b", 3, -1.0)]
    d = write_tables(str(tmp_path / "t"), readings=rows)
    got = {r.in_seq: r.seq for r in readings.running_max_by(spark, d).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def test_count_avg_and_udaf_and_sql_agree(spark, small):
    a = {r.id: (r.cnt, r.avg_temp) for r in readings.group_count_avg(spark, small).collect()}
    assert a["sensor_1"] == (4, pytest.approx(35.5))
    assert a["sensor_6"] == (1, pytest.approx(15.4))
    b = rows_of(readings.group_count_avg_sql(spark, small))
    assert_same_rows(rows_of(readings.group_count_avg(spark, small)), b)
    u = rows_of(readings.avg_temp_udaf(spark, small))
    assert_same_rows(u, rows_of(readings.avg_temp_udaf_sql(spark, small)))


def test_retract_stream_of_count_avg(spark, small):
    got = readings.retract_count_avg(spark, small).where("id = 'sensor_1'").orderBy("seq", "is_add")
    rows = [(r.is_add, r.cnt, round(r.avg_temp, 4)) for r in got.collect()]
    assert rows == [(True, 1, 35.8), (False, 1, 35.8), (True, 2, 36.05), (False, 2, 36.05),
                    (True, 3, 34.9667), (False, 3, 34.9667), (True, 4, 35.5)]
    assert readings.retract_count_avg(spark, small).count() == 10


def test_tumbling_windows(spark, small):
    got = readings.tumble_count_avg(spark, small).where("id = 'sensor_1'").orderBy("window_end")
    rows = [(r.window_end.strftime("%H:%M:%S"), r.cnt, round(r.avg_temp, 2)) for r in got.collect()]
    assert rows == [("09:43:20", 1, 35.8), ("09:43:30", 2, 34.55), ("09:43:40", 1, 37.1)]
    assert readings.tumble_count_avg(spark, small).count() == 6
    assert_same_rows(rows_of(readings.tumble_count_avg(spark, small)),
                     rows_of(readings.tumble_count_avg_sql(spark, small)))


def test_three_row_frames_and_sql(spark, small):
    got = readings.over_rows_count_avg(spark, small).where("id = 'sensor_1'").orderBy("seq")
    assert [(r.cnt, round(r.avg_temp, 4)) for r in got.collect()] == \
        [(1, 35.8), (2, 36.05), (3, 34.9667), (3, 35.4)]
    assert_same_rows(rows_of(readings.over_rows_count_avg(spark, small)),
                     rows_of(readings.over_rows_count_avg_sql(spark, small)))


@pytest.mark.parametrize("slices", [1, 3, 50, 1000])
def test_skew_safe_frames_equal_plain_window(spark, sf0001, slices):
    df = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    got = windows.over_rows_count_avg(df, slices=slices).select("seq", "cnt", "avg_temp")
    w = Window.partitionBy("id").orderBy("timestamp", "seq").rowsBetween(-2, 0)
    want = df.select("seq", F.count("id").over(w).alias("cnt"), F.avg("temperature").over(w).alias("avg_temp"))
    assert_same_rows(rows_of(got), rows_of(want))


@pytest.mark.parametrize("slices", [1, 7, 500])
def test_two_phase_scan_equals_plain_window(spark, sf0001, slices):
    df = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    got = running(df, ["id"], ["seq"], [
        RunningAgg("sum", F.col("temperature"), "s", "s_before"),
        RunningAgg("max", F.col("timestamp"), "m", None),
    ], slices=slices).select("seq", "s", "s_before", "m")
    w = Window.partitionBy("id").orderBy("seq")
    want = df.select(
        "seq",
        F.sum("temperature").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.sum("temperature").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("s_before"),
        F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"))
    assert_same_rows(rows_of(got), rows_of(want))


def test_parity_running_sum_example(spark, tmp_path):
    rows = [(i + 1, "x", v, 0.0) for i, v in enumerate([1, 34, 4, 657, 23])]
    d = write_tables(str(tmp_path / "p"), readings=rows)
    got = readings.parity_running_sum(spark, d).orderBy("seq")
    assert [r.running_sum for r in got.collect()] == [1, 34, 38, 658, 681]


def test_late_rows_against_brute_force(spark, tmp_path):
    # made-up arrivals with ties, disorder and one row far behind
    ts = [100, 101, 104, 102, 125, 103, 126, 110, 130, 120]
    rows = [(i, "s", t, 1.0) for i, t in enumerate(ts)]
    d = write_tables(str(tmp_path / "l"), readings=rows)
    got = {r.seq: (r.watermark, r.window_closed) for r in readings.late_rows(spark, d).collect()}
    want = {}
    for i, t in enumerate(ts):
        if i == 0:
            continue
        wm = max(ts[:i]) - 2
        if t <= wm:
            want[i] = (wm, (t // 10 * 10 + 10) <= wm)
    assert got == want


def test_hash_code_dsl_and_sql_agree(spark, small):
    a = readings.hash_code_column(spark, small)
    assert {r.id: r.hash_code for r in a.collect()}["sensor_10"] == -2055098980
    assert rows_of(a) == rows_of(readings.hash_code_column_sql(spark, small))


def test_split_lateral_dsl_and_udtf_agree(spark, tmp_path):
    rows = [(1, "sensor_10", 1, 1.0), (2, "sensor_5 ", 2, 1.0), (3, "___", 3, 1.0),
            (4, "", 4, 1.0), (5, "_a__b_", 5, 1.0)]
    d = write_tables(str(tmp_path / "s"), readings=rows)
    a = readings.split_id_lateral(spark, d)
    assert [(r.word, r.length) for r in a.where("seq = 1").orderBy("pos").collect()] == \
        [("sensor", 6), ("10", 2)]
    assert [(r.word, r.length) for r in a.where("seq = 2").orderBy("pos").collect()] == \
        [("sensor", 6), ("5 ", 2)]
    assert a.where("seq = 3").count() == 0
    assert rows_of(a) == rows_of(readings.split_id_lateral_sql(spark, d))


def test_event_time_column(spark, small):
    r = readings.event_time_readings(spark, small).where("seq = 1").first()
    assert r.rt == dt.datetime(2019, 1, 17, 9, 43, 19)


def test_partition_by_sensor_colocates(spark, sf0001):
    df = readings.partition_by_sensor(spark, sf0001, 4)
    per = df.select("id", F.spark_partition_id().alias("p")).distinct().groupBy("id").count()
    assert per.where("count > 1").count() == 0
    assert df.count() == spark.read.parquet(f"{sf0001}/sensor_readings.parquet").count()


def test_csv_sink_by_position(spark, small, tmp_path):
    got = connectors.csv_filter_to_csv(spark, small, out_dir=str(tmp_path / "out"))
    assert sorted(f"{r.id},{r.temp}" for r in got.collect()) == \
        ["sensor_1,32.8", "sensor_1,35.8", "sensor_1,36.3", "sensor_1,37.1"]


def test_csv_filter_and_group_forms_agree(spark, small):
    a = readings.csv_filter_and_group(spark, small)
    assert rows_of(a) == rows_of(readings.csv_filter_and_group_sql(spark, small))
    agg = readings.csv_filter_and_group_agg(spark, small)
    assert agg.count() == 10


def test_latest_value_jobs(spark, small):
    h = {r.field: r.value for r in connectors.latest_temperature_hash(spark, small).collect()}
    assert h == {"sensor_1": "37.1", "sensor_6": "15.4", "sensor_7": "6.7", "sensor_10": "38.1"}
    up = {r.id: r.temp for r in connectors.upsert_latest_temperature(spark, small).collect()}
    assert up == {"sensor_1": 37.1, "sensor_6": 15.4, "sensor_7": 6.7, "sensor_10": 38.1, "retired": None}


def test_documents_and_text(spark, small):
    docs = connectors.readings_to_search_index(spark, small).orderBy("doc_id").first()
    assert (docs.doc_id, docs.id, docs.temp, docs.ts) == ("1", "sensor_1", "35.8", "1547718199")
    msg = connectors.readings_to_text_topic(spark, small).where("seq = 1").first().value
    assert msg == "SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}"


def test_aggregate_operator_direct(spark):
    df = spark.createDataFrame([(1, "a", 1, None), (2, "a", 2, 3.0)],
                               "seq bigint, id string, timestamp bigint, temperature double")
    got = aggregates.running_sum(df).orderBy("seq").collect()
    assert [r.running_sum for r in got] == [None, 3.0]
