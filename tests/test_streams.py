"""Streams give the batch result whatever the micro-batch boundaries, and
resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import aggregates, words
from rivulet.plans import cdc, connectors, readings, streams
from rivulet.streaming import CarriedState, read_output, run_stateful
from rivulet.streaming import steps
from rivulet.sources import read_table, stream_table
from tests.helpers import assert_same_rows, rows_of
from tests.streams_util import split_table


@pytest.fixture(scope="module")
def readings_parts(sf0001, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("readings"))
    split_table(sf0001, "sensor_readings", dest, 3, "seq")
    return dest


def _resumed(spark, run, sf0001, tmp_path, name, order, parts=3):
    """Run a stream over the first two parts, stop, add the last part and
    run again from the same work folder."""
    inp = str(tmp_path / "in")
    work = str(tmp_path / "work")
    split_table(sf0001, name, inp, parts, order, 0, parts - 1)
    run(spark, inp, work_dir=work, max_files_per_trigger=1)
    split_table(sf0001, name, inp, parts, order, parts - 1, parts)
    return run(spark, inp, work_dir=work, max_files_per_trigger=1)


def test_running_max_by_stream_equals_batch_across_restart(spark, sf0001, tmp_path):
    got = _resumed(spark, streams.running_max_by_stream, sf0001, tmp_path, "sensor_readings", "seq")
    want = readings.running_max_by(spark, sf0001)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_retract_count_avg_stream_equals_batch(spark, sf0001, tmp_path):
    got = _resumed(spark, streams.retract_count_avg_stream, sf0001, tmp_path, "sensor_readings", "seq")
    want = readings.retract_count_avg(spark, sf0001)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_parity_running_sum_stream_equals_batch(spark, sf0001, tmp_path):
    got = _resumed(spark, streams.parity_running_sum_stream, sf0001, tmp_path, "sensor_readings", "seq")
    want = readings.parity_running_sum(spark, sf0001)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_running_word_count_stream_equals_batch(spark, sf0001, tmp_path):
    got = _resumed(spark, streams.running_word_count, sf0001, tmp_path, "text_lines", "line_no")
    want = words.running_word_count(read_table(spark, sf0001, "text_lines"))
    assert_same_rows(rows_of(got, ["word", "count"]), rows_of(want, ["word", "count"]))
    # a word with n occurrences yields exactly 1..n
    per_word = want.groupBy("word").agg(F.count("*").alias("n"), F.max("count").alias("m"))
    assert per_word.where("n != m").count() == 0


def test_upsert_stream_equals_batch(spark, sf0001, tmp_path):
    inp = str(tmp_path / "in")
    split_table(sf0001, "sensor_readings", inp, 3, "seq")
    split_table(sf0001, "sensor_temp", inp, 1, "id")
    os.rename(f"{inp}/sensor_temp-000.parquet", f"{inp}/sensor_temp.parquet")
    got = streams.upsert_latest_temperature_stream(spark, inp, work_dir=str(tmp_path / "w"),
                                                   max_files_per_trigger=1)
    want = connectors.upsert_latest_temperature(spark, sf0001)
    assert_same_rows(rows_of(got, ["id", "temp"]), rows_of(want, ["id", "temp"]))


def test_cdc_apply_stream_equals_batch(spark, sf0001, tmp_path):
    # change messages in an arbitrary (offset) order: versions decide
    got = _resumed(spark, streams.cdc_apply_work_orders_stream, sf0001, tmp_path, "change_log", "offset")
    want = cdc.cdc_apply_work_orders(spark, sf0001, target_dir=str(tmp_path / "t"))
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_cdc_apply_batch_is_idempotent(spark, sf0001, tmp_path):
    target = str(tmp_path / "t")
    first = rows_of(cdc.cdc_apply_work_orders(spark, sf0001, target_dir=target))
    again = rows_of(cdc.cdc_apply_work_orders(spark, sf0001, target_dir=target))
    assert first == again


def test_fan_out_outputs(spark, readings_parts, tmp_path):
    work = str(tmp_path / "w")
    flt = streams.readings_fan_out_stream(spark, readings_parts, work_dir=work, max_files_per_trigger=1)
    outs = streams.fan_out_outputs(spark, work)
    whole = spark.read.parquet(readings_parts)
    want_flt = whole.where("id = 'sensor_1'").select("seq", "id", "temperature")
    assert_same_rows(rows_of(flt), rows_of(want_flt, flt.columns))
    assert_same_rows(rows_of(outs["raw"]), rows_of(whole, outs["raw"].columns))
    want_agg = aggregates.group_count_avg(whole)
    assert_same_rows(rows_of(outs["agg"]), rows_of(want_agg, outs["agg"].columns))


TUMBLE_STREAM_SQL = """
WITH w AS (
  SELECT seq, id, timestamp, temperature,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM read_parquet('{path}')
)
SELECT id, make_timestamp(((timestamp // 10) * 10 + 10) * 1000000) AS window_end,
       count(*)::BIGINT AS cnt, avg(temperature) AS avg_temp
FROM w WHERE wm IS NULL OR ((timestamp // 10) * 10 + 10) > wm
GROUP BY id, timestamp // 10
"""


def test_tumble_stream_drops_closed_windows_and_flushes(spark, sf0001, tmp_path):
    import duckdb

    got = _resumed(spark, streams.tumble_count_avg_stream, sf0001, tmp_path, "sensor_readings", "seq")
    res = duckdb.sql(TUMBLE_STREAM_SQL.format(path=f"{sf0001}/sensor_readings.parquet"))
    want = sorted(res.fetchall(), key=lambda r: (r[0], r[1]))
    cols = ["id", "window_end", "cnt", "avg_temp"]
    assert_same_rows(rows_of(got, cols), [tuple(r) for r in sorted(
        (tuple(x) for x in want), key=lambda r: tuple((0, "") if v is None else (1, repr(v)) for v in r))])
    late = readings.late_rows(spark, sf0001).where("window_closed").count()
    assert streams.dropped_late_rows(spark, str(tmp_path / "work")) == late


def test_over_rows_stream_releases_in_order_across_restart(spark, tmp_path):
    inp, work = str(tmp_path / "in"), str(tmp_path / "w")
    os.makedirs(inp)
    schema = "seq bigint, id string, timestamp bigint, temperature double"

    def add(k, rows):
        df = spark.createDataFrame(rows, schema).toPandas()
        p = f"{inp}/sensor_readings-{k}.parquet"
        df.to_parquet(p, index=False)
        os.utime(p, (1_700_000_000 + k, 1_700_000_000 + k))

    add(0, [(1, "a", 105, 1.0), (2, "a", 101, 2.0)])
    add(1, [(3, "a", 104, 3.0), (4, "a", 125, 4.0)])
    first = streams.over_rows_stream(spark, inp, work_dir=work, max_files_per_trigger=1, bounded=False)
    assert [r["timestamp"] for r in first.orderBy("timestamp").collect()] == [101, 104, 105]
    add(2, [(5, "sentinel", 999, None)])
    after = streams.over_rows_stream(spark, inp, work_dir=work, max_files_per_trigger=1, bounded=False)
    rows = {r["timestamp"]: r for r in after.collect()}
    assert sorted(rows) == [101, 104, 105, 125]
    assert rows[125]["cnt"] == 3 and rows[125]["avg_temp"] == pytest.approx((3.0 + 1.0 + 4.0) / 3)
    assert rows[104]["cnt"] == 2 and rows[104]["avg_temp"] == pytest.approx(2.5)


def test_generic_runner_is_exactly_once_on_replay(spark, readings_parts, tmp_path):
    store = CarriedState(str(tmp_path / "w"), ["rows"], ["totals"])
    s = stream_table(spark, readings_parts, "sensor_readings", 1)
    run_stateful(s, steps.retract_count_avg_step(), store)
    n = read_output(spark, store, "rows", "seq bigint, is_add boolean, id string, cnt bigint, avg_temp double").count()
    run_stateful(stream_table(spark, readings_parts, "sensor_readings", 1), steps.retract_count_avg_step(), store)
    again = read_output(spark, store, "rows", "seq bigint, is_add boolean, id string, cnt bigint, avg_temp double")
    assert again.count() == n


def test_keyed_state_running_max_by_equals_batch(spark, sf0001, tmp_path):
    from rivulet.session import configure
    from rivulet.streaming.keyed import running_max_by_keyed

    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    split_table(sf0001, "sensor_readings", inp, 3, "seq")
    from rivulet.streaming.runner import run_to_files

    configure(spark)
    s = running_max_by_keyed(stream_table(spark, inp, "sensor_readings", 1))
    run_to_files(s, out, ck)
    got = spark.read.parquet(out)

    want = readings.running_max_by(spark, sf0001)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_best_so_far_rules():
    import numpy as np

    from rivulet.streaming.keyed import best_so_far

    nan = np.nan
    assert list(best_so_far(np.array([5.0, 5.0, 4.0]))) == [0, 0, 0]
    assert list(best_so_far(np.array([nan, nan, -1.0, 3.0]))) == [0, 0, 2, 3]
    assert list(best_so_far(np.array([1.0, 9.0]), 9.0, True)) == [-1, -1]
    assert list(best_so_far(np.array([nan]), nan, True)) == [-1]


def test_over_rows_stream_single_batch_equals_batch_frames(spark, sf0001, tmp_path):
    # one micro-batch plus the final flush releases every row once, newest last
    got = streams.over_rows_stream(spark, sf0001, work_dir=str(tmp_path / "w"))
    want = readings.over_rows_count_avg(spark, sf0001)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_streams_on_odd_rows_equal_batch(spark, data_root, tmp_path):
    # nulls, redelivered rows and repeated keys, split over three arrivals
    odd = f"{data_root}/odd"
    got = _resumed(spark, streams.running_max_by_stream, odd, tmp_path / "a", "sensor_readings", "seq")
    want = readings.running_max_by(spark, odd)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))
    got = _resumed(spark, streams.retract_count_avg_stream, odd, tmp_path / "b", "sensor_readings", "seq")
    want = readings.retract_count_avg(spark, odd)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_timer_frames_release_in_order_across_restart(spark, tmp_path):
    from rivulet.session import configure
    from rivulet.streaming.keyed import over_rows_keyed
    from rivulet.streaming.runner import run_to_files

    configure(spark)
    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inp)
    schema = "seq bigint, id string, timestamp bigint, temperature double"

    def add(k, rows):
        p = f"{inp}/sensor_readings-{k}.parquet"
        spark.createDataFrame(rows, schema).toPandas().to_parquet(p, index=False)
        os.utime(p, (1_700_000_000 + k, 1_700_000_000 + k))

    def run():
        run_to_files(over_rows_keyed(stream_table(spark, inp, "sensor_readings", 1)), out, ck)
        return {r.timestamp: r for r in spark.read.parquet(out).collect()}

    add(0, [(1, "a", 105, 1.0), (2, "a", 101, 2.0)])
    add(1, [(3, "a", 104, 3.0), (4, "a", 125, 4.0)])
    assert sorted(run()) == [101, 104, 105]
    add(2, [(5, "sentinel", 999, None)])
    rows = run()
    assert sorted(rows) == [101, 104, 105, 125]
    assert rows[125].cnt == 3 and rows[125].avg_temp == pytest.approx((3.0 + 1.0 + 4.0) / 3)
    assert rows[104].cnt == 2 and rows[104].avg_temp == pytest.approx(2.5)


def test_stock_watermark_windows_follow_spark_rules(spark, tmp_path):
    # made-up arrivals: one file per micro-batch, watermark advanced per batch
    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inp)
    schema = "seq bigint, id string, timestamp bigint, temperature double"
    batches = [[101, 125], [102], [103, 122], [126]]
    seq = 0
    for k, ts in enumerate(batches):
        rows = []
        for t in ts:
            seq += 1
            rows.append((seq, "s", t, 1.0))
        p = f"{inp}/sensor_readings-{k}.parquet"
        spark.createDataFrame(rows, schema).toPandas().to_parquet(p, index=False)
        os.utime(p, (1_700_000_000 + k, 1_700_000_000 + k))
    from rivulet.streaming.runner import run_to_files

    run_to_files(streams.spark_watermark_tumble(stream_table(spark, inp, "sensor_readings", 1)), out, ck)
    got = {(r.window_end.second, r.cnt) for r in spark.read.parquet(out).collect()}
    assert got == {(50, 2)}  # window [100, 110) with 101 and 102; 103 dropped; [120, 130) still open


def test_running_word_count_of_text_files(spark, tmp_path):
    folder = tmp_path / "notes"
    folder.mkdir()
    # made-up notes in two files
    (folder / "a.txt").write_text("a b a\n\n  b\n")
    (folder / "b.txt").write_text("b a\n")
    got = sorted((r.word, r["count"]) for r in streams.running_word_count_of_files(
        spark, str(folder), work_dir=str(tmp_path / "w"), max_files_per_trigger=1).collect())
    assert got == [("", 1), ("", 2), ("", 3), ("a", 1), ("a", 2), ("a", 3),
                   ("b", 1), ("b", 2), ("b", 3)]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch):
    """Part files have names of their own; a table of similar name isn't read."""
    table = read_table(spark, sf0001, "sensor_readings")
    table.repartition(3).write.parquet(f"{scratch}/in/sensor_readings.parquet")
    table.limit(5).write.parquet(f"{scratch}/in/sensor_readings_old.parquet")
    q = (stream_table(spark, f"{scratch}/in", "sensor_readings").writeStream.format("parquet")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out"))
    q.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == table.count()
