"""Physical plans keep the properties that matter at scale: filters and
column pruning reach the scan, aggregations combine before shuffling, and no
running aggregate gathers a whole key (or the whole input) in one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rivulet.plans import cdc, readings, text


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_filter_and_projection_reach_the_scan(spark, sf001):
    p = plan_of(readings.select_sensor_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_1)]" in p
    assert "ReadSchema: struct<seq:bigint,id:string,temperature:double>" in p


def test_word_count_combines_before_the_shuffle(spark, sf001):
    p = plan_of(text.word_count(spark, sf001))
    assert "partial_count" in p
    assert "ReadSchema: struct<value:string>" in p


def test_running_word_count_adds_up_tokens_before_the_shuffle(spark, sf001):
    above = plan_of(text.running_word_count_batch(spark, sf001)).split("posexplode")[:-1]
    assert above
    for block in above:
        assert "partial_sum" in block.split("Exchange hashpartitioning")[-1]


def test_mean_in_sql_combines_before_the_shuffle(spark, sf001):
    p = plan_of(readings.avg_temp_udaf_sql(spark, sf001))
    assert "partial_avg" in p and "InPandas" not in p and "Python" not in p


def test_running_window_is_split_by_order_range(spark, sf001):
    p = plan_of(readings.running_max_by(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", p)
    # rows are windowed per (key, order range); only the per-range totals
    # are windowed per key
    assert any("_key" in w and "_slice" in w for w in windows)
    assert not re.search(r"Exchange hashpartitioning\(id#\d+, \d+\)", p)


def test_frames_shuffle_the_rows_once(spark, sf001):
    df = readings.over_rows_count_avg(spark, sf001)
    df.collect()
    final = plan_of(df).split("\n+- == Initial Plan ==")[0]
    # both passes over the rows read one shuffle, and the join keeps its partitioning
    assert "ReusedExchange" in final
    assert len(re.findall(r"FileScan parquet \[seq", final)) == 1


def test_global_watermark_scan_has_no_single_partition_pass_over_rows(spark, sf001):
    p = plan_of(readings.late_rows(spark, sf001))
    # the only single-partition exchange carries one row per order range
    for block in p.split("Exchange SinglePartition")[1:]:
        assert "partial_max" in block.split("Exchange")[0] or "HashAggregate" in block.split("Exchange")[0]


def test_last_rows_per_key_are_cut_before_the_shuffle(spark, sf001):
    from rivulet.streaming.steps import top_rows

    p = plan_of(top_rows(spark.read.parquet(f"{sf001}/sensor_readings.parquet"), "id", ["timestamp", "seq"], 2))
    assert "Join" not in p and "WindowGroupLimit" in p.split("Exchange")[-1]
    rows = spark.createDataFrame([(1, "a", 5), (2, "a", 5), (2, "a", 5), (3, "a", 4), (4, "b", 1)], "seq long, id string, timestamp long")
    assert sorted(tuple(r) for r in top_rows(rows, "id", ["timestamp", "seq"], 2).collect()) == [(1, "a", 5), (2, "a", 5), (4, "b", 1)]


def test_change_filters_reach_the_scan(spark, sf001):
    p = plan_of(cdc.cdc_typed_changelog(spark, sf001))
    assert "EqualTo(topic,plant.factory.tag)" in p


def test_each_change_message_is_parsed_once(spark, sf001):
    from rivulet.streaming.steps import whole_transactions_step

    batch = spark.read.parquet(f"{sf001}/change_log.parquet")
    outputs, states, cached = whole_transactions_step()(batch, 0, {})
    for df in (outputs["rows"], states["held"]):
        # a filter on the parsed transaction below the cache would parse the message again
        assert not re.search("Filter .*payload", plan_of(df))
    for df in cached:
        df.unpersist()


def test_topic_jobs_pass_their_connection_settings_on(spark, scratch, monkeypatch):
    from rivulet.plans import streams

    asked = []

    def read_kafka(session, brokers, topic, starting_offsets="latest", **more):
        asked.append((brokers, topic, starting_offsets, more))
        raise ConnectionError("no broker in this test")

    monkeypatch.setattr(streams, "read_kafka", read_kafka)
    settings = {"brokers": "host:9092", "group": "readers"}
    for job, more in ((streams.kafka_text_echo, {"topic": "lines", "starting_offsets": "earliest"}),
                      (streams.kafka_csv_filter_relay, {"in_topic": "lines"}), (streams.kafka_csv_to_jdbc_append, {"topic": "lines"})):
        with pytest.raises(ConnectionError):
            job(spark, scratch, f"{scratch}/w", **settings, **more)
    assert asked == [("host:9092", "lines", start, {"group": "readers"}) for start in ("earliest", "latest", "latest")]
