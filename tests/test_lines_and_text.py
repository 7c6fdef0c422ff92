"""Parsing raw lines and counting words, on rows built here (odd ones
included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.plans import streams, text
from tests.fixtures import write_tables

# made-up raw lines, valid and malformed
ODD_LINES = [
    (1, "f", "a,1,2.0,z"),          # extra field: valid
    (2, "f", "a,1"),                 # too few fields
    (3, "f", "a,x,2.0"),             # non-numeric timestamp
    (4, "f", " s,\t7\r, 1.5E1 "),    # blanks around numbers: valid, id verbatim
    (5, "f", ""),                    # empty line
    (6, "f", None),                  # null message
    (7, "f", "#" + "x" * 50),        # junk
    (8, "f", "b,+5,-.5"),            # signed numbers
    (9, "f", "c,99999999999999999999,1"),  # timestamp beyond 64 bits
    (10, "f", "d,1,2.0,,"),          # trailing empty fields
    (11, "f", "e,1,NaN"),            # not a decimal
]


def test_word_count_edges(spark, tmp_path):
    # made-up notes: indentation, blank lines, CJK and trailing blanks
    notes = [(0, "d", "hello word"), (1, "d", "  Hello, word "), (2, "d", ""), (3, "d", "   "),
             (4, "d", "温度 word\tword")]
    d = write_tables(str(tmp_path / "w"), text=notes)
    got = {r.word: r["count"] for r in text.word_count(spark, d).collect()}
    assert got == {"hello": 1, "word": 2, "": 3, "Hello,": 1, "温度": 1, "word\tword": 1}
    toks = text.tokenize_words(spark, d)
    assert toks.agg(F.sum("one")).first()[0] == sum(got.values())
    assert [r.word for r in toks.where("line_no = 1").orderBy("pos").collect()] == \
        ["", "", "Hello,", "word"]


def test_running_word_count_counts_each_occurrence(spark, tmp_path):
    notes = [(0, "d", "a b a"), (1, "d", "b a")]
    d = write_tables(str(tmp_path / "r"), text=notes)
    got = sorted((r.word, r["count"]) for r in text.running_word_count_batch(spark, d).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2)]


@pytest.mark.parametrize("slices", [1, 3, 50])
def test_running_word_count_of_odd_lines_goes_on_from_earlier_counts(spark, slices):
    # a very frequent word, lines with the same number, a blank, an all-space and a null line
    rows = [(0, "a " * 25_000), (1, "a b"), (1, "a b"), (7, ""), (8, "  "), (9, None)]
    lines_ = spark.createDataFrame(rows, "line_no bigint, value string")
    before = spark.createDataFrame([("a", 4), ("z", 9)], "word string, count bigint")
    got = words.running_word_count(lines_, slices=slices, initial=before)
    assert sorted(tuple(r) for r in got.collect()) == \
        [("", 1)] + [("a", n) for n in range(5, 25_007)] + [("b", 1), ("b", 2)]
    assert words.running_word_count(lines_.limit(0), initial=before).count() == 0


def test_echo_streams_keep_lines_verbatim(spark, tmp_path):
    notes = [(0, "d", " x "), (1, "d", ""), (2, "d", " x ")]
    d = write_tables(str(tmp_path / "e"), text=notes, sensor_lines=[
        (1, "topic:sensor", "sensor_1,1,2.0"), (2, "in/a.csv", "x"), (3, "topic:sensor", None)])
    echo = {r.line_no: r.value for r in streams.text_file_echo(spark, d, work_dir=str(tmp_path / "w1")).collect()}
    assert echo == {0: " x ", 1: "", 2: " x "}
    k = {r.line_id: r.value for r in streams.kafka_text_echo(spark, d, work_dir=str(tmp_path / "w2")).collect()}
    assert k == {1: "sensor_1,1,2.0", 3: None}


def test_relay_and_jdbc_append_fail_on_malformed_and_pass_clean(spark, tmp_path):
    clean = write_tables(str(tmp_path / "c"), sensor_lines=[
        (1, "topic:sensor", "sensor_1,1,2.0"), (2, "topic:sensor", "sensor_2,1,3.0"),
        (3, "topic:sensor", "sensor_1,2,1.0E7")])
    relay = {r.line_id: r.value for r in streams.kafka_csv_filter_relay(
        spark, clean, work_dir=str(tmp_path / "w1")).collect()}
    assert relay == {1: "sensor_1,2.0", 3: "sensor_1,1.0E7"}
    app = streams.kafka_csv_to_jdbc_append(spark, clean, work_dir=str(tmp_path / "w2"))
    assert sorted(r.temperature for r in app.collect()) == [2.0, 1.0e7]
    bad = write_tables(str(tmp_path / "b"), sensor_lines=[(1, "topic:sensor", "sensor_1,1,2.0,extra")])
    with pytest.raises(Exception):
        streams.kafka_csv_filter_relay(spark, bad, work_dir=str(tmp_path / "w3"))
    nulls = write_tables(str(tmp_path / "n"), sensor_lines=[(1, "topic:sensor", "sensor_1,1,")])
    with pytest.raises(Exception):
        streams.kafka_csv_to_jdbc_append(spark, nulls, work_dir=str(tmp_path / "w4"))
