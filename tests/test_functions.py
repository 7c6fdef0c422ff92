"""Record-level string and number semantics, on small rows built here."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import (
    double_text,
    int32_remainder,
    java_split,
    reading_text,
    string_hash_code,
    utf16_length,
)


def java_split_py(s: str, sep: str) -> list[str]:
    """Plain-Python statement of the split rule (literal separator)."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_hash_py(s: str, factor: int = 1) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("s,want", [
    ("a,b,,", ["a", "b"]), (",a", ["", "a"]), ("a,,b", ["a", "", "b"]), (",,", []),
    ("", [""]), (None, None), ("sensor_1,1547718199,35.8", ["sensor_1", "1547718199", "35.8"]),
])
def test_java_split_edges(spark, s, want):
    assert _one(spark, lambda c: java_split(c, ","), s) == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab, ", max_size=12), min_size=1, max_size=20))
def test_java_split_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["r"] for r in df.select(java_split("v", ",").alias("r")).collect()]
    assert got == [java_split_py(v, ",") for v in values]


@pytest.mark.parametrize("s,want", [("温度", 2), ("a😀", 3), ("", 0), (None, None), ("abc\r", 4)])
def test_utf16_length(spark, s, want):
    assert _one(spark, utf16_length, s) == want


@pytest.mark.parametrize("s,want", [
    ("sensor_1", -1036124876), ("sensor_6", -1036124761), ("sensor_7", -1036124738),
    ("sensor_10", -2055098980), ("", 0), ("温度", 20664603), ("a😀", 42920668), (None, None),
])
def test_hash_code_times_23(spark, s, want):
    assert _one(spark, lambda c: string_hash_code(c, 23), s) == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20), st.integers(-1000, 1000))
def test_hash_code_matches_rule(spark, values, factor):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["r"] for r in df.select(string_hash_code("v", factor).alias("r")).collect()]
    assert got == [java_hash_py(v, factor) for v in values]


@pytest.mark.parametrize("v,want", [(-3, -1), (2147483649, -1), (4, 0), (1, 1), (-4294967295, 1)])
def test_int32_remainder(spark, v, want):
    assert _one(spark, int32_remainder, v, "bigint") == want


@pytest.mark.parametrize("v,want", [(36.0, "36.0"), (37.1, "37.1"), (-999.9, "-999.9"), (1e7, "1.0E7"),
                                    (0.0005, "5.0E-4"), (0.001, "0.001"), (None, None)])
def test_double_text(spark, v, want):
    assert _one(spark, double_text, v, "double") == want


def test_reading_text(spark):
    df = spark.createDataFrame([("sensor_1", 1547718199, 35.8), (None, None, None)],
                               "id string, timestamp bigint, temperature double")
    got = [r[0] for r in df.select(reading_text()).collect()]
    assert got == ["SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}",
                   "SensorReading{id='null', timestamp=null, temperature=null}"]


def test_per_distinct_value_keeps_every_row_and_nulls(spark):
    from rivulet.operators.udfs import per_distinct_value

    df = spark.createDataFrame([(1, "sensor_1"), (2, "sensor_1"), (3, None), (4, "")], "seq bigint, id string")
    got = {r.seq: r.h for r in per_distinct_value(df, "id", {"h": string_hash_code(F.col("id"), 23)}).collect()}
    assert got == {1: -1036124876, 2: -1036124876, 3: None, 4: 0}
