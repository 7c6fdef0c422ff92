"""Properties on generated readings (made up by hypothesis): running results
equal a plain-Python brute force whatever the order ranges, a retract stream
folds back to the plain aggregate, and repartitioning changes nothing."""

from __future__ import annotations

import functools
import operator

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import aggregates, windows

SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"

readings_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "B", "a "]), st.integers(0, 60),
              st.one_of(st.none(), st.sampled_from([1.5, -2.0, 3.25, 3.25, 0.0, -999.9]))),
    min_size=1, max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def _df(spark, rows):
    return spark.createDataFrame([(i * 3 + 1, k, t, v) for i, (k, t, v) in enumerate(rows)], SCHEMA)


def _best_py(rows):
    out, best = {}, {}
    for i, (k, t, v) in enumerate(rows):
        seq = i * 3 + 1
        b = best.get(k)
        if b is None or (v is not None and (b[2] is None or v > b[2])):
            best[k] = (seq, t, v)
        out[seq] = best[k][0]
    return out


@SETTINGS
@given(readings_lists, st.sampled_from([1, 2, 5, 50]))
def test_running_max_by_equals_brute_force(spark, rows, slices):
    got = aggregates.running_max_by(_df(spark, rows), slices=slices)
    assert {r.in_seq: r.seq for r in got.collect()} == _best_py(rows)


@SETTINGS
@given(readings_lists, st.sampled_from([1, 3, 50]))
def test_retract_stream_folds_to_the_aggregate(spark, rows, slices):
    df = _df(spark, rows)
    rt = aggregates.retract_count_avg(df, slices=slices)
    w = F.when(F.col("is_add"), 1).otherwise(-1)
    folded = {r.id: r.n for r in rt.groupBy("id").agg(F.sum(w * F.col("cnt")).alias("n")).collect()}
    plain = {r.id: r.cnt for r in aggregates.group_count_avg(df).collect()}
    assert folded == plain
    n_keys = len({k for k, _, _ in rows})
    assert rt.count() == 2 * len(rows) - n_keys


@SETTINGS
@given(readings_lists)
def test_late_rows_equal_brute_force(spark, rows):
    got = {r.seq: (r.watermark, r.window_closed) for r in windows.late_rows(_df(spark, rows), slices=4).collect()}
    want, top = {}, None
    for i, (_k, t, _v) in enumerate(rows):
        if top is not None and t <= top - 2:
            want[i * 3 + 1] = (top - 2, (t // 10 * 10 + 10) <= top - 2)
        top = t if top is None else max(top, t)
    assert got == want


@SETTINGS
@given(readings_lists)
def test_frames_ignore_partitioning(spark, rows):
    df = _df(spark, rows)
    a = sorted(tuple(r) for r in windows.over_rows_count_avg(df, slices=3).select("seq", "cnt").collect())
    b = sorted(tuple(r) for r in windows.over_rows_count_avg(df.repartition(5), slices=50)
               .select("seq", "cnt").collect())
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 30)),
                          st.one_of(st.none(), st.sampled_from([1.5, -2.0, 0.1, 0.3]))), max_size=30),
       st.sampled_from([1, 2, 3]), st.sampled_from([1, 4, 50]))
def test_frames_of_odd_rows_equal_brute_force(spark, rows, preceding, slices):
    # null keys form one group, null times come first, null values count as rows only
    got = windows.over_rows_count_avg(_df(spark, rows), preceding, slices=slices)
    assert got.columns == ["seq", "id", "timestamp", "temperature", "cnt", "avg_temp"]
    want, seen = {}, {}
    for i, (k, t, v) in sorted(enumerate(rows), key=lambda r: (r[1][1] is not None, r[1][1] or 0, r[0])):
        frame = seen.setdefault(k, [])
        frame.append(v)
        frame = frame[-preceding - 1:]
        vals = [x for x in frame if x is not None]
        # added up one by one, oldest first: sum() would round differently
        mean = functools.reduce(operator.add, vals) / len(vals) if vals else None
        want[i * 3 + 1] = (k, t, v, len(frame), mean)
    assert {r.seq: tuple(r)[1:] for r in got.collect()} == want
