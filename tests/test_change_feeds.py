"""Taking over tables, the change log's own source, whole transactions, changing highest
values and periods of activity, on small made-up rows."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators import cdc
from rivulet.operators.highest import _stretches, changes_of_highest, highest_over_time
from rivulet.operators.periods import activity_periods, register_activity_periods
from rivulet.schemas import CHANGE_LOG


# ---- taking over a table ----------------------------------------------------

def live_table(seed: int) -> tuple[list[tuple], list[dict]]:
    """Changes ``(position, key, value or None)`` and the table after each position."""
    draw, changes, states = random.Random(seed), [], [{}]
    for position in range(1, 200):
        key = draw.randrange(100)
        value = None if draw.random() < 0.2 else draw.randrange(1000)
        changes.append((position, key, value))
        states.append({**states[-1], key: value})
    return changes, states


# ---- the change log's own source --------------------------------------------

def messages(spark, count: int, first: int = 0):
    rows = [("a.b.c", i % 2, i * 3, None if i % 5 == 0 else f"k{i}", None if i % 7 == 0 else f"v{i}") for i in range(first, first + count)]
    rows += rows[:3] + [("x/y z", 0, first + i, "k", "v") for i in range(4)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    return df.withColumn("timestamp", F.timestamp_seconds(F.col("offset"))).select(*CHANGE_LOG.names)


# ---- whole transactions -----------------------------------------------------

def change(offset: int, txn: str | None, partition: int = 0) -> tuple:
    return "plant.factory.tag", partition, offset, json.dumps({"op": "c", "transaction": txn and {"id": txn, "total_order": offset}})


def end(offset: int, txn: str, count: int) -> tuple:
    return "plant.transaction", 0, offset, json.dumps({"status": "END", "id": txn, "event_count": count})


# ---- highest values of rows that come and go ----------------------------------

@pytest.mark.parametrize("slices", [1, 7])
def test_highest_value_falls_back(spark, slices):
    draw = random.Random(slices)
    spans = []
    for _ in range(300):
        since = draw.randrange(60)
        until = draw.choice([None, since + draw.randint(1, 30)])
        spans.append((draw.choice(["a", "b", None]), draw.choice([None, *map(float, range(9))]), (since,), until and (until,)))
    df = spark.createDataFrame(spans, "site string, value double, since struct<p: long>, until struct<p: long>")
    got = highest_over_time(df, ["site"], F.col("since.p"), F.col("until.p"), slices)
    want = []
    for site in ("a", "b", None):
        before = None
        for at in range(100):
            now = max((v for s, v, a, b in spans if s == site and v is not None and a[0] <= at and (b is None or b[0] > at)), default=None)
            want += [(site, at, add, v) for add, v in ((False, before), (True, now)) if v is not None and now != before]
            before = now
    assert sorted(map(str, ((r.site, r.at.p, r.is_add, r.value) for r in got.collect()))) == sorted(map(str, want))


def test_spans_share_few_stretches_of_slices(spark):
    slices = 40
    spans = spark.createDataFrame([(a, b) for a in range(1, slices + 1) for b in range(a + 1, slices + 2)], "a int, b int")
    found = spans.select("a", "b", F.inline(_stretches(F.col("a"), F.col("b"), slices))).collect()
    covered = {}
    for r in found:
        covered.setdefault((r.a, r.b), []).extend(range(r.at, r.at + r.length))
    assert all(sorted(places) == list(range(a, b)) for (a, b), places in covered.items()) and len(covered) == slices * (slices + 1) // 2
    assert len({(r.at, r.length) for r in found}) <= 2 * (slices + 1)


def test_withdrawals_come_first():
    assert [*changes_of_highest([((1,), (3,), 5.0), ((2,), None, 4.0), (None, (2,), 4.0)])] == [
        ((1,), False, 4.0), ((1,), True, 5.0), ((3,), False, 5.0), ((3,), True, 4.0)]


# ---- periods of activity ------------------------------------------------------

def test_activity_periods_from_sql_and_from_python(spark):
    rows = [("a", 1, 1, 2.0), ("a", 61, 1, None), ("a", 122, 1, 3.0), ("b", 5, 1, None), (None, 7, 1, 1.0), ("b", None, 1, 1.0), ("a", 61, 1, 4.0)]
    table = spark.createDataFrame(rows, "who string, at long, n int, v double")
    want = {("a", 1, 61, 3, 6.0), ("a", 122, 122, 1, 3.0), ("b", 5, 5, 1, None), (None, 7, 7, 1, 1.0)}
    found = activity_periods(table.asTable(), F.lit("who"), F.lit("at"), F.lit(60))
    assert {tuple(r) for r in found.collect()} == want and found.columns == ["who", "started", "ended", "n", "v"]
    register_activity_periods(spark)
    table.createOrReplaceTempView("seen")
    assert {tuple(r) for r in spark.sql("SELECT * FROM activity_periods(TABLE(seen), 'who', 'at', 60)").collect()} == want
    with pytest.raises(Exception, match="no column"):
        activity_periods(table.asTable(), F.lit("x"), F.lit("at"), F.lit(60)).collect()


def test_a_row_can_stand_for_several_readings(spark):
    table = spark.createDataFrame([("a", 0, 50, 3), ("a", 110, 110, 1), ("a", 171, 175, 2)], "who string, at long, til long, n int")
    found = activity_periods(table.asTable(), F.lit("who"), F.lit("at"), F.lit(60), F.lit("til"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", 0, 110, 4), ("a", 171, 175, 2)]


# ---- definitions in force -------------------------------------------------------

def test_changes_are_read_with_the_definition_of_their_time(spark):
    def record(line: int, pos: int, kind: str, *columns: str) -> tuple:
        table = {"columns": [{"name": c, "typeName": "INT"} for c in columns]}
        return line, json.dumps({"position": {"file": "f.1", "pos": pos}, "tableChanges": [{"type": kind, "id": '"d"."t"', "table": table}]})

    history = spark.createDataFrame([record(1, 5, "CREATE", "x"), record(2, 5, "ALTER", "a"), record(3, 9, "ALTER", "a", "b"), record(4, 20, "DROP")], "line_no long, record string")
    def message(pos: int) -> str:
        image = '{"a":1.50,"b":"x \\"1\\", 2","c":true}'
        source = f'"source":{{"db":"d","table":"t","file":"f.1","pos":{pos}}}'
        return f'{{"payload":{{"before":null,"after":{image},{source}}}}}' if pos == 9 else f'{{"before":null,"after":{image},{source}}}'

    events = spark.createDataFrame([("t", 0, pos, message(pos)) for pos in (4, 5, 8, 9, 20)], "topic string, partition int, offset long, value string")
    got = {(r.offset, r.column_name, r.before_value, r.after_value) for r in cdc.columns_at_change(events, history).collect()}
    assert got == {(5, "a", None, "1.50"), (8, "a", None, "1.50"), (9, "a", None, "1.50"), (9, "b", None, 'x "1", 2')}
