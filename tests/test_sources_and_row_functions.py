"""The parallel reading generator and user row functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.row_functions import apply_row_functions, example_functions, map_partitions_python
from rivulet.sources import random_walk
from tests.fixtures import lines


def test_random_walk_is_deterministic_and_partition_independent(spark):
    a = random_walk(spark, keys=5, ticks=40, start_ms=1000, seed=7)
    b = random_walk(spark, keys=5, ticks=40, start_ms=1000, seed=7).repartition(3)
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb and len(ra) == 200
    assert {r.id for r in a.select("id").distinct().collect()} == {f"sensor_{i}" for i in range(1, 6)}
    steps = a.withColumn("d", F.col("temperature") - F.lag("temperature").over(
        Window.partitionBy("id").orderBy("timestamp"))).where("d IS NOT NULL")
    sd = steps.agg(F.stddev("d")).first()[0]
    assert 0.7 < sd < 1.3  # unit-variance steps


def test_row_functions_keep_keys_together(spark):
    df = spark.createDataFrame(lines() + [(8, "f", "bad")], "line_id bigint, source string, value string")
    out = apply_row_functions(df, partitions=3, **example_functions())
    assert out.select("line_id").distinct().count() == 7  # the bad line is filtered out
    assert out.where("line_id = 1").count() == 3           # three fields
    first = out.where("line_id = 1 AND item_pos = 0").first()
    assert first.key == "sensor_1" and first.mapped.temperature == 35.8
    placed = out.select("key", F.spark_partition_id().alias("p")).distinct().groupBy("key").count()
    assert placed.where("count > 1").count() == 0


def test_python_row_function_over_arrow_batches(spark):
    df = spark.createDataFrame(lines(), "line_id bigint, source string, value string")

    def upper(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line_id": pdf["line_id"], "value": pdf["value"].str.upper()})

    out = map_partitions_python(df, upper, "line_id bigint, value string")
    assert out.where("line_id = 1").first().value == "SENSOR_1,1547718199,35.8"


def test_inline_sources_keep_duplicates_and_order(spark):
    from rivulet.operators.aggregates import parity_running_sum
    from rivulet.sources import collection, elements

    four = collection(spark, [("sensor_1", 1547718201, 1.1)] * 4,
                      "id string, timestamp bigint, temperature double")
    assert four.count() == 4 and [r.seq for r in four.orderBy("seq").collect()] == [1, 2, 3, 4]
    assert elements(spark, range(1, 11), "int").count() == 10
    nums = elements(spark, [1, 34, 4, 657, 23])
    got = parity_running_sum(nums, value="value").orderBy("seq")
    assert [r.running_sum for r in got.collect()] == [1, 34, 38, 658, 681]
