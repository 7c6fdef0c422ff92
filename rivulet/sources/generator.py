"""Random-walk sensor readings generated in parallel.

Each of ``keys`` sensors starts at 60 + 20*N(0,1) and adds N(0,1) every tick.
Noise comes from a hash of (seed, sensor, tick) through Box-Muller, so a row's
value does not depend on partitioning or on which task computes it. The walk
itself is a running sum per sensor over ticks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

TWO_53 = float(2 ** 53)


def _uniform(seed: int, *cols) -> Column:
    """Deterministic uniform value in (0, 1) from a hash of the inputs."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / TWO_53


def gaussian(seed: int, *cols) -> Column:
    """Standard normal noise via Box-Muller over two hashed uniforms."""
    u1 = _uniform(seed, F.lit(1), *cols)
    u2 = _uniform(seed, F.lit(2), *cols)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def random_walk(
    spark: SparkSession,
    keys: int = 10,
    ticks: int = 100,
    start_ms: int = 0,
    tick_ms: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """``keys * ticks`` readings: id ``sensor_<n>``, timestamp in ms, temperature.

    The first emitted value already includes one step. The running sum is a
    window per sensor; each sensor's walk is independent, so the work spreads
    over as many tasks as there are sensors.
    """
    base = spark.range(keys * ticks).select(
        (F.col("id") % keys + 1).alias("n"), (F.col("id") / keys).cast("long").alias("tick")
    )
    step = gaussian(seed, F.col("n"), F.col("tick"))
    start = 60.0 + 20.0 * gaussian(seed + 1, F.col("n"))
    walk = Window.partitionBy("n").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    return base.select(
        F.concat(F.lit("sensor_"), F.col("n").cast("string")).alias("id"),
        (F.lit(start_ms) + F.col("tick") * tick_ms).alias("timestamp"),
        (start + F.sum(step).over(walk)).alias("temperature"),
    )
