"""Intermediate tables on storage that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import new_work_dir

#: Bits that tell which rows are asked for.
PLACES = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a file read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling its session to hand texts to Python workers in small batches.

    A worker holds several copies of a batch, and Spark's own batches take 64 MB.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return df


def with_likely(df: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """``df`` with ``likely``: true where ``asked`` has the row's ``key``, and in a few other rows.

    Each asked row sets one of ``PLACES`` bits. The bits are at most a table of a
    64th as many rows, so it can go to all tasks however many rows are asked for, and
    only the rows that it lets through need to be moved.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    bits = asked.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    held = df.withColumn("place", place).join(F.broadcast(bits), F.shiftright("place", 6) == F.col("word"), "left")
    return held.select(*df.columns, F.expr("coalesce(getbit(bits, cast(place % 64 as int)) = 1, false)").alias("likely"))


def hidden(df: DataFrame, *names: str) -> list[str]:
    """Helper column names that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while f"_{name}".lower() in taken:
            name = f"_{name}"
        out.append(f"_{name}")
    return out
