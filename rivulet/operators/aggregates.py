"""Keyed aggregates over readings: grouped, running, and retracting.

Running results follow arrival order, given by an explicit order column
(``seq``), never by the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import int32_remainder
from rivulet.operators.scan import RunningAgg, running

RECORD = ["seq", "id", "timestamp", "temperature"]


def group_count_avg(df: DataFrame, key: str = "id", value: str = "temperature") -> DataFrame:
    """Rows and mean of non-null values per key (partial aggregation map-side)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp")
    )


GROUP_COUNT_AVG_SQL = """
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM {view}
GROUP BY id
"""


def group_count_avg_sql(spark, view: str) -> DataFrame:
    """The same aggregate in SQL over a named view."""
    return spark.sql(GROUP_COUNT_AVG_SQL.format(view=view))


def best_record(value: str = "temperature", order: str = "seq", key: str = "id",
                record: list[str] | None = None):
    """The value maximised by a running "max by": highest value first, then
    the earliest row, then the rest of the record.

    Nulls rank below every number; among nulls the earliest row wins. The
    struct is flat and holds only what the key and the rank do not already
    give, so comparing two candidates stays cheap.
    """
    record = record or RECORD
    v = F.col(value)
    rest = [c for c in record if c not in (key, value, order)]
    return F.struct(
        v.isNotNull().cast("int").alias("has"),
        v.alias("v"),
        (-F.col(order)).alias("neg_order"),
        *[F.col(c).alias("r_" + c) for c in rest],
    )


def best_columns(best: str, value: str = "temperature", order: str = "seq", key: str = "id",
                 record: list[str] | None = None):
    """The record columns recovered from a :func:`best_record` struct."""
    record = record or RECORD
    cols = []
    for c in record:
        if c == key:
            cols.append(F.col(key))
        elif c == value:
            cols.append(F.col(f"{best}.v").alias(c))
        elif c == order:
            cols.append((-F.col(f"{best}.neg_order")).alias(c))
        else:
            cols.append(F.col(f"{best}.r_{c}").alias(c))
    return cols


def running_max_by(df: DataFrame, key: str = "id", order: str = "seq",
                   value: str = "temperature", record: list[str] | None = None,
                   slices: int | None = None, initial: DataFrame | None = None) -> DataFrame:
    """For every row, the whole record with the key's highest value so far.

    Output: ``in_seq`` (the row's own order value) and the best record's
    columns. ``initial`` carries a ``best`` struct per key from earlier input.
    """
    record = record or RECORD
    best = best_record(value, order, key, record)
    out = running(
        df, [key], [order], [RunningAgg("max", best, inclusive="best")],
        slices=slices, initial=initial,
    )
    return out.select(F.col(order).alias("in_" + order),
                      *best_columns("best", value, order, key, record))


def running_sum(df: DataFrame, key: str = "id", order: str = "seq",
                value: str = "temperature", slices: int | None = None,
                initial: DataFrame | None = None, out: str = "running_sum") -> DataFrame:
    """Running sum of non-null values per key; null while all are null."""
    res = running(df, [key], [order], [RunningAgg("sum", F.col(value), inclusive=out)],
                  slices=slices, initial=initial)
    return res.select(order, key, out)


def parity_running_sum(df: DataFrame, value: str = "timestamp", order: str = "seq",
                       slices: int | None = None, initial: DataFrame | None = None) -> DataFrame:
    """Key each value by its 32-bit remainder mod 2 and emit the running sum.

    Only two or three keys exist, so the two-phase scan is what keeps this
    parallel: each key is cut into order ranges processed independently.
    """
    keyed = df.select(order, int32_remainder(F.col(value), 2).alias("parity"),
                      F.col(value).cast("bigint").alias("_value"))
    res = running(keyed, ["parity"], [order],
                  [RunningAgg("sum", F.col("_value"), inclusive="running_sum")],
                  slices=slices, initial=initial)
    return res.select(order, "parity", F.col("running_sum").cast("bigint").alias("running_sum"))


COUNT_AVG_PARTS = ["n_rows", "n_vals", "sum_vals"]


def count_avg_aggs(value: str) -> list[RunningAgg]:
    v = F.col(value)
    return [
        RunningAgg("sum", F.lit(1).cast("bigint"), "n_rows", "n_rows_before"),
        RunningAgg("sum", v.isNotNull().cast("bigint"), "n_vals", "n_vals_before"),
        RunningAgg("sum", v, "sum_vals", "sum_vals_before"),
    ]


def retract_count_avg(df: DataFrame, key: str = "id", order: str = "seq",
                      value: str = "temperature", slices: int | None = None,
                      initial: DataFrame | None = None) -> DataFrame:
    """Per-key count and mean as a retract stream.

    A key's first row emits ``(true, result)``; each later row emits
    ``(false, previous result)`` then ``(true, new result)``. Both halves come
    from one pass: the previous result is the running aggregate over the rows
    strictly before the current one. ``initial`` carries ``n_rows``,
    ``n_vals`` and ``sum_vals`` per key from earlier input.
    """
    res = running(df, [key], [order], count_avg_aggs(value), slices=slices, initial=initial)

    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    withdraw = F.struct(
        F.lit(False).alias("is_add"), F.col("n_rows_before").alias("cnt"),
        mean("sum_vals_before", "n_vals_before").alias("avg_temp"))
    add = F.struct(
        F.lit(True).alias("is_add"), F.col("n_rows").alias("cnt"),
        mean("sum_vals", "n_vals").alias("avg_temp"))
    pair = F.when(F.coalesce(F.col("n_rows_before"), F.lit(0)) > 0, F.array(withdraw, add)) \
        .otherwise(F.array(add))
    return res.select(order, key, F.inline(pair)).select(
        order, "is_add", key, F.col("cnt").cast("bigint").alias("cnt"), "avg_temp")
