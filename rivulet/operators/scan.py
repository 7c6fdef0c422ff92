"""Skew-safe running (prefix) aggregates per key, in two phases.

A running aggregate ``agg(v) OVER (PARTITION BY key ORDER BY seq ROWS
UNBOUNDED PRECEDING)`` puts every row of a key into one task, so one hot key
(or a global, keyless scan) would serialise the whole input. Here the order
column is cut into ranges ("slices"); the window runs per (key, slice), every
(key, slice) total is folded into an offset for the slices after it, and the
offsets are joined back. Work per task is bounded by the slice size instead of
by the size of the largest key.

Only associative aggregates qualify: sums (with SQL null semantics) and maxima
(any orderable type, structs included, so a "best record" is a max of
``struct(rank..., record...)``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
KEY = "_key"


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: ``kind`` is ``"sum"`` or ``"max"``.

    ``inclusive`` names the output column covering rows up to and including
    the current one; ``exclusive`` (optional) names the one covering only the
    rows before it.
    """

    kind: str
    value: Column
    inclusive: str | None = None
    exclusive: str | None = None


def default_slices(df: DataFrame) -> int:
    """Four slices per shuffle partition: enough to spread a hot key widely."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, parts * 4)


def with_slice(df: DataFrame, order_col: str, slices: int | None = None,
               width: int | None = None) -> DataFrame:
    """Add ``_slice``: equal-width ranges of the integral ``order_col``.

    Without ``width`` the range of ``order_col`` is cut into ``slices``
    pieces; its bounds come from one scalar subquery that Spark runs as part
    of the same query (nothing is computed while the plan is built).
    """
    if width is not None:
        return df.withColumn(SLICE, F.floor(F.col(order_col) / F.lit(width)).cast("long"))
    slices = slices or default_slices(df)
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    step = F.greatest(F.lit(1), F.ceil((hi - lo + 1) / F.lit(slices)))
    return df.withColumn(SLICE, F.floor((F.col(order_col) - lo) / step).cast("long"))


def _combine(kind: str, a: Column, b: Column) -> Column:
    """Fold two partial results; null means "no value" on either side."""
    if kind == "sum":
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
    if kind == "max":
        return F.greatest(a, b)
    raise ValueError(f"unknown running aggregate kind {kind!r}")


def _agg(kind: str, c: Column) -> Column:
    return F.sum(c) if kind == "sum" else F.max(c)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[RunningAgg],
    slices: int | None = None,
    width: int | None = None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (first column integral).

    ``initial`` optionally carries results from earlier input (for example the
    state of previous micro-batches): the key columns plus one column per
    aggregate, named by its ``inclusive`` name, folded in before every row.
    With no ``keys`` the scan is global and still runs in parallel.
    """
    key_col = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("k"))
    base = with_slice(df.withColumn(KEY, key_col), order[0], slices, width)
    vals = {f"_v{i}": a.value for i, a in enumerate(aggs)}
    rows = base.withColumns(vals)

    local_w = Window.partitionBy(KEY, SLICE).orderBy(*order)
    incl_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl_w = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {}
    for i, a in enumerate(aggs):
        v = F.col(f"_v{i}")
        if a.inclusive:
            local_cols[f"_li{i}"] = _agg(a.kind, v).over(incl_w)
        if a.exclusive:
            local_cols[f"_lx{i}"] = _agg(a.kind, v).over(excl_w)
    local = rows.withColumns(local_cols)

    totals = rows.groupBy(KEY, SLICE).agg(
        *[_agg(a.kind, F.col(f"_v{i}")).alias(f"_t{i}") for i, a in enumerate(aggs)]
    )
    if initial is not None:
        init_key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("k"))
        carried = initial.select(
            init_key.alias(KEY),
            F.lit(-1).cast("long").alias(SLICE),
            *[F.col(a.inclusive).alias(f"_t{i}") for i, a in enumerate(aggs)],
        )
        totals = totals.unionByName(carried)
    before_w = Window.partitionBy(KEY).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        KEY, SLICE,
        *[_agg(a.kind, F.col(f"_t{i}")).over(before_w).alias(f"_o{i}") for i, a in enumerate(aggs)],
    )
    joined = local.join(offsets, on=[KEY, SLICE], how="left")

    out = {}
    for i, a in enumerate(aggs):
        off = F.col(f"_o{i}")
        if a.inclusive:
            out[a.inclusive] = _combine(a.kind, off, F.col(f"_li{i}"))
        if a.exclusive:
            out[a.exclusive] = _combine(a.kind, off, F.col(f"_lx{i}"))
    helper = [KEY, SLICE, *vals, *local_cols, *[f"_o{i}" for i in range(len(aggs))]]
    return joined.withColumns(out).drop(*helper)


def key_totals(df: DataFrame, keys: list[str], aggs: list[RunningAgg],
               initial: DataFrame | None = None) -> DataFrame:
    """Final value of each running aggregate per key (the state to carry on).

    Uses plain grouped aggregation, so partial aggregation runs map-side.
    """
    part = df.groupBy(*keys).agg(
        *[_agg(a.kind, a.value).alias(a.inclusive) for a in aggs]
    )
    if initial is None:
        return part
    carried = initial.select(*keys, *[a.inclusive for a in aggs])
    if not keys:
        untouched, touched = carried.limit(0), carried
    else:
        # only keys present in this input change; the rest of the carried
        # state passes through an anti join, without a shuffle
        from rivulet.operators.merge import split_by_keys

        untouched, touched = split_by_keys(carried, part, keys)
    merged = part.unionByName(touched).groupBy(*keys).agg(
        *[_agg(a.kind, F.col(a.inclusive)).alias(a.inclusive) for a in aggs]
    )
    return untouched.unionByName(merged)
