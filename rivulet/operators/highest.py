"""The highest value per key over a table whose rows come and go.

A running maximum can't take a value back. Here every row counts from the position where
it appears to the one where it is changed or deleted, so when the highest value goes, the
next one below takes its place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import default_slices


def changes_of_highest(spans: list[tuple]) -> Iterator[tuple]:
    """``(position, is_add, value)`` whenever the highest value changes.

    ``spans`` are ``(since, until, value)``. A null ``since`` lies before the first
    position, a null ``until`` after the last. What happens at one position counts together.
    """
    moves: dict[tuple, list] = {}
    for since, until, value in spans:
        moves.setdefault(since, []).append((value, 1))
        if until is not None:
            moves.setdefault(until, []).append((value, -1))
    heap, held, result = [], Counter(), None
    for position in sorted(moves, key=lambda p: (p is not None, p)):
        for value, times in moves[position]:
            held[value] += times
            if times > 0:
                heappush(heap, -value)
        while heap and held[-heap[0]] <= 0:
            heappop(heap)
        new = -heap[0] if heap else None
        if position is not None and new != result:
            yield from ((position, add, value) for add, value in ((False, result), (True, new)) if value is not None)
        result = new


def _stretches(first: Column, end: Column, slices: int) -> Column:
    """Stretches (``at``, ``length``) that make up the slices from ``first`` to before ``end``.

    Lengths are powers of two, and a stretch starts at a multiple of its length. So there
    are few different stretches, however many spans there are.
    """
    found = []
    for level in range((slices + 1).bit_length()):
        length = 1 << level
        left, right = F.shiftright(first + (length - 1), level), F.shiftright(end, level)
        for at, odd in ((left, left), (right - 1, right)):
            found.append(F.when((left < right) & (odd % 2 == 1), F.struct((at * length).alias("at"), F.lit(length).alias("length"))))
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def _bounds_below(at: Column, slices: int) -> Column:
    """How many of the sorted ``_bounds`` are below ``at``, by halving."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(slices.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.try_element_at("_bounds", n + step) < at, n + step).otherwise(n))


def highest_over_time(spans: DataFrame, keys: list[str], start: Column, end: Column, slices: int | None = None) -> DataFrame:
    """``keys``, ``at``, ``is_add`` and ``value``: a retract stream of the highest values.

    ``spans`` has ``keys``, a number ``value`` (nulls are skipped), and the orderable structs
    ``since`` and ``until`` (null: still there); ``start`` and ``end`` give numbers in the
    same order. The positions are cut into slices with about as many changes each. Of the
    spans that reach beyond a slice, only the highest per position matters there, so a key
    with very many rows and changes is spread over tasks.
    """
    slices = slices or default_slices(spans)
    known = spans.where("value is not null").withColumns({"_start": start, "_end": F.when(F.col("until").isNotNull(), end)})
    shares = F.array(*[F.lit((i + 1) / slices) for i in range(slices)])
    bounds = known.agg(F.percentile_approx("_start", shares, F.lit(20 * slices)).alias("b")).select("b").scalar()
    slice_of = lambda at: _bounds_below(at, slices)
    known = known.withColumn("_bounds", bounds).withColumns({"_first": slice_of(F.col("_start")), "_last": F.coalesce(F.when(F.col("_end").isNotNull(), slice_of(F.col("_end"))), F.lit(slices + 1))})

    first = known.select(*keys, F.col("_first").alias("_slice"), "since", F.when(F.col("_last") == F.col("_first"), F.col("until")).alias("until"), "value")
    last = known.where("_last > _first and until is not null").select(
        *keys, F.col("_last").alias("_slice"), F.lit(None).cast(spans.schema["since"].dataType).alias("since"), "until", "value")
    across = known.where("_last > _first + 1").groupBy(*keys, "_first", "_last").agg(F.max("value").alias("value")).select(
        *keys, F.inline(_stretches(F.col("_first") + 1, F.col("_last"), slices)), "value")
    across = across.groupBy(*keys, "at", "length").agg(F.max("value").alias("value")).select(
        *keys, F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("_slice"),
        *[F.lit(None).cast(spans.schema["since"].dataType).alias(c) for c in ("since", "until")], "value")
    cut = first.unionByName(last).unionByName(across).groupBy(*keys, "_slice", "since", "until").agg(F.max("value").alias("value"))

    at = spans.schema["since"].dataType
    kinds = ", ".join([*(f"`{k}` {spans.schema[k].dataType.simpleString()}" for k in keys), f"at {at.simpleString()}", "is_add boolean", "value double"])

    def sweep(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        place = lambda p: None if p is None else tuple(p[f] for f in at.names)
        found = changes_of_highest([(place(s), place(u), v) for s, u, v in zip(rows["since"], rows["until"], rows["value"], strict=True)])
        out = [(*key[:-1], dict(zip(at.names, position, strict=True)), add, value) for position, add, value in found]
        return pd.DataFrame(out, columns=[*keys, "at", "is_add", "value"])

    return cut.groupBy(*keys, "_slice").applyInPandas(sweep, kinds)
