"""User row functions: map, flat-map, filter and key.

Functions are given as ``Column`` builders so they compile into the plan
(code generation, no Python per row). Opaque Python logic can instead run
through :func:`map_partitions_python`, which hands Arrow batches to pandas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import java_split
from rivulet.operators.lines import reading_fields

ColumnFn = Callable[[], Column]


def apply_row_functions(
    df: DataFrame,
    map_fn: ColumnFn | None = None,
    flat_map_fn: ColumnFn | None = None,
    filter_fn: ColumnFn | None = None,
    key_fn: ColumnFn | None = None,
    id_col: str = "line_id",
    partitions: int | None = None,
) -> DataFrame:
    """Apply user functions to every record.

    ``filter_fn`` keeps records, ``map_fn`` adds ``mapped`` (one value per
    record), ``flat_map_fn`` yields ``item`` rows (zero or more per record)
    and ``key_fn`` adds ``key`` and co-locates equal keys in one partition.
    """
    out = df
    if filter_fn is not None:
        out = out.where(filter_fn())
    cols = [F.col(id_col)]
    if key_fn is not None:
        cols.append(key_fn().alias("key"))
    if map_fn is not None:
        cols.append(map_fn().alias("mapped"))
    if flat_map_fn is not None:
        out = out.select(*cols, F.posexplode(flat_map_fn()).alias("item_pos", "item"))
    else:
        out = out.select(*cols)
    if key_fn is not None:
        out = out.repartition(partitions, "key") if partitions else out.repartition("key")
    return out


def example_functions(value: str = "value") -> dict:
    """Record functions over raw sensor lines: parse (map), comma fields
    (flat-map), lines that parse (filter) and the sensor id (key)."""

    def parsed():
        fields, ts, temp, valid = reading_fields(F.col(value))
        return F.struct(F.element_at(fields, 1).alias("id"), ts.alias("timestamp"),
                        temp.alias("temperature"), valid.alias("valid"))

    return {
        "map_fn": parsed,
        "flat_map_fn": lambda: java_split(F.col(value), ","),
        "filter_fn": lambda: reading_fields(F.col(value))[3],
        "key_fn": lambda: F.element_at(java_split(F.col(value), ","), 1),
    }


def map_partitions_python(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                          schema: str) -> DataFrame:
    """Run arbitrary pandas code over Arrow batches of each partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)
