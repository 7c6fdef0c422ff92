"""Printing results the way a streaming job's print step does: each task
prints its own rows to its own standard output, prefixed ``label> ``.

Nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None = None, value_col: str = "value",
             label_col: str | None = None) -> DataFrame:
    """The printed text of each row: ``label> value`` or just ``value``."""
    v = F.coalesce(F.col(value_col).cast("string"), F.lit("null"))
    if label_col:
        return df.select(F.concat(F.col(label_col), F.lit("> "), v).alias("line"))
    if label:
        return df.select(F.concat(F.lit(label + "> "), v).alias("line"))
    return df.select(v.alias("line"))


def print_rows(df: DataFrame, label: str | None = None, value_col: str = "value",
               label_col: str | None = None) -> None:
    """Print every row on the executors (one line per row)."""

    def _print(rows):
        for r in rows:
            print(r["line"])

    labelled(df, label, value_col, label_col).foreachPartition(_print)


def print_stream(df: DataFrame, label: str | None = None, value_col: str = "value"):
    """Stream form: returns a ``foreachBatch`` function printing each batch."""

    def _batch(batch: DataFrame, _batch_id: int) -> None:
        print_rows(batch, label, value_col)

    return _batch
