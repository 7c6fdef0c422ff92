"""File sinks for declared tables: rows are matched to the table's columns
by position, checked for arity and type, and written as headerless CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CSV_WRITE = {"header": "false", "escape": '"', "nullValue": ""}

# Numeric widenings accepted when inserting by position.
WIDENS = {
    ("int", "bigint"), ("int", "double"), ("bigint", "double"), ("float", "double"),
    ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "int"), ("tinyint", "bigint"),
}


def insert_by_position(df: DataFrame, sink: T.StructType) -> DataFrame:
    """Rename and cast ``df`` to the sink's columns by position, failing
    before anything is written when the arity differs or a type cannot be
    inserted."""
    if len(df.columns) != len(sink.fields):
        raise ValueError(f"sink has {len(sink.fields)} columns, query has {len(df.columns)}")
    cols = []
    for src, dst in zip(df.schema.fields, sink.fields):
        a, b = src.dataType.simpleString(), dst.dataType.simpleString()
        if a != b and (a, b) not in WIDENS:
            raise TypeError(f"cannot insert {src.name} {a} into {dst.name} {b}")
        cols.append(df[src.name].cast(dst.dataType).alias(dst.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write headerless CSV files into the folder ``path`` (empty field for
    null). A folder that exists already is an error unless ``mode`` allows it."""
    df.write.mode(mode).options(**CSV_WRITE).csv(path)
