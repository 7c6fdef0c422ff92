"""Small literal inputs: a bounded collection of records or of scalars.

Useful for examples and tests; duplicates are kept and order is carried in
an explicit ``seq`` column (1-based), since a DataFrame has no row order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def collection(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """Records with ``schema`` plus ``seq``, their position in ``rows``."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    full = T.StructType([T.StructField("seq", T.LongType(), False), *st.fields])
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], full)


def elements(spark: SparkSession, values: Iterable, dtype: str = "bigint") -> DataFrame:
    """Scalars as ``seq, value``."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"seq bigint, value {dtype}")
