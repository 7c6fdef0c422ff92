"""Periods of activity: a table function over any table with a key and an order.

    SELECT * FROM activity_periods(TABLE(readings), 'id', 'timestamp', 60)

    activity_periods(readings.asTable(), lit("id"), lit("timestamp"), lit(60))

Both give, per key, the longest series of rows in which the order column rises by no more
than the gap: ``started``, ``ended``, and the sum of each other column. The function tells
Spark itself how to partition and sort the table, and what the result looks like.

A row may stand for several that lie close together. A fifth argument then names the column
with the last order value among them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn

#: The type that sums of a column have; columns of other types can't be added up.
SUMS = {T.ByteType: T.LongType(), T.ShortType: T.LongType(), T.IntegerType: T.LongType(), T.LongType: T.LongType(),
        T.FloatType: T.DoubleType(), T.DoubleType: T.DoubleType()}


class ActivityPeriods:
    """One row at a time passes through; only the sums of the present period are held."""

    @staticmethod
    def analyze(table: AnalyzeArgument, key: AnalyzeArgument, order: AnalyzeArgument, gap: AnalyzeArgument,
                last: AnalyzeArgument | None = None) -> AnalyzeResult:
        types = {f.name: f.dataType for f in table.dataType.fields}
        named = [key.value, order.value, *([last.value] if last else [])]
        for asked in named:
            if asked not in types:
                raise ValueError(f"the table has no column {asked!r}")
        summed = {n: SUMS.get(type(t)) for n, t in types.items() if n not in named}
        if None in summed.values():
            raise ValueError("columns other than the key and the order must be numbers")
        schema = T.StructType([T.StructField(key.value, types[key.value]), T.StructField("started", types[order.value]),
                               T.StructField("ended", types[order.value]), *(T.StructField(n, t) for n, t in summed.items())])
        return AnalyzeResult(schema, partitionBy=[PartitioningColumn(key.value)], orderBy=[OrderingColumn(order.value)])

    def __init__(self) -> None:
        self.period: list | None = None
        self.places: tuple[int, int, int, list[int]] | None = None

    def eval(self, row, key: str, order: str, gap: int, last: str | None = None):
        if not self.places:  # looked up once, since names take long to find in every row
            names = list(row.__fields__)
            self.places = names.index(key), names.index(order), names.index(last or order), [i for i, n in enumerate(names) if n not in (key, order, last)]
        key_at, order_at, last_at, others = self.places
        at, values = row[order_at], [row[i] for i in others]
        if at is None:  # a row without a time belongs to no period
            return
        if self.period and at - self.period[2] <= gap:
            self.period[2] = max(self.period[2], row[last_at])
            self.period[3:] = [a if b is None else b if a is None else a + b for a, b in zip(self.period[3:], values, strict=True)]
        else:
            if self.period:
                yield tuple(self.period)
            self.period = [row[key_at], at, row[last_at], *values]

    def terminate(self):
        if self.period:
            yield tuple(self.period)


#: For calls on DataFrames; a table is given as ``df.asTable()``.
activity_periods = udtf(ActivityPeriods)


def register_activity_periods(spark: SparkSession, name: str = "activity_periods") -> str:
    """Make the function callable from SQL."""
    spark.udtf.register(name, activity_periods)
    return name
