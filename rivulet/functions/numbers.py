"""Integer narrowing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648


def int32(col) -> Column:
    """Keep the low 32 bits of a 64-bit integer, as a signed int."""
    c = F.col(col) if isinstance(col, str) else col
    low = F.pmod(c.cast("bigint"), F.lit(TWO_32))
    return F.when(low >= TWO_31, low - TWO_32).otherwise(low).cast("int")


def int32_remainder(col, divisor: int = 2) -> Column:
    """Narrow to 32 bits, then take the remainder with the dividend's sign.

    ``-3 -> -1`` and ``2147483649 -> -1`` for divisor 2 (``%`` is not ``pmod``).
    """
    return (int32(col) % F.lit(divisor)).cast("int")
