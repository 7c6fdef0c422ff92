"""String helpers with the exact semantics the sensor and text jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(col, pattern: str) -> Column:
    """Regex split that drops trailing empty tokens.

    Leading and inner empty tokens are kept, ``""`` gives ``[""]``, a string of
    separators only gives ``[]`` and null gives null. Spark's ``split`` keeps
    trailing empty tokens, so the result is sliced up to the last non-empty one.
    """
    c = _col(col)
    parts = F.split(c, pattern, -1)
    last = F.array_max(
        F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(0))
    )
    return F.when(c == F.lit(""), F.array(F.lit(""))).otherwise(F.slice(parts, 1, last))


def utf16_length(col) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts two."""
    c = _col(col)
    return F.shiftright(F.octet_length(F.encode(c, "UTF-16BE")), 1).cast("int")


def starts_with(col, prefix: str) -> Column:
    """Literal, case-sensitive prefix test (``_`` and ``%`` are plain text)."""
    return _col(col).startswith(F.lit(prefix))


def trim_blanks(col) -> Column:
    """Strip characters up to U+0020 (blanks, tabs, CR, LF) from both ends."""
    return F.regexp_replace(_col(col), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def string_hash_code(col, factor: int = 1) -> Column:
    """Base-31 hash over UTF-16 code units, times ``factor``, as a signed int.

    h = sum(u_i * 31^(n-i)) wrapped to 32 bits; the product with ``factor`` is
    wrapped again. The empty string gives 0 and null gives null. The string is
    folded character by character in BIGINT modulo 2^32; a character outside
    the Basic Multilingual Plane contributes its two surrogate units.
    """
    c = _col(col)

    def step(acc, ch):
        cp = F.ascii(ch).cast("bigint")
        off = cp - 65536
        high = F.lit(0xD800) + F.shiftright(off, 10)
        low = F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))
        bmp = F.pmod(acc * 31 + cp, F.lit(TWO_32))
        pair = F.pmod(F.pmod(acc * 31 + high, F.lit(TWO_32)) * 31 + low, F.lit(TWO_32))
        return F.when(cp < 65536, bmp).otherwise(pair)

    h = F.when(c == F.lit(""), F.lit(0).cast("bigint")).otherwise(
        F.aggregate(F.split(c, ""), F.lit(0).cast("bigint"), step))
    scaled = F.pmod(h * F.lit(factor).cast("bigint"), F.lit(TWO_32))
    return F.when(scaled >= TWO_31, scaled - TWO_32).otherwise(scaled).cast("int")


def double_text(col) -> Column:
    """Shortest round-trip decimal text of a double, with at least one digit
    after the point and exponent form outside [0.001, 10^7): 36.0, 1.0E7."""
    return _col(col).cast("string")


def reading_text(id_col="id", ts_col="timestamp", temp_col="temperature") -> Column:
    """Record text ``SensorReading{id='..', timestamp=.., temperature=..}``.

    A null field prints as ``null``.
    """
    null = F.lit("null")
    return F.concat(
        F.lit("SensorReading{id='"),
        F.coalesce(_col(id_col), null),
        F.lit("', timestamp="),
        F.coalesce(_col(ts_col).cast("string"), null),
        F.lit(", temperature="),
        F.coalesce(double_text(temp_col), null),
        F.lit("}"),
    )
