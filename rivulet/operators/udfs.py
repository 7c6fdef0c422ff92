"""User-defined scalar, table and aggregate functions, in native and Python form.

Each function exists as a native ``Column`` expression (the fast path, used
by the jobs) and is also registered by name for SQL. The Python form
(``udtf``) shows where opaque user code plugs in; it agrees with the native
form row for row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import java_split, string_hash_code, utf16_length


# ---- evaluating a function once per distinct value -------------------------

def per_distinct_value(df: DataFrame, column: str, outputs: dict) -> DataFrame:
    """Add ``outputs`` (name -> Column over ``column``) computed once per
    distinct value of ``column`` and joined back.

    Worth it when the function is costly per row and the column repeats a
    lot (sensor ids): the distinct values come from a partially aggregated
    grouping, and adaptive execution broadcasts them when they turn out
    small, or splits a skewed value's rows across tasks in a shuffle join.
    """
    values = df.select(column).distinct().select(
        column, *[c.alias(n) for n, c in outputs.items()])
    return df.join(values, df[column].eqNullSafe(values[column]), "left") \
        .drop(values[column])


# ---- scalar: hash code times a factor --------------------------------------

def hash_code(col, factor: int = 23) -> Column:
    """Scalar function: base-31 UTF-16 string hash times ``factor`` (int32)."""
    return string_hash_code(col, factor)


HASH_CODE_BODY = """
CAST(CASE WHEN pmod(h * {factor}, 4294967296) >= 2147483648
          THEN pmod(h * {factor}, 4294967296) - 4294967296
          ELSE pmod(h * {factor}, 4294967296) END AS INT)
"""

HASH_FOLD = """
(CASE WHEN s = '' THEN CAST(0 AS BIGINT) ELSE aggregate(split(s, ''), CAST(0 AS BIGINT),
  (acc, ch) -> CASE WHEN ascii(ch) < 65536 THEN pmod(acc * 31 + ascii(ch), 4294967296)
  ELSE pmod(pmod(acc * 31 + (55296 + shiftright(ascii(ch) - 65536, 10)), 4294967296) * 31
            + (56320 + ((ascii(ch) - 65536) & 1023)), 4294967296) END) END)
"""


def register_hash_code(spark: SparkSession, name: str = "hash_code", factor: int = 23) -> str:
    """Register ``name(s STRING) -> INT`` for SQL, as a SQL function whose body
    is the native expression (no Python at run time)."""
    body = HASH_CODE_BODY.replace("h *", HASH_FOLD.strip() + " *").format(factor=int(factor))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")
    return name


# ---- table function: split into (word, length) ------------------------------

SPLIT_ROWS = "array<struct<pos:int,word:string,length:int>>"


def split_words(col, sep: str = "_") -> Column:
    """Table function as a generator: ``(pos, word, length)`` per token of
    ``col`` split on the regex ``sep`` (trailing empty tokens dropped).

    Use with ``inline`` (``df.select(..., F.inline(split_words("id")))``); a
    row whose value yields no tokens disappears, as in an inner lateral join.
    """
    return F.transform(
        java_split(col, sep),
        lambda w, i: F.struct((i + 1).cast("int").alias("pos"), w.alias("word"),
                              utf16_length(w).alias("length")),
    )


def split_lateral(df: DataFrame, col: str = "id", sep: str = "_") -> DataFrame:
    """Inner lateral join of each row with its tokens."""
    return df.select("*", F.inline(split_words(col, sep)))


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    """Register a Python UDTF ``name(s, sep)`` for ``LATERAL name(id, '_')`` in
    SQL. It yields the same rows as :func:`split_words`; Arrow batches carry
    rows to and from the Python worker."""
    import re

    from pyspark.sql.functions import udtf

    @udtf(returnType="pos: int, word: string, length: int", useArrow=True)
    class SplitWords:
        def eval(self, s, sep):
            if s is None:
                return
            tokens = re.split(sep, s)
            while len(tokens) > 1 and tokens[-1] == "":
                tokens.pop()
            if tokens == [""] and s != "":
                return
            for i, w in enumerate(tokens):
                yield i + 1, w, len(w.encode("utf-16-be")) // 2

    spark.udtf.register(name, SplitWords)
    return name


# ---- aggregate function: mean from (sum, count) -----------------------------

def avg_temp(col) -> Column:
    """Aggregate: mean of non-null values from a (sum, count) accumulator.

    Both parts are ordinary sums, so Spark merges partial accumulators
    map-side and a hot key never gathers in one task.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c)
    return F.when(n > 0, F.sum(c) / n)


def register_avg_temp(spark: SparkSession, name: str = "avg_temp") -> str:
    """Register ``name(x)`` for SQL as another name of Spark's own mean, which adds
    up sums and counts before the shuffle. Nulls are skipped; a group of nulls
    gives null. A SQL function can't aggregate, so the session's function registry
    takes it."""
    functions = spark._jsparkSession.sessionState().functionRegistry()
    mean = functions.lookupFunctionBuilder(spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier("avg")).get()
    functions.createOrReplaceTempFunction(name, mean, "scala_udf")
    return name
