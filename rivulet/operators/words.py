"""Word tokens and counts over text lines.

Tokens are the pieces of a line split on the single space U+0020: leading
and inner empty tokens are kept, trailing ones dropped, an empty line gives
one empty token and an all-space line none. Nothing is trimmed, folded or
normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import java_split
from rivulet.operators.scan import SLICE, RunningAgg, running, with_slice

SPACE = " "
#: Counts written out at a time, so that a very frequent word needs no long array.
BLOCK = 10_000


def tokenize_words(df: DataFrame, value: str = "value", line: str = "line_no") -> DataFrame:
    """One row per token: ``line_no, pos (1-based), word, one = 1``."""
    return df.select(line, F.posexplode(java_split(value, SPACE))).select(
        line, (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word"),
        F.lit(1).alias("one"))


def word_count(df: DataFrame, value: str = "value") -> DataFrame:
    """Total occurrences per distinct token.

    A grouped count: partial counts are combined map-side, so even the most
    frequent word reaches the shuffle as one row per task.
    """
    words = df.select(F.explode(java_split(value, SPACE)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(df: DataFrame, value: str = "value", line: str = "line_no",
                       slices: int | None = None, initial: DataFrame | None = None) -> DataFrame:
    """For every token occurrence, ``(word, count so far)`` in (line, position)
    order. A word with n occurrences yields counts 1..n.

    Occurrences are first added up per word and range of lines; only these
    sums are sorted and run through, so the most frequent word does not land
    in a single task. ``initial`` carries ``count`` per ``word`` from earlier
    input.
    """
    return running_count_of_tokens(tokens_by_range(df, value, line, slices), initial)


def tokens_by_range(df: DataFrame, value: str = "value", line: str = "line_no",
                    slices: int | None = None) -> DataFrame:
    """Occurrences ``n`` per ``word`` and ``range`` of lines, numbered in line order."""
    tokens = tokenize_words(with_slice(df, line, slices), value, SLICE)
    return tokens.groupBy("word", F.col(SLICE).alias("range")).agg(F.sum("one").alias("n"))


def running_count_of_tokens(tokens: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """:func:`running_word_count` over the result of :func:`tokens_by_range`."""
    ends = running(tokens, ["word"], ["range"], [RunningAgg("sum", F.col("n"), inclusive="last")], width=1,
                   initial=None if initial is None else initial.withColumnRenamed("count", "last"))
    # a range with n occurrences that ends at count c holds the counts c - n + 1 to c
    blocks = ends.select("word", "last", F.explode(
        F.sequence(F.col("last") - F.col("n") + 1, F.col("last"), F.lit(BLOCK).cast("bigint"))).alias("first"))
    return blocks.select("word", F.explode(
        F.sequence("first", F.least(F.col("first") + BLOCK - 1, F.col("last")))).alias("count"))
