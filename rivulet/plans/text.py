"""Jobs over plain-text notes (``text_lines``: line_no, doc, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import words
from rivulet.session import configure
from rivulet.sources import read_table

TEXT = "text_lines"


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, TEXT)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every space-separated token."""
    return words.word_count(_text(spark, data_dir))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(line_no, pos, word, 1)`` row per token."""
    return words.tokenize_words(_text(spark, data_dir))


def running_word_count_batch(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Running count per word occurrence, over the whole table at once."""
    return words.running_word_count(_text(spark, data_dir), slices=slices)


def word_count_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Word count over a folder of plain text files (one row per line)."""
    from rivulet.sources import read_text

    configure(spark)
    return words.word_count(read_text(spark, path))
