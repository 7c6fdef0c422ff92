"""Text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a text file or folder: one ``value`` row per line."""
    return spark.read.text(path)


def read_text_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of text files as a stream; with ``availableNow`` it ends with
    the files."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
