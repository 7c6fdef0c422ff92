"""Parquet tables stored as ``<folder>/<name>.parquet``, as batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same table read as a stream of files, with its declared schema.

    The table is ``<name>.parquet``, a file or a folder of part files, together
    with any ``<name>-*.parquet``. Every file is one arrival;
    ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")
