"""Readers: parquet tables (batch or stream), text, CSV, Kafka and a generator."""

from rivulet.sources.tables import read_table, stream_table
from rivulet.sources.text import read_text, read_text_stream
from rivulet.sources.generator import random_walk
from rivulet.sources.inline import collection, elements

__all__ = [
    "collection",
    "elements",
    "random_walk",
    "read_table",
    "read_text",
    "read_text_stream",
    "stream_table",
]
