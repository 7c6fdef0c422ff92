"""A search-index sink: one document per row, bulk-indexed per partition.

Each document has an explicit id derived from the row's order value, so a
retried task overwrites its documents instead of adding duplicates. The
client comes from a caller-given factory; any object with
``bulk(actions)`` taking a list of ``{"_index", "_id", "_source"}`` works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import double_text


def reading_documents(df: DataFrame) -> DataFrame:
    """``doc_id, id, temp, ts``: every field as text (temperature in
    shortest round-trip decimal form, null stays null)."""
    return df.select(
        F.col("seq").cast("string").alias("doc_id"), "id",
        double_text("temperature").alias("temp"), F.col("timestamp").cast("string").alias("ts"))


def bulk_index(df: DataFrame, connect: Callable[[], object], index: str = "sensor",
               doc_type: str | None = "readingdata", batch_size: int = 500) -> None:
    """Index each row of ``df`` (``doc_id`` plus source fields)."""
    fields = [c for c in df.columns if c != "doc_id"]

    def write_partition(it):
        client = connect()
        actions = []
        for r in it:
            a = {"_index": index, "_id": r["doc_id"], "_source": {f: r[f] for f in fields}}
            if doc_type:
                a["_type"] = doc_type
            actions.append(a)
            if len(actions) >= batch_size:
                client.bulk(actions)
                actions = []
        if actions:
            client.bulk(actions)

    df.foreachPartition(write_partition)
