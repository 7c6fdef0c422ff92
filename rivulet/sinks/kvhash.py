"""A key-value hash sink (``HSET <hash> <field> <value>``).

The input is first reduced to the latest value per field. A second hash,
``<hash>:order``, keeps the order of each value written, and older values are
skipped, so replaying any part of the input leaves the same final hash. Two
jobs must not write one hash at the same time. Writes go out per partition
through one client, pipelined in batches. The client comes from a
caller-given factory (for example ``lambda: redis.Redis(host, port)``);
any object with ``hset(name, mapping=...)`` and ``hmget(name, fields)`` works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import double_text


def latest_values(df: DataFrame, field: str = "id", value: str = "temperature",
                  order: str = "seq") -> DataFrame:
    """``field, value, order``: each field's last non-null value by ``order``, as
    text (shortest round-trip decimal for doubles), and that order."""
    kept = df.where(F.col(value).isNotNull())
    last = kept.groupBy(field).agg(F.max_by(F.col(value), F.col(order)).alias("_v"), F.max(order).alias("order"))
    return last.select(F.col(field).alias("field"), double_text("_v").alias("value"), "order")


def write_hash(df: DataFrame, connect: Callable[[], object], name: str = "sensor_temp",
               batch_size: int = 1000) -> None:
    """HSET every ``field, value`` row into hash ``name`` unless it holds a newer one."""

    def write(client, rows):
        known = client.hmget(f"{name}:order", list(rows))
        newer = {f: r for (f, r), old in zip(rows.items(), known, strict=True) if old is None or int(old) < r["order"]}
        if newer:
            client.hset(name, mapping={f: r["value"] for f, r in newer.items()})
            client.hset(f"{name}:order", mapping={f: str(r["order"]) for f, r in newer.items()})

    def write_partition(it):
        client = connect()
        batch = {}
        for r in it:
            batch[r["field"]] = r
            if len(batch) >= batch_size:
                write(client, batch)
                batch = {}
        if batch:
            write(client, batch)

    df.foreachPartition(write_partition)
