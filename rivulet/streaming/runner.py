"""Running streaming queries, and a micro-batch runner with carried state.

``run_to_files`` runs a stateless stream into a Parquet file sink: the
sink's own log makes every micro-batch land exactly once, also across
restarts from the same checkpoint.

``run_stateful`` drives a ``foreachBatch`` step that reads the state left
by the previous micro-batch and returns its outputs and the next state.
Each output and each state is written under the micro-batch id, so
replaying a micro-batch after a failure overwrites its own earlier attempt:
results are exactly-once even though ``foreachBatch`` itself is
at-least-once. Because a step sees a whole micro-batch as an ordinary
DataFrame, it can use the same parallel (skew-safe) operators as the batch
jobs, with the carried state folded in as initial values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rivulet.sinks import tables

Step = Callable[[DataFrame, int, dict], tuple]


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "5 seconds")


def run_to_files(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None, fmt: str = "parquet"):
    """Append a stateless stream to files under ``out_dir``. With
    ``available_now`` the call returns when the input is exhausted;
    otherwise the started query is returned."""
    w = stream.writeStream.format(fmt).outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", out_dir)
    q = _trigger(w, available_now, interval).start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def run_to_end(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append a stream to Parquet files in as many micro-batches as its source makes of
    the present input, then stop. For sources that limit a micro-batch themselves."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_dir)
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@dataclass
class CarriedState:
    """Where a stateful stream keeps its outputs and per-batch state."""

    root: str
    outputs: list[str] = field(default_factory=list)
    states: list[str] = field(default_factory=list)

    def output_dir(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def state_dir(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def state_before(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """The state written by the latest micro-batch before ``batch_id``."""
        root = self.state_dir(name)
        v = tables.latest_before(spark, root, batch_id)
        return None if v is None else spark.read.parquet(f"{root}/v={v}")

    def latest_state(self, spark: SparkSession, name: str) -> DataFrame | None:
        return tables.read_current(spark, self.state_dir(name))


def run_stateful(stream: DataFrame, step: Step, store: CarriedState, available_now: bool = True,
                 interval: str | None = None, initial: dict | None = None):
    """Run ``step(batch_df, batch_id, previous_states)`` for every micro-batch.

    ``step`` returns ``(outputs, states)``: dicts of DataFrames written as
    ``out/<name>/batch_id=<id>`` and ``state/<name>/v=<id>``; an optional
    third element lists DataFrames the step cached, released after the
    writes. ``initial``
    gives states to use before the first micro-batch.
    """
    initial = initial or {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = {}
        for name in store.states:
            s = store.state_before(spark, name, batch_id)
            prev[name] = s if s is not None else initial.get(name)
        batch = batch.persist()
        cached = []
        try:
            outputs, states, *extra = step(batch, batch_id, prev)
            cached = extra[0] if extra else []
            for name, df in outputs.items():
                df.write.mode("overwrite").parquet(f"{store.output_dir(name)}/batch_id={batch_id}")
            for name, df in states.items():
                tables.commit(df, store.state_dir(name), version=batch_id)
        finally:
            for df in cached:
                df.unpersist()
            batch.unpersist()

    w = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", store.checkpoint())
    q = _trigger(w, available_now, interval).start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def flush(spark: SparkSession, store: CarriedState, step: Step, empty_batch: DataFrame) -> None:
    """End of a bounded input: run ``step`` once more on an empty batch with
    the latest states and write its outputs as ``out/<name>_flush``
    (overwritten by a repeated flush, so it is idempotent)."""
    prev = {name: store.latest_state(spark, name) for name in store.states}
    outputs, _, *extra = step(empty_batch, -1, prev)
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(store.output_dir(name + "_flush"))
    for df in extra[0] if extra else []:
        df.unpersist()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_output(spark: SparkSession, store: CarriedState, name: str, schema) -> DataFrame:
    """All micro-batch outputs of ``name`` (and its flush, if any) as one
    batch DataFrame with ``schema`` (a DDL string or StructType)."""
    parts = []
    for path in (store.output_dir(name), store.output_dir(name + "_flush")):
        if path_exists(spark, path):
            df = spark.read.schema(schema).parquet(path)
            parts.append(df.select(*[c for c in df.columns if c != "batch_id"]))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
