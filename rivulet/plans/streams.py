"""Streaming jobs. Each reads its table folder as a stream of files, runs
until the available input is processed (``availableNow``) and returns the
complete output as a batch DataFrame. Passing the same ``work_dir`` again
resumes from the checkpoint: already processed files are not read twice and
carried state continues where it stopped.

For an unbounded source (Kafka), pass ``available_now=False`` to the
underlying runners in :mod:`rivulet.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.lines import parse_readings
from rivulet.operators.merge import as_target, current_rows
from rivulet.plans.cdc import WORK_ORDER, topic_of
from rivulet.session import configure, new_work_dir
from rivulet.sinks.console import print_stream
from rivulet.sinks.published import PublishedSink, read_published
from rivulet.sources import parse_csv_records, read_kafka, read_table, stream_table
from rivulet.streaming import steps
from rivulet.streaming.runner import CarriedState, flush, read_output, run_stateful, run_to_files

READING_ROWS = "seq bigint, id string, timestamp bigint, temperature double"


def _store(spark: SparkSession, name: str, work_dir: str | None, outputs, states) -> CarriedState:
    return CarriedState(work_dir or new_work_dir(spark, name), list(outputs), list(states))


def _readings_stream(spark, data_dir, max_files):
    configure(spark)
    return stream_table(spark, data_dir, "sensor_readings", max_files)


def run_readings_job(spark: SparkSession, data_dir: str, name: str, step, state: str, schema: str,
                     work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a step with one carried state over the stream of readings; returns its rows."""
    store = _store(spark, name, work_dir, ["rows"], [state])
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger), step, store)
    return read_output(spark, store, "rows", schema)


def running_max_by_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          ttl_seconds: int | None = None) -> DataFrame:
    """Streaming running maximum per sensor: every reading's best record so
    far, with the best record per sensor kept as state (optionally expired
    after ``ttl_seconds`` of event time without readings)."""
    store = _store(spark, "running-max-by", work_dir, ["rows"], ["best"])
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger),
                 steps.running_max_by_step(ttl_seconds), store)
    return read_output(spark, store, "rows",
                       "in_seq bigint, seq bigint, id string, timestamp bigint, temperature double")


def retract_count_avg_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-sensor count and mean as a retract stream."""
    store = _store(spark, "retract-count-avg", work_dir, ["rows"], ["totals"])
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger),
                 steps.retract_count_avg_step(), store)
    return read_output(spark, store, "rows",
                       "seq bigint, is_add boolean, id string, cnt bigint, avg_temp double")


def parity_running_sum_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming running sum of timestamps per 32-bit parity."""
    store = _store(spark, "parity-running-sum", work_dir, ["rows"], ["sums"])
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger),
                 steps.parity_running_sum_step(), store)
    return read_output(spark, store, "rows", "seq bigint, parity int, running_sum bigint")


def running_word_count(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming word count: ``(word, count so far)`` per token occurrence,
    with the count per word kept as state."""
    configure(spark)
    store = _store(spark, "running-word-count", work_dir, ["rows"], ["counts"])
    run_stateful(stream_table(spark, data_dir, "text_lines", max_files_per_trigger),
                 steps.running_word_count_step(), store)
    return read_output(spark, store, "rows", "word string, count bigint")


def running_word_count_of_files(spark: SparkSession, folder: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming running word count over a folder of plain text files.

    Files carry no line numbers, so lines are numbered inside each
    micro-batch (the batch is cached, so the numbering is stable within it);
    the counts per word continue across micro-batches from the carried
    state. For a word with n occurrences the output is (word, 1) .. (word, n).
    """
    from rivulet.sources import read_text_stream

    configure(spark)
    store = _store(spark, "running-word-count-files", work_dir, ["rows"], ["counts"])
    count_step = steps.running_word_count_step()

    def step(batch, batch_id, prev):
        numbered = batch.select(F.monotonically_increasing_id().alias("line_no"), "value").persist()
        outputs, states, cached = count_step(numbered, batch_id, prev)
        return outputs, states, [*cached, numbered]

    run_stateful(read_text_stream(spark, folder, max_files_per_trigger), step, store)
    return read_output(spark, store, "rows", "word string, count bigint")


def tumble_count_avg_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None, size: int = 10,
                            delay: int = 2, bounded: bool = True) -> DataFrame:
    """Streaming tumbling count and mean under a two-second watermark: rows
    whose window already closed are dropped (and counted, see
    :func:`dropped_late_rows`); each window is emitted once; when the input
    is bounded, the windows still open at its end are flushed."""
    store = _store(spark, "tumble-count-avg", work_dir, ["windows"], ["clock", "open"])
    step = steps.tumble_count_avg_step(size, delay)
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger), step, store)
    if bounded:
        flush_step = _flush_all_windows()
        flush(spark, store, flush_step, spark.createDataFrame([], READING_ROWS))
    return read_output(spark, store, "windows",
                       "id string, window_end timestamp, cnt bigint, avg_temp double")


def _flush_all_windows():
    def step(_batch, _batch_id, prev):
        open_ = prev.get("open")
        if open_ is None:
            return {}, {}
        return {"windows": steps.finish_windows(open_)}, {}

    return step


def dropped_late_rows(spark: SparkSession, work_dir: str) -> int:
    """Rows dropped as late so far by a tumbling-window stream in ``work_dir``."""
    store = CarriedState(work_dir, ["windows"], ["clock", "open"])
    clock = store.latest_state(spark, "clock")
    return 0 if clock is None else int(clock.first()["dropped"])


def spark_watermark_tumble(readings: DataFrame, size: int = 10, delay: int = 2) -> DataFrame:
    """The same windows with Spark's own event-time machinery (watermark per
    micro-batch, ``append`` output): the usual choice for unbounded sources
    when late rows may be judged per micro-batch rather than per row."""
    rt = readings.withColumn("rt", F.timestamp_seconds("timestamp"))
    return (rt.withWatermark("rt", f"{delay} seconds")
            .groupBy("id", F.window("rt", f"{size} seconds"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))
            .select("id", F.col("window.end").alias("window_end"), "cnt", "avg_temp"))


def over_rows_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None, delay: int = 2,
                     bounded: bool = True) -> DataFrame:
    """Streaming three-row moving count and mean per sensor, released in
    event-time order as the watermark passes; pending rows are flushed when
    a bounded input ends."""
    store = _store(spark, "over-rows", work_dir, ["rows"], ["clock", "pending", "tail"])
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger),
                 steps.over_rows_step(2, delay), store)
    if bounded:
        flush(spark, store, steps.over_rows_step(2, delay, flush=True),
              spark.createDataFrame([], READING_ROWS))
    return read_output(spark, store, "rows",
                       "seq bigint, id string, timestamp bigint, cnt bigint, avg_temp double")


def upsert_latest_temperature_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                     max_files_per_trigger: int | None = None, connect=None,
                                     table: str = "sensor_temp", dialect: str = "standard") -> DataFrame:
    """Continuously upsert each sensor's latest temperature into the target
    (initially the ``sensor_temp`` table) by id; the reading with the largest
    seq wins even across micro-batches. With ``connect`` (a DB-API connection
    factory) each micro-batch's winners are also upserted into ``table``;
    replaying a micro-batch writes the same values again."""
    configure(spark)
    store = _store(spark, "upsert-latest", work_dir, [], ["target"])
    initial = as_target(read_table(spark, data_dir, "sensor_temp").select("id", "temp"), "bigint")
    step = steps.upsert_latest_step()
    if connect is not None:
        from rivulet.sinks import jdbc

        def step_and_write(batch, batch_id, prev):
            outputs, states = step(batch, batch_id, prev)
            # only readings that won the merge: an older one that comes late isn't written
            arrived = batch.select("id", F.col("seq").cast("bigint").alias("_version"))
            winners = states["target"].join(arrived, ["id", "_version"], "left_semi")
            jdbc.upsert(winners.select("id", "temp"), connect, table, "id", ["temp"], dialect=dialect)
            return outputs, states

        run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger), step_and_write, store,
                     initial={"target": initial})
    else:
        run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger), step, store,
                     initial={"target": initial})
    final = store.latest_state(spark, "target")
    return current_rows(final if final is not None else initial)


def cdc_apply_work_orders_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 server: str = "plant") -> DataFrame:
    """Continuously apply the work-order change stream to the target by
    order_id; delete markers persist in the target so late older events are
    ignored, and replayed micro-batches change nothing."""
    configure(spark)
    store = _store(spark, "work-orders-stream", work_dir, [], ["target"])
    run_stateful(stream_table(spark, data_dir, "change_log", max_files_per_trigger),
                 steps.cdc_apply_step(WORK_ORDER, "order_id", topic_of("factory.work_order", server),
                                      server), store)
    final = store.latest_state(spark, "target")
    cols = [f.name for f in WORK_ORDER.fields]
    if final is None:
        return spark.createDataFrame([], WORK_ORDER)
    return current_rows(final).select(*cols)


def readings_fan_out_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            sensor: str = "sensor_1") -> DataFrame:
    """One read of the reading stream feeding three outputs: raw readings,
    one sensor's rows (returned) and per-sensor count and mean (see
    :func:`fan_out_outputs`)."""
    store = _store(spark, "fan-out", work_dir, ["raw", "filter"], ["totals"])
    run_stateful(_readings_stream(spark, data_dir, max_files_per_trigger),
                 steps.fan_out_step(sensor), store)
    return read_output(spark, store, "filter", "seq bigint, id string, temperature double")


def fan_out_outputs(spark: SparkSession, work_dir: str) -> dict[str, DataFrame]:
    """All three outputs of a fan-out stream run in ``work_dir``."""
    store = CarriedState(work_dir, ["raw", "filter"], ["totals"])
    totals = store.latest_state(spark, "totals")
    return {
        "raw": read_output(spark, store, "raw", READING_ROWS),
        "filter": read_output(spark, store, "filter", "seq bigint, id string, temperature double"),
        "agg": steps.totals_to_count_avg(totals) if totals is not None
        else spark.createDataFrame([], "id string, cnt bigint, avg_temp double"),
    }


def processing_time_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings stamped with the wall-clock time of the micro-batch that
    processed them (``proc_time``)."""
    root = work_dir or new_work_dir(spark, "processing-time")
    s = _readings_stream(spark, data_dir, max_files_per_trigger).withColumn(
        "proc_time", F.current_timestamp())
    run_to_files(s, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(READING_ROWS + ", proc_time timestamp").parquet(f"{root}/out")


def text_file_echo(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   label: str | None = None, print_lines: bool = False) -> DataFrame:
    """The text lines read as a bounded stream, unchanged. With
    ``print_lines`` each micro-batch is also printed by the executors,
    prefixed ``label> ``."""
    configure(spark)
    root = work_dir or new_work_dir(spark, "text-echo")
    s = stream_table(spark, data_dir, "text_lines").select("line_no", "value")
    if print_lines:
        q = s.writeStream.foreachBatch(print_stream(s, label)) \
            .option("checkpointLocation", f"{root}/print-checkpoint").trigger(availableNow=True).start()
        q.awaitTermination()
    run_to_files(s, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema("line_no bigint, value string").parquet(f"{root}/out")


def _topic_stream(spark: SparkSession, data_dir: str, max_files: int | None = None,
                  brokers: str | None = None, topic: str = "sensor",
                  starting_offsets: str = "latest", group: str | None = None) -> DataFrame:
    """Messages of the sensor topic as ``line_id, value``: from Kafka when
    ``brokers`` is given, as consumer group ``group`` (``line_id`` is the offset; first start at
    ``starting_offsets``, later starts resume from the checkpoint), else the
    ``sensor_lines`` rows whose source is the topic."""
    configure(spark)
    if brokers:
        k = read_kafka(spark, brokers, topic, starting_offsets, group=group)
        return k.select(F.col("offset").alias("line_id"), F.col("value").cast("string").alias("value"))
    return stream_table(spark, data_dir, "sensor_lines", max_files) \
        .where(F.col("source") == F.lit("topic:sensor")).select("line_id", "value")


def kafka_text_echo(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    print_lines: bool = False, brokers: str | None = None,
                    topic: str = "sensor", group: str | None = None,
                    starting_offsets: str = "latest") -> DataFrame:
    """Message values of the sensor topic as text, unchanged and not
    deduplicated; optionally printed by the executors."""
    root = work_dir or new_work_dir(spark, "kafka-echo")
    s = _topic_stream(spark, data_dir, brokers=brokers, topic=topic, starting_offsets=starting_offsets, group=group)
    if print_lines:
        q = s.writeStream.foreachBatch(print_stream(s)) \
            .option("checkpointLocation", f"{root}/print-checkpoint").trigger(availableNow=True).start()
        q.awaitTermination()
    run_to_files(s, f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema("line_id bigint, value string").parquet(f"{root}/out")


def kafka_csv_filter_relay(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           sensor: str = "sensor_1", brokers: str | None = None,
                           in_topic: str = "sensor", out_topic: str = "sinktest",
                           group: str | None = None) -> DataFrame:
    """Sensor CSV messages, one sensor kept with SQL, republished as CSV
    ``id,temperature`` values (to ``out_topic`` when ``brokers`` is given;
    at-least-once). A malformed message fails the job."""
    from rivulet.sinks.kafka import write_kafka

    root = work_dir or new_work_dir(spark, "kafka-relay")
    parsed = parse_csv_records(_topic_stream(spark, data_dir, brokers=brokers, topic=in_topic, group=group))
    parsed.createOrReplaceTempView("sensor_topic")
    kept = spark.sql("SELECT line_id, id, temperature FROM sensor_topic WHERE id = :sensor", args={"sensor": sensor})
    out = kept.select("line_id", F.to_csv(F.struct("id", "temperature")).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{root}/out/batch_id={batch_id}")
        if brokers:
            write_kafka(batch.select("value"), brokers, out_topic)
        batch.unpersist()

    q = out.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema("line_id bigint, value string").parquet(f"{root}/out")


def kafka_csv_to_jdbc_append(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             sensor: str = "sensor_1", jdbc: dict | None = None,
                             brokers: str | None = None, topic: str = "sensor", connect=None,
                             table: str = "sensor_temp", dialect: str = "standard",
                             group: str | None = None) -> DataFrame:
    """Sensor CSV messages, one sensor kept with SQL, appended as
    ``(id, temperature)`` to a table whose columns are NOT NULL. With
    ``jdbc`` (url, table, properties) rows are also appended there, again if
    a micro-batch is repeated; with ``connect`` (a client factory) they are
    appended to ``table`` once."""
    from rivulet.sinks.jdbc import append_not_null, append_once

    root = work_dir or new_work_dir(spark, "kafka-jdbc")
    parsed = parse_csv_records(_topic_stream(spark, data_dir, brokers=brokers, topic=topic, group=group))
    parsed.createOrReplaceTempView("sensor_topic_jdbc")
    kept = spark.sql("SELECT id, temperature FROM sensor_topic_jdbc WHERE id = :sensor", args={"sensor": sensor})
    checked = append_not_null(kept, ["id", "temperature"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{root}/out/batch_id={batch_id}")
        if jdbc:
            batch.write.jdbc(jdbc["url"], jdbc["table"], mode="append",
                             properties=jdbc.get("properties", {}))
        if connect is not None:
            append_once(batch, connect, table, ["id", "temperature"], root, batch_id, dialect=dialect)
        batch.unpersist()

    q = checked.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.schema("id string, temperature double").parquet(f"{root}/out")


ARCHIVED = "id string, timestamp bigint, temperature double, hour_start timestamp"


def clean_readings_archive_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Turn raw lines into an archive of distinct readings, partitioned by UTC hour.

    Sensor names are unified, and a reading that comes again is dropped, however much
    later; the ids, times and temperatures seen are kept in Spark's state store. Readers
    of the archive see whole micro-batches (see :mod:`rivulet.sinks.published`). Invalid
    lines go to the folder ``quarantine`` of ``work_dir`` with their line_id.
    """
    root = work_dir or new_work_dir(spark, "readings-archive")
    configure(spark).dataSource.register(PublishedSink)
    parsed = parse_readings(stream_table(spark, data_dir, "sensor_lines", max_files_per_trigger), strict=False)
    run_to_files(parsed.where("not valid").select("line_id", "value"), f"{root}/quarantine", f"{root}/quarantine-checkpoint")
    reading = parsed.where("valid").select(
        F.lower(F.trim("id")).alias("id"), "timestamp", (F.col("temperature") + 0.0).alias("temperature"),  # no negative zero
        F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600).alias("hour_start"))
    distinct = reading.dropDuplicates(["id", "timestamp", "temperature"])
    # An hour's readings come from few tasks, so files don't get too small.
    dealt = distinct.repartition("hour_start", F.pmod(F.hash("id"), F.lit(4)))
    writer = dealt.writeStream.format("published").option("partitionBy", "hour_start").option("checkpointLocation", f"{root}/checkpoint")
    query = writer.trigger(availableNow=True).start(f"{root}/archive")
    query.awaitTermination()
    return read_published(spark, f"{root}/archive", ARCHIVED)
