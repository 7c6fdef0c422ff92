"""Micro-batch steps for :func:`rivulet.streaming.runner.run_stateful`.

Each builder returns ``step(batch, batch_id, previous_states) -> (outputs,
states)``. Steps reuse the batch operators: a micro-batch is processed with
the skew-safe two-phase scans, seeded with the totals carried from earlier
micro-batches, so a stream gives exactly the batch result whatever the
micro-batch boundaries (rows of a key arrive in order across batches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import int32_remainder
from rivulet.operators import aggregates, windows, words
from rivulet.operators.merge import latest_per_key, merge_into
from rivulet.operators.scan import RunningAgg, key_totals, running


def _scalar(df: DataFrame | None, expr):
    if df is None:
        return None
    row = df.agg(expr).first()
    return None if row is None else row[0]


def running_max_by_step(ttl_seconds: int | None = None):
    """Per reading, the best record of its sensor so far. State: the best
    record and last event time per sensor; with ``ttl_seconds`` a sensor
    idle for longer than that (in event time) is forgotten."""

    def step(batch, _batch_id, prev):
        st = prev.get("best")
        out = aggregates.running_max_by(batch, initial=None if st is None else st.select("id", "best"))
        aggs = [RunningAgg("max", aggregates.best_record(), inclusive="best"),
                RunningAgg("max", F.col("timestamp"), inclusive="last_ts")]
        new = key_totals(batch, ["id"], aggs, initial=st)
        if ttl_seconds is not None:
            newest = _scalar(new, F.max("last_ts"))
            if newest is not None:
                new = new.where(F.col("last_ts") >= F.lit(newest - ttl_seconds))
        return {"rows": out}, {"best": new}

    return step


def temperature_jump_step(degrees: float = 10.0):
    """Readings more than ``degrees`` from their sensor's reading before, by seq; null
    temperatures are skipped. State: the last reading per sensor."""

    def step(batch, _batch_id, prev):
        rows = batch.where(F.col("temperature").isNotNull()).select("seq", "id", "temperature")
        last = RunningAgg("max", F.struct("seq", "temperature"), inclusive="last", exclusive="before")
        out = running(rows, ["id"], ["seq"], [last], initial=prev.get("last"))
        jumps = out.where(F.abs(F.col("temperature") - F.col("before.temperature")) > degrees)
        alerts = jumps.select("seq", "id", F.col("before.temperature").alias("previous_temp"), "temperature")
        return {"rows": alerts}, {"last": key_totals(rows, ["id"], [last], initial=prev.get("last"))}

    return step


def retract_count_avg_step(value: str = "temperature"):
    """Retract rows per reading; state: rows, non-null values and their sum
    per sensor."""
    aggs = aggregates.count_avg_aggs(value)

    def step(batch, _batch_id, prev):
        st = prev.get("totals")
        out = aggregates.retract_count_avg(batch, value=value, initial=st)
        new = key_totals(batch, ["id"], aggs, initial=st)
        return {"rows": out}, {"totals": new}

    return step


def parity_running_sum_step(value: str = "timestamp"):
    """Running sum per 32-bit parity; state: the sum per parity. Each
    micro-batch is a two-phase scan, so the two keys use every task."""

    def step(batch, _batch_id, prev):
        st = prev.get("sums")
        out = aggregates.parity_running_sum(batch, value=value, initial=st)
        keyed = batch.select(int32_remainder(F.col(value), 2).alias("parity"),
                             F.col(value).cast("bigint").alias("_v"))
        new = key_totals(keyed, ["parity"], [RunningAgg("sum", F.col("_v"), inclusive="running_sum")],
                         initial=st)
        return {"rows": out}, {"sums": new}

    return step


def running_word_count_step():
    """Running count per word occurrence; state: the count per word."""

    def step(batch, _batch_id, prev):
        st = prev.get("counts")
        # lines are split once per micro-batch; counts and state both use the sums
        toks = words.tokens_by_range(batch).persist()
        out = words.running_count_of_tokens(toks, initial=st)
        new = key_totals(toks, ["word"], [RunningAgg("sum", F.col("n"), inclusive="count")], initial=st)
        return {"rows": out}, {"counts": new}, [toks]

    return step


OPEN_WINDOWS = "id string, end bigint, cnt bigint, n_vals bigint, sum_vals double"


def tumble_count_avg_step(size: int = 10, delay: int = 2):
    """Tumbling windows under a per-row watermark (largest earlier event
    time minus ``delay``). Rows whose window already closed are dropped and
    counted; windows are emitted once, when the watermark passes their end.
    State: the clock (largest event time, rows dropped) and open windows."""

    def step(batch, _batch_id, prev):
        spark = batch.sparkSession
        clock, open_ = prev.get("clock"), prev.get("open")
        before = None if clock is None else clock.first()
        prev_max = None if before is None else before["max_ts"]
        prev_dropped = 0 if before is None else before["dropped"]
        marked = windows.with_row_watermark(batch, delay, initial_max=prev_max)
        end = windows.window_end("timestamp", size)
        late = F.coalesce(end <= F.col("watermark"), F.lit(False))
        # one aggregation yields both the kept partials and the dropped count
        part = marked.groupBy("id", end.alias("end"), late.alias("late")).agg(
            F.count(F.lit(1)).alias("cnt"), F.count("temperature").alias("n_vals"),
            F.sum("temperature").alias("sum_vals"),
            F.max("timestamp").alias("max_ts")).persist()
        stats = part.agg(F.sum(F.when(F.col("late"), F.col("cnt")).otherwise(0)).alias("dropped"),
                         F.max("max_ts").alias("max_ts")).first()
        kept = part.where(~F.col("late")).drop("late", "max_ts")
        if open_ is not None:
            kept = kept.unionByName(open_)
        merged = kept.groupBy("id", "end").agg(
            F.sum("cnt").alias("cnt"), F.sum("n_vals").alias("n_vals"),
            F.sum("sum_vals").alias("sum_vals"))
        new_max = max([x for x in (prev_max, stats["max_ts"]) if x is not None], default=None)
        wm = None if new_max is None else new_max - delay
        if wm is None:
            closed, still = merged.limit(0), merged
        else:
            closed = merged.where(F.col("end") <= F.lit(wm))
            still = merged.where(F.col("end") > F.lit(wm))
        dropped = prev_dropped + int(stats["dropped"] or 0)
        new_clock = spark.createDataFrame([(new_max, dropped)], "max_ts bigint, dropped bigint")
        return {"windows": finish_windows(closed)}, {"clock": new_clock, "open": still}, [part]

    return step


def finish_windows(open_windows: DataFrame) -> DataFrame:
    """Result rows of window partials: id, window_end, cnt, avg_temp."""
    return open_windows.select(
        "id", F.timestamp_seconds("end").alias("window_end"), "cnt",
        F.when(F.col("n_vals") > 0, F.col("sum_vals") / F.col("n_vals")).alias("avg_temp"))


def top_rows(df: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The last ``n`` rows per key in ``order``; of rows equal in it, one.

    Spark cuts every partition to its own last rows per key before it moves
    any, so no key is ever gathered into one task."""
    last = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    picked = df.withColumn("_rank", F.dense_rank().over(last)).where(F.col("_rank") <= n)
    rec = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in df.columns if c not in order])
    return picked.groupBy(key, *order).agg(F.max(rec).alias("_top")).select("_top.*").select(*df.columns)


READING_ROWS = "seq bigint, id string, timestamp bigint, temperature double"


def over_rows_step(preceding: int = 2, delay: int = 2, flush: bool = False):
    """Moving count and mean over the current and ``preceding`` earlier rows
    of a sensor, released in event-time order once the watermark (largest
    event time seen minus ``delay``) reaches them. Rows no newer than the
    sensor's last released row are dropped as late. State: the clock,
    pending rows and the last released rows per sensor."""

    def step(batch, _batch_id, prev):
        spark = batch.sparkSession
        clock = prev.get("clock")
        before = None if clock is None else clock.first()
        prev_max = None if before is None else before["max_ts"]
        rows = batch.select("seq", "id", "timestamp", "temperature")
        pending = prev.get("pending")
        cands = rows if pending is None else rows.unionByName(pending)
        tail = prev.get("tail")
        if tail is not None:
            last = tail.groupBy("id").agg(F.max(F.struct("timestamp", "seq")).alias("_last"))
            cands = cands.join(last, "id", "left").where(
                F.col("_last").isNull() | (F.struct("timestamp", "seq") > F.col("_last"))).drop("_last")
        # candidates feed the released frames, the new tail and the pending
        # rows: cache them once per micro-batch, unless they are the batch itself,
        # which is cached already
        cached = [] if pending is None and tail is None else [cands.persist()]
        batch_max = _scalar(rows, F.max("timestamp"))
        new_max = max([x for x in (prev_max, batch_max) if x is not None], default=None)
        if flush:
            release, keep = cands, cands.limit(0)
        elif new_max is None:
            release, keep = cands.limit(0), cands
        else:
            wm = new_max - delay
            release = cands.where(F.col("timestamp") <= F.lit(wm))
            keep = cands.where(F.col("timestamp") > F.lit(wm))
        frames = windows.over_rows_count_avg(release, preceding, halo_rows=tail).select(
            "seq", "id", "timestamp", "cnt", "avg_temp")
        both = release if tail is None else release.unionByName(tail)
        new_tail = top_rows(both, "id", ["timestamp", "seq"], preceding)
        new_clock = spark.createDataFrame([(new_max,)], "max_ts bigint")
        return {"rows": frames}, {"clock": new_clock, "pending": keep, "tail": new_tail}, cached

    return step


def upsert_latest_step(value: str = "temperature", key: str = "id", order: str = "seq"):
    """Merge each micro-batch's latest non-null value per key into the
    target by key; the larger ``order`` wins, also across micro-batches."""

    def step(batch, _batch_id, prev):
        changes = latest_per_key(batch.where(F.col(value).isNotNull())
                                 .select(key, F.col(value).alias("temp"), order),
                                 [key], F.col(order).cast("bigint"), ["temp"])
        target = prev["target"]
        merged = merge_into(target, changes.select(*target.columns), [key])
        return {}, {"target": merged}

    return step


def cdc_apply_step(image_schema, key: str, topic: str, server: str = "plant"):
    """Apply each micro-batch of change messages to the target by key in log
    order; delete markers stay in the target so an older event arriving
    later cannot bring a row back."""
    from rivulet.operators import cdc

    def step(batch, _batch_id, prev):
        ev = cdc.parse_envelope(cdc.data_messages(batch.where(F.col("topic") == topic), server),
                                image_schema)
        changes = cdc.apply_changes(ev, image_schema, key)
        target = prev.get("target")
        merged = changes if target is None else merge_into(target, changes.select(*target.columns), [key])
        return {}, {"target": merged}

    return step


HELD_MESSAGES = "topic string, partition int, offset bigint, txn_id string, txn_order bigint, value string"


def whole_transactions_step(server: str = "plant"):
    """Hold the change messages of a transaction until its END marker and as many
    messages as that announces have arrived, then release them together. Messages
    outside of transactions pass at once. State: the messages held, and the announced
    counts of unfinished transactions."""
    from rivulet.operators import cdc

    def step(batch, _batch_id, prev):
        transaction = cdc.envelope(F.col("value"), fields=["transaction"])["transaction"]
        data = cdc.data_messages(batch, server).withColumn("_txn", transaction)
        data = data.select(*cdc.MESSAGE_ID, F.col("_txn.id").alias("txn_id"), F.col("_txn.total_order").alias("txn_order"), "value")
        marker = batch.where(F.col("topic") == cdc.marker_topic(server)).select(F.from_json("value", cdc.MARKER).alias("m"))
        ends = marker.where("m.status = 'END' and m.id is not null").select(F.col("m.id").alias("txn_id"), F.col("m.event_count").alias("announced"))
        if prev.get("held") is not None:
            data = data.unionByName(prev["held"])
            ends = ends.unionByName(prev["ends"])
        # cached before any filter on the transaction, so that each message is parsed once
        data = data.persist()
        inside = data.where("txn_id is not null")
        arrived = inside.select("txn_id", F.lit(None).cast("bigint").alias("announced"), F.lit(False).alias("ended"))
        known = arrived.unionByName(ends.withColumn("ended", F.lit(True))).groupBy("txn_id").agg(
            F.count_if(~F.col("ended")).alias("arrived"), F.max("announced").alias("announced"), F.max("ended").alias("ended"))
        known = known.withColumn("whole", F.expr("arrived > 0 and arrived <=> announced")).persist()
        whole = known.where("whole").select("txn_id")
        released = data.where("txn_id is null").unionByName(inside.join(whole, "txn_id", "left_semi").select(*data.columns))
        held = inside.join(whole, "txn_id", "left_anti").select(*data.columns)
        return {"rows": released}, {"held": held, "ends": known.where("ended and not whole").select("txn_id", "announced")}, [data, known]

    return step


def fan_out_step(sensor: str = "sensor_1"):
    """Three outputs from one read of each micro-batch: the raw readings, one
    sensor's rows, and per-sensor count and mean (carried as totals)."""
    aggs = aggregates.count_avg_aggs("temperature")

    def step(batch, _batch_id, prev):
        raw = batch.select("seq", "id", "timestamp", "temperature")
        flt = raw.where(F.col("id") == F.lit(sensor)).select("seq", "id", "temperature")
        new = key_totals(raw, ["id"], aggs, initial=prev.get("totals"))
        return {"raw": raw, "filter": flt}, {"totals": new}

    return step


def totals_to_count_avg(totals: DataFrame) -> DataFrame:
    return totals.select("id", F.col("n_rows").cast("bigint").alias("cnt"),
                         F.when(F.col("n_vals") > 0, F.col("sum_vals") / F.col("n_vals")).alias("avg_temp"))


__all__ = [
    "cdc_apply_step",
    "fan_out_step",
    "finish_windows",
    "over_rows_step",
    "parity_running_sum_step",
    "retract_count_avg_step",
    "running_max_by_step",
    "running_word_count_step",
    "top_rows",
    "temperature_jump_step",
    "totals_to_count_avg",
    "tumble_count_avg_step",
    "upsert_latest_step",
    "whole_transactions_step",
]
