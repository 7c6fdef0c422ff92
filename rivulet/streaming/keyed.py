"""Keyed operators on Spark's own state store: running "max by" and the
event-time moving frame.

The alternative to the micro-batch runner for workloads with very many keys
and no dominant key: ``applyInPandasWithState`` keeps one small state per
key in the checkpointed state store (incremental, RocksDB-backed when so
configured), so a micro-batch touches only the keys it contains, and an
idle key can expire after a time-out. All rows of one key in a micro-batch
go to one task, so the micro-batch runner remains the choice when one key
carries a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

OUTPUT = "in_seq long, seq long, id string, timestamp long, temperature double"
STATE = "seq long, timestamp long, temperature double"


def best_so_far(temp: np.ndarray, start_temp: float | None = None, has_start: bool = False) -> np.ndarray:
    """Index of the best row for every prefix of rows already sorted by
    order: highest temperature, earliest on ties, nulls (NaN) below every
    number and the earliest row when all are null. With ``has_start`` a
    carried best row sits before all rows and is reported as index -1."""
    v = np.where(np.isnan(temp), -np.inf, temp)
    if has_start:
        first = -np.inf if start_temp is None or np.isnan(start_temp) else start_temp
        v = np.concatenate([[first], v])
    if len(v) == 0:
        return np.empty(0, dtype=np.int64)
    running = np.maximum.accumulate(v)
    better = np.empty(len(v), dtype=bool)
    better[0] = True
    better[1:] = v[1:] > running[:-1]
    best = np.maximum.accumulate(np.where(better, np.arange(len(v)), 0))
    return best[1:] - 1 if has_start else best


def _fold(key, batches: Iterator[pd.DataFrame], state: GroupState, idle_timeout_ms: int | None):
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    start = state.get if state.exists else None
    seq = rows["seq"].to_numpy(dtype="int64")
    ts = rows["timestamp"].to_numpy(dtype="int64")
    temp = rows["temperature"].to_numpy(dtype="float64", na_value=np.nan)
    s_temp = np.nan if start is None or start[2] is None else float(start[2])
    idx = best_so_far(temp, s_temp, start is not None)
    carried = idx < 0
    pick = np.maximum(idx, 0)
    out_seq = np.where(carried, start[0] if start else 0, seq[pick])
    out_ts = np.where(carried, start[1] if start else 0, ts[pick])
    out_temp = np.where(carried, s_temp, temp[pick])
    last = idx[-1]
    if last >= 0:
        t = temp[last]
        state.update((int(seq[last]), int(ts[last]), None if np.isnan(t) else float(t)))
    if idle_timeout_ms and state.exists:
        state.setTimeoutDuration(int(idle_timeout_ms))
    yield pd.DataFrame({
        "in_seq": seq, "seq": out_seq, "id": key[0], "timestamp": out_ts,
        "temperature": pd.Series(out_temp).where(~np.isnan(out_temp), None),
    })


def running_max_by_keyed(stream: DataFrame, idle_timeout_ms: int | None = None) -> DataFrame:
    """Per row, the best record of its key so far, with the best record as
    keyed state; ``idle_timeout_ms`` expires keys idle for that long (run
    such a query on a processing-time trigger: pending time-outs keep an
    ``availableNow`` run from finishing)."""
    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle_timeout_ms else GroupStateTimeout.NoTimeout

    def fold(key, batches, state):
        yield from _fold(key, batches, state, idle_timeout_ms)

    return stream.select("seq", "id", "timestamp", "temperature").groupBy("id") \
        .applyInPandasWithState(fold, OUTPUT, STATE, "append", timeout)


FRAME_OUTPUT = "seq long, id string, timestamp long, cnt long, avg_temp double"
ROW = "seq long, timestamp long, temperature double"


def frame_rows(recent: list[tuple], released: pd.DataFrame, preceding: int) -> pd.DataFrame:
    """Count and mean over each released row and the ``preceding`` rows
    before it; ``recent`` holds the last rows released earlier (oldest
    first). Rows are ``(seq, timestamp, temperature)``, already in order."""
    temps = [r[2] for r in recent] + list(released["temperature"])
    seqs = list(released["seq"])
    k = len(recent)
    cnt, avg = [], []
    for i in range(len(seqs)):
        window = temps[max(0, k + i - preceding): k + i + 1]
        vals = [t for t in window if t is not None and not (isinstance(t, float) and np.isnan(t))]
        cnt.append(len(window))
        avg.append(sum(vals) / len(vals) if vals else None)
    return pd.DataFrame({"seq": seqs, "timestamp": list(released["timestamp"]),
                         "cnt": cnt, "avg_temp": pd.array(avg, dtype="Float64")})


class MovingFrame(StatefulProcessor):
    """Event-time moving frame per key on the state store: rows wait in list
    state until the watermark passes them (an event-time timer per row
    time), then are released in order with the count and mean over their
    frame; the last released rows are kept to start the next frames."""

    def __init__(self, preceding: int = 2):
        self.preceding = preceding

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", ROW)
        self.recent = handle.getListState("recent", ROW)

    def _recent(self) -> list[tuple]:
        return list(self.recent.get()) if self.recent.exists() else []

    def handleInputRows(self, key, rows, timerValues):
        recent = self._recent()
        last = max(((r[1], r[0]) for r in recent), default=None)
        batch = pd.concat(list(rows), ignore_index=True)[["seq", "timestamp", "temperature"]]
        if last is not None:
            newer = (batch["timestamp"] > last[0]) | ((batch["timestamp"] == last[0]) & (batch["seq"] > last[1]))
            batch = batch[newer]
        if len(batch):
            self.pending.appendList([(int(s), int(t), None if pd.isna(v) else float(v))
                                     for s, t, v in batch.itertuples(index=False)])
            for t in sorted(set(int(x) for x in batch["timestamp"])):
                self.handle.registerTimer(t * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        upto = expiredTimerInfo.getExpiryTimeInMs() // 1000
        pending = list(self.pending.get()) if self.pending.exists() else []
        ready = sorted((r for r in pending if r[1] <= upto), key=lambda r: (r[1], r[0]))
        if not ready:
            return iter([])
        rest = [r for r in pending if r[1] > upto]
        recent = self._recent()
        out = frame_rows(recent, pd.DataFrame(ready, columns=["seq", "timestamp", "temperature"]),
                         self.preceding)
        out.insert(1, "id", key[0])
        self.recent.put((recent + ready)[-self.preceding:])
        if rest:
            self.pending.put(rest)
        else:
            self.pending.clear()
        return iter([out])

    def close(self) -> None:
        pass


def over_rows_keyed(stream: DataFrame, preceding: int = 2, delay: str = "2 seconds") -> DataFrame:
    """Three-row (by default) moving count and mean per sensor, released in
    event-time order as the watermark passes, on ``transformWithStateInPandas``
    with event-time timers. Rows behind the watermark are dropped by Spark
    before they reach the state. The session must use the RocksDB state
    store provider (``spark.sql.streaming.stateStore.providerClass``), as
    Spark requires for this API."""
    from pyspark.sql import functions as F

    rt = stream.select("seq", "id", "timestamp", "temperature") \
        .withColumn("rt", F.timestamp_seconds("timestamp")).withWatermark("rt", delay)
    return rt.groupBy("id").transformWithStateInPandas(
        MovingFrame(preceding), FRAME_OUTPUT, "Append", "EventTime")
