"""Event-time windows: tumbling, three-row moving frames, and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import event_time
from rivulet.operators.scan import SLICE, RunningAgg, running, with_slice


def window_end(ts: str = "timestamp", size: int = 10):
    """Exclusive end (epoch units) of the epoch-aligned window holding ``ts``."""
    t = F.col(ts)
    return t - F.pmod(t, F.lit(size)) + F.lit(size)


def tumble_count_avg(df: DataFrame, size: int = 10, key: str = "id", ts: str = "timestamp",
                     value: str = "temperature", unit: str = "seconds") -> DataFrame:
    """Rows and mean of non-null values per key and tumbling window.

    Windows are ``[start, start + size)`` with ``start`` a multiple of
    ``size`` (in the unit of ``ts``). A hot key spreads over many windows and
    partial aggregation runs before the shuffle, so no group is large.
    """
    return (
        df.groupBy(key, window_end(ts, size).alias("_end"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp"))
        .select(key, event_time("_end", unit).alias("window_end"), "cnt", "avg_temp")
    )


TUMBLE_COUNT_AVG_SQL = """
SELECT id, window.end AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM {view}
GROUP BY id, window(timestamp_seconds(timestamp), '{size} seconds')
"""


def over_rows_count_avg(df: DataFrame, preceding: int = 2, key: str = "id",
                        order: tuple[str, str] = ("timestamp", "seq"),
                        value: str = "temperature", slices: int | None = None,
                        width: int | None = None, halo_rows: DataFrame | None = None) -> DataFrame:
    """For every row: ``cnt`` rows and mean of non-null values over the row and
    the ``preceding`` rows just before it in its key's ``order``.

    Equivalent to ``ROWS BETWEEN <preceding> PRECEDING AND CURRENT ROW`` per
    key, but skew-safe: rows are cut into (key, order range) slices; each
    slice takes the last rows of the slices before it as a halo, so no task
    ever holds a whole key. ``halo_rows`` optionally supplies rows that came
    before all of ``df`` (same columns): they shape frames but are not output.
    """
    p = preceding
    o1, o2 = order
    src = df
    if halo_rows is not None:
        src = df.withColumn("_own", F.lit(True)).unionByName(
            halo_rows.select(*df.columns).withColumn("_own", F.lit(False)))
    # One struct deals the rows out, both for the windows and for the join with
    # the halos (null keys included), so that the rows are shuffled only once.
    group = F.struct(F.col(key).alias("k"), F.col(SLICE).alias("s")).alias("_gk")
    base = with_slice(src, o1, slices, width).select(*[c for c in src.columns if c != key], group)
    w = Window.partitionBy("_gk").orderBy(o1, o2)
    # lags, the row's number and the "is last" lead share one window operator (one sort)
    rows = base.select(
        "*", F.row_number().over(w).alias("_n"),
        F.lead(F.lit(1), 1).over(w).isNull().alias("_last"),
        *[F.lag(value, j).over(w).alias(f"_lag{j}") for j in range(1, p + 1)],
    )
    # The last row of a slice carries the slice's last values in its lags, so
    # the tails come from the windowed rows themselves.
    last_values = F.array(*[F.col(f"_lag{j}") for j in range(p - 1, 0, -1)], F.col(value))
    in_tail = F.least(F.col("_n"), F.lit(p))
    tails = rows.where(F.col("_last")).select("_gk", F.slice(last_values, -in_tail, in_tail).alias("_tail"))
    hw = Window.partitionBy("_gk.k").orderBy("_gk.s").rowsBetween(-p, -1)
    halos = tails.select(
        "_gk", F.slice(F.reverse(F.flatten(F.collect_list("_tail").over(hw))), 1, p).alias("_halo"))
    joined = rows.join(halos, on="_gk", how="left")
    # the halo lists the values before the slice, most recent first
    prev = [F.when(F.col("_n") > j, F.col(f"_lag{j}"))
            .otherwise(F.try_element_at("_halo", F.lit(j + 1) - F.col("_n"))) for j in range(1, p + 1)]
    # oldest first, as a frame is accumulated
    vals = [*reversed(prev), F.col(value)]
    cnt = F.least(F.col("_n") + F.size("_halo"), F.lit(p + 1)).cast("bigint")
    total = None
    for v in vals:
        total = v if total is None else F.when(total.isNull(), v).when(v.isNull(), total).otherwise(total + v)
    n_vals = sum((v.isNotNull().cast("bigint") for v in vals), F.lit(0).cast("bigint"))
    own = joined if halo_rows is None else joined.where("_own")
    return own.select(
        *[F.col("_gk.k").alias(c) if c == key else F.col(c) for c in df.columns], cnt.alias("cnt"),
        F.when(n_vals > 0, total / n_vals).alias("avg_temp"),
    )


OVER_ROWS_COUNT_AVG_SQL = """
SELECT seq, id, timestamp, count(id) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM {view}
WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_rows_count_avg_sql(spark: SparkSession, view: str) -> DataFrame:
    """The plain SQL form with a named window (one task per key)."""
    return spark.sql(OVER_ROWS_COUNT_AVG_SQL.format(view=view))


def with_row_watermark(df: DataFrame, delay: int = 2, order: str = "seq", ts: str = "timestamp",
                       slices: int | None = None, initial_max=None) -> DataFrame:
    """Add ``watermark``: the largest ``ts`` among rows earlier in ``order``,
    minus ``delay``; null for the first row.

    This is a global running maximum, computed as a parallel two-phase scan
    over order ranges. ``initial_max`` is the largest ``ts`` seen before
    ``df`` (for micro-batches).
    """
    initial = None
    if initial_max is not None:
        initial = df.sparkSession.createDataFrame([(int(initial_max),)], "max_ts bigint")
    res = running(df, [], [order], [RunningAgg("max", F.col(ts), exclusive="max_ts_before",
                                               inclusive="max_ts")],
                  slices=slices, initial=initial)
    return res.drop("max_ts").withColumn("watermark", F.col("max_ts_before") - F.lit(delay)) \
        .drop("max_ts_before")


def late_rows(df: DataFrame, delay: int = 2, size: int = 10, order: str = "seq",
              ts: str = "timestamp", slices: int | None = None) -> DataFrame:
    """Rows at or behind the watermark of the rows before them, and whether
    their window had already closed (its end at or behind the watermark)."""
    marked = with_row_watermark(df, delay, order, ts, slices)
    behind = marked.where(F.col(ts) <= F.col("watermark"))
    return behind.select(
        order, "id", ts, "watermark",
        (window_end(ts, size) <= F.col("watermark")).alias("window_closed"),
    )
