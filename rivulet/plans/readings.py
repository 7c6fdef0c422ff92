"""Jobs over typed sensor readings (``sensor_readings``: seq, id, timestamp,
temperature). ``seq`` is the arrival order; ids are compared exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import event_time
from rivulet.operators import aggregates, udfs, windows
from rivulet.session import configure
from rivulet.sources import read_table

READINGS = "sensor_readings"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, READINGS)


def event_time_readings(spark: SparkSession, data_dir: str, unit: str = "seconds") -> DataFrame:
    """Readings as a table with renamed columns and an event-time column."""
    r = _readings(spark, data_dir)
    return r.select("seq", "id", F.col("timestamp").alias("ts"),
                    F.col("temperature").alias("temp"), event_time("timestamp", unit).alias("rt"))


def select_sensor_rows(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                       view: str = "sensor_readings") -> DataFrame:
    """One sensor's ``seq, id, temperature``, in the table language. The SQL
    spelling over the view registered here is :data:`SELECT_SENSOR_ROWS_SQL`;
    both plans push the id filter into the Parquet scan."""
    r = _readings(spark, data_dir)
    r.createOrReplaceTempView(view)
    return r.select("seq", "id", "temperature").where(F.col("id") == F.lit(sensor))


SELECT_SENSOR_ROWS_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = '{sensor}'"


def select_sensor_rows_sql(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                           view: str = "sensor_readings") -> DataFrame:
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(SELECT_SENSOR_ROWS_SQL.format(view=view, sensor=sensor.replace("'", "''")))


def partition_by_sensor(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Readings hash-partitioned by exact id: all rows of a sensor share a
    partition; the rows themselves are unchanged. The number of partitions is
    the session's for shuffles unless given."""
    given = [partitions] if partitions else []
    return _readings(spark, data_dir).repartition(*given, F.col("id"))


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean temperature per sensor (table-language form)."""
    return aggregates.group_count_avg(_readings(spark, data_dir))


def group_count_avg_sql(spark: SparkSession, data_dir: str, view: str = "sensor_readings") -> DataFrame:
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return aggregates.group_count_avg_sql(spark, view)


def avg_temp_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor through the aggregate function
    ``avg_temp``, also registered by name for SQL use."""
    r = _readings(spark, data_dir)
    udfs.register_avg_temp(spark)
    return r.groupBy("id").agg(udfs.avg_temp("temperature").alias("avg_temp"))


AVG_TEMP_SQL = "SELECT id, avg_temp(temperature) AS avg_temp FROM {view} GROUP BY id"


def avg_temp_udaf_sql(spark: SparkSession, data_dir: str, view: str = "sensor_readings") -> DataFrame:
    _readings(spark, data_dir).createOrReplaceTempView(view)
    udfs.register_avg_temp(spark)
    return spark.sql(AVG_TEMP_SQL.format(view=view))


def avg_temp_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sensor mean emitted as a retract stream of add and withdraw
    rows (the updating form of :func:`avg_temp_udaf`)."""
    return aggregates.retract_count_avg(_readings(spark, data_dir)) \
        .select("seq", "is_add", "id", "avg_temp")


def hash_code_column(spark: SparkSession, data_dir: str, factor: int = 23) -> DataFrame:
    """``seq, id, ts, hash_code``: the scalar function ``hash_code`` (also
    registered for SQL) applied to every id."""
    r = _readings(spark, data_dir).select("seq", "id", F.col("timestamp").alias("ts"))
    udfs.register_hash_code(spark, "hash_code", factor)
    out = r.withColumn("hash_code", udfs.hash_code(F.col("id"), factor))
    return out.select("seq", "id", "ts", "hash_code")


HASH_CODE_SQL = "SELECT seq, id, timestamp AS ts, hash_code(id) AS hash_code FROM {view}"


def hash_code_column_sql(spark: SparkSession, data_dir: str, factor: int = 23,
                         view: str = "sensor_readings") -> DataFrame:
    _readings(spark, data_dir).createOrReplaceTempView(view)
    udfs.register_hash_code(spark, "hash_code", factor)
    return spark.sql(HASH_CODE_SQL.format(view=view))


def split_id_lateral(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """Each reading joined laterally with the tokens of its id."""
    r = _readings(spark, data_dir).select("seq", "id", F.col("timestamp").alias("ts"))
    udfs.register_split_words(spark)
    return udfs.split_lateral(r, "id", sep).select("seq", "id", "ts", "pos", "word", "length")


SPLIT_ID_SQL = ("SELECT r.seq, r.id, r.timestamp AS ts, t.pos, t.word, t.length "
                "FROM {view} r, LATERAL split_words(r.id, '{sep}') t")


def split_id_lateral_sql(spark: SparkSession, data_dir: str, sep: str = "_",
                         view: str = "sensor_readings") -> DataFrame:
    _readings(spark, data_dir).createOrReplaceTempView(view)
    udfs.register_split_words(spark)
    return spark.sql(SPLIT_ID_SQL.format(view=view, sep=sep))


def running_max_by(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """For every reading, the whole record with its sensor's highest
    temperature so far (earliest on ties, nulls lowest)."""
    return aggregates.running_max_by(_readings(spark, data_dir), slices=slices)


def running_temperature_sum(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """For every reading, its sensor's running sum of temperature."""
    return aggregates.running_sum(_readings(spark, data_dir), slices=slices)


def parity_running_sum(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Timestamps keyed by 32-bit parity, with a running sum per key."""
    return aggregates.parity_running_sum(_readings(spark, data_dir), slices=slices)


def retract_count_avg(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Per-sensor count and mean as a retract stream."""
    return aggregates.retract_count_avg(_readings(spark, data_dir), slices=slices)


def over_rows_count_avg(spark: SparkSession, data_dir: str, slices: int | None = None) -> DataFrame:
    """Count and mean over each reading and its sensor's two previous
    readings in event time (table-language form, skew-safe)."""
    r = _readings(spark, data_dir)
    return windows.over_rows_count_avg(r, slices=slices).select(
        "seq", "id", "timestamp", "cnt", "avg_temp")


def over_rows_count_avg_sql(spark: SparkSession, data_dir: str, view: str = "sensor_readings") -> DataFrame:
    """The same result in SQL with a named window."""
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return windows.over_rows_count_avg_sql(spark, view)


def tumble_count_avg(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Count and mean per sensor in epoch-aligned tumbling windows."""
    return windows.tumble_count_avg(_readings(spark, data_dir), size=size)


def tumble_count_avg_sql(spark: SparkSession, data_dir: str, size: int = 10,
                         view: str = "sensor_readings") -> DataFrame:
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(windows.TUMBLE_COUNT_AVG_SQL.format(view=view, size=int(size)))


def late_rows(spark: SparkSession, data_dir: str, delay: int = 2, size: int = 10,
              slices: int | None = None) -> DataFrame:
    """Readings behind the watermark of the readings before them."""
    return windows.late_rows(_readings(spark, data_dir), delay, size, slices=slices)


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a wall-clock processing-time column ``proc_time``."""
    return _readings(spark, data_dir).withColumn("proc_time", F.current_timestamp())


def csv_filter_and_group(spark: SparkSession, data_dir: str, sensor: str = "sensor_6",
                         view: str = "sensor_table") -> DataFrame:
    """Over the typed table (``temp`` = temperature): the rows of one sensor
    (append result). The per-sensor count and mean retract result is
    :func:`csv_filter_and_group_agg`."""
    r = _readings(spark, data_dir).select("seq", "id", "timestamp", F.col("temperature").alias("temp"))
    r.createOrReplaceTempView(view)
    return r.where(F.col("id") == F.lit(sensor)).select("seq", "id", "temp")


CSV_FILTER_SQL = "SELECT seq, id, temp FROM {view} WHERE id = '{sensor}'"


def csv_filter_and_group_sql(spark: SparkSession, data_dir: str, sensor: str = "sensor_6",
                             view: str = "sensor_table") -> DataFrame:
    csv_filter_and_group(spark, data_dir, sensor, view)
    return spark.sql(CSV_FILTER_SQL.format(view=view, sensor=sensor.replace("'", "''")))


def csv_filter_and_group_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir).select("seq", "id", F.col("temperature").alias("temp"))
    return aggregates.retract_count_avg(r, value="temp")


def sensor_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, and the highest and lowest
    temperature with the seq of the reading that first reached it. Null
    temperatures are skipped. One mergeable aggregation, so a busy sensor's
    day is combined map-side before the shuffle."""
    r = _readings(spark, data_dir)
    t = F.col("temperature")
    day = F.to_date(F.timestamp_seconds("timestamp"))
    agg = r.groupBy("id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.max(F.when(t.isNotNull(), F.struct(t.alias("t"), (-F.col("seq")).alias("neg_seq")))).alias("hi"),
        F.min(F.when(t.isNotNull(), F.struct(t.alias("t"), F.col("seq").alias("seq")))).alias("lo"),
    )
    return agg.select(
        "id", "day", "n_readings",
        F.col("hi.t").alias("max_temp"), (-F.col("hi.neg_seq")).alias("max_seq"),
        F.col("lo.t").alias("min_temp"), F.col("lo.seq").alias("min_seq"))
