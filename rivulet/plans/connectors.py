"""Jobs whose result goes to an external system: files, a key-value hash, a
search index, a message topic and a database table.

Each job returns the rows it writes, and writes them when given a
destination (a client factory, brokers or a connection). Writers that can be
retried are made idempotent: hash fields and table keys keep the latest
value, search documents carry ids, CSV goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.merge import as_target, current_rows, latest_per_key, merge_into
from rivulet.session import configure, new_work_dir
from rivulet.sinks import files, jdbc, kafka, kvhash, search
from rivulet.sources import read_table

# The declared output table of the CSV job.
SENSOR_OUT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "sensor_readings")


def csv_filter_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      sensor: str = "sensor_1", view: str = "sensor_csv") -> DataFrame:
    """SQL filter over the sensor table, inserted by position into the
    declared ``(id, temp)`` output and written as headerless CSV. Returns the
    rows read back from the written files."""
    return filter_to_csv(spark, _readings(spark, data_dir), out_dir, sensor, view)


def csv_files_filter_to_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None,
                            sensor: str = "sensor_1", view: str = "sensor_csv") -> DataFrame:
    """The same job over headerless sensor CSV files read with the declared
    schema (``id, timestamp, temperature``)."""
    from rivulet.sources import read_sensor_csv

    configure(spark)
    return filter_to_csv(spark, read_sensor_csv(spark, csv_path), out_dir, sensor, view)


def filter_to_csv(spark: SparkSession, readings: DataFrame, out_dir: str | None = None,
                  sensor: str = "sensor_1", view: str = "sensor_csv") -> DataFrame:
    """Register ``readings`` as ``view``, keep one sensor with SQL, insert
    ``(id, temperature)`` by position into the ``(id, temp)`` output and
    write it as headerless CSV."""
    readings.createOrReplaceTempView(view)
    q = spark.sql(f"SELECT id, temperature FROM {view} WHERE id = '{sensor.replace(chr(39), chr(39) * 2)}'")
    rows = files.insert_by_position(q, SENSOR_OUT)
    out = out_dir or new_work_dir(spark, "csv-output")
    files.write_csv(rows, out)
    return spark.read.schema(SENSOR_OUT).options(header="false").csv(out)


def latest_temperature_hash(spark: SparkSession, data_dir: str, connect=None,
                            name: str = "sensor_temp") -> DataFrame:
    """Latest non-null temperature of every sensor as text, the final state
    of the hash ``name``; with ``connect`` (a client factory) it is written."""
    rows = kvhash.latest_values(_readings(spark, data_dir))
    if connect is not None:
        kvhash.write_hash(rows, connect, name)
    return rows.select("field", "value")


def readings_to_search_index(spark: SparkSession, data_dir: str, connect=None,
                             index: str = "sensor") -> DataFrame:
    """One document per reading with every field as text and the seq as
    document id; with ``connect`` they are bulk-indexed."""
    docs = search.reading_documents(_readings(spark, data_dir))
    if connect is not None:
        search.bulk_index(docs, connect, index)
    return docs


def readings_to_text_topic(spark: SparkSession, data_dir: str, brokers: str | None = None,
                           topic: str = "sinktest") -> DataFrame:
    """Each reading's record text as a keyless message; with ``brokers`` it is
    published to ``topic``."""
    msgs = kafka.reading_text_messages(_readings(spark, data_dir))
    if brokers:
        kafka.write_kafka(msgs.select("value"), brokers, topic)
    return msgs


def upsert_latest_temperature(spark: SparkSession, data_dir: str, connect=None,
                              table: str = "sensor_temp", target_dir: str | None = None,
                              dialect: str = "standard", bulk: bool = False) -> DataFrame:
    """Upsert each sensor's latest non-null temperature into ``sensor_temp``
    by id; with ``bulk`` through a staging table, for large changes. The table's current rows come from the ``sensor_temp`` table;
    the merged table is returned (and, with ``connect``, the changed rows are
    upserted into the database table, which is idempotent)."""
    r = _readings(spark, data_dir)
    changes = latest_per_key(r.where(F.col("temperature").isNotNull())
                             .select("id", F.col("temperature").alias("temp"), "seq"),
                             ["id"], F.col("seq").cast("bigint"), ["temp"])
    target = as_target(read_table(spark, data_dir, "sensor_temp").select("id", "temp"), "bigint")
    merged = merge_into(target, changes.select(*target.columns), ["id"])
    if connect is not None:
        write = jdbc.bulk_upsert if bulk else jdbc.upsert
        write(changes.select("id", "temp"), connect, table, "id", ["temp"], dialect=dialect)
    if target_dir:
        merged.write.parquet(target_dir)
        merged = spark.read.parquet(target_dir)
    return current_rows(merged)
