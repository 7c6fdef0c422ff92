"""Declared schemas of the tables and records the jobs read."""

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("value", T.StringType()),
])

CHANGE_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMA_HISTORY = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("record", T.StringType()),
])

SENSOR_TEMP = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

# The CSV form of a reading: id, timestamp (epoch seconds), temperature.
SENSOR_CSV = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "change_log": CHANGE_LOG,
    "schema_history": SCHEMA_HISTORY,
    "sensor_temp": SENSOR_TEMP,
}
