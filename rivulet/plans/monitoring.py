"""Jobs that watch the plant: silent sensors, temperatures over their device's threshold,
sudden jumps, waiting work orders, sites by the hour and gaps in the change feed.

"The row before this one of the same key" is always a running maximum over ranges of the
order, so a busy sensor or device is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import cdc
from rivulet.operators.periods import activity_periods
from rivulet.operators.scan import RunningAgg, running
from rivulet.plans.cdc import SERVER, WORK_ORDER, cdc_apply_devices, topic_of
from rivulet.plans.lines import valid_lines
from rivulet.plans.streams import run_readings_job
from rivulet.session import configure
from rivulet.sources import read_table
from rivulet.streaming import steps

#: Captured tables with a key, and the key.
KEYED_TABLES = {"factory.device": "device_id", "factory.work_order": "order_id", "audit.login": "id"}
DEVICE_THRESHOLD = T.StructType([T.StructField("device_id", T.LongType()), T.StructField("threshold", T.DoubleType())])


def _sensor(name: Column) -> Column:
    """A sensor's name as the device list spells it."""
    return F.lower(F.trim(name))


def _events(spark: SparkSession, data_dir: str, tables: list[str], server: str, image: T.StructType | None = None) -> DataFrame:
    """Each change message of the tables once, with its position and time in the log."""
    messages = read_table(configure(spark), data_dir, "change_log").where(F.col("topic").isin([topic_of(t, server) for t in tables]))
    parsed = cdc.data_messages(messages, server).select(*cdc.MESSAGE_ID, cdc.envelope(F.col("value"), image).alias("e"))
    source = F.col("e.source")
    return cdc.distinct_messages(parsed.select(
        *cdc.MESSAGE_ID, "e.op", "e.before", "e.after", source["ts_ms"].alias("log_ms"), source["file"].alias("log_file"),
        source["pos"].alias("log_pos"), source["row"].alias("log_row"))).where(F.col("op").isin(*cdc.OPS))


def _with_previous(events: DataFrame, keys: list[str], **values: Column) -> DataFrame:
    """``events`` with ``previous``: the values at the same key's event before in the log."""
    seen = F.struct(cdc.log_order().alias("log"), *[v.alias(name) for name, v in values.items()])
    return running(events.withColumn("log_index", cdc.log_index()), keys, ["log_index", "log_file", "log_pos", "log_row"],
                   [RunningAgg("max", seen, exclusive="previous")])


def _comparable(image: Column) -> Column:
    """The fields of a JSON row image that aren't null, sorted. Numbers are equal by value."""
    def field(entry: Column) -> Column:
        value = entry["value"]
        number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
        return F.struct(entry["key"].alias("name"), F.when(~number, value.cast("string")).alias("text"),
                        F.when(number, F.try_variant_get(value, "$", "double")).alias("number"),
                        F.when(number, F.try_variant_get(value, "$", "bigint")).alias("whole"))

    fields = F.map_entries(F.parse_json(image).cast("map<string,variant>"))
    return F.array_sort(F.transform(F.filter(fields, lambda e: ~F.is_variant_null(e["value"])), field))


def cdc_lost_changes(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Change messages that don't follow from the row as the feed last left it.

    An update or delete of an ``unknown row``, one whose before image isn't the last after
    image (``changed row``), or the creation of an ``existing row``: messages before it are
    missing. Snapshot reads always fit, so a complete feed gives no rows.
    """
    events = _events(spark, data_dir, list(KEYED_TABLES), server)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    key = F.coalesce(*[F.when(F.col("topic") == topic_of(t, server), F.get_json_object(image, f"$.{k}")) for t, k in KEYED_TABLES.items()])
    keyed = events.withColumn("row_key", key.cast("bigint")).where("row_key is not null")
    gone = F.col("op") == "d"
    found = _with_previous(keyed, ["topic", "row_key"], gone=gone, image=F.when(~gone, _comparable(F.col("after"))))
    absent = F.col("previous").isNull() | F.col("previous.gone")
    changes = F.col("op").isin("u", "d")
    kind = (F.when(changes & absent, "unknown row")
            .when(changes & ~_comparable(F.col("before")).eqNullSafe(F.col("previous.image")), "changed row")
            .when((F.col("op") == "c") & ~absent, "existing row"))
    return found.select(*cdc.MESSAGE_ID, "row_key", kind.alias("kind")).where("kind is not null")


def work_order_bottlenecks(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Per state: orders in it now, and how long finished stays in it took.

    A stay ends when the order gets another state or is deleted. Stays that began before
    the snapshot have no known length and count only while they last.
    """
    events = _events(spark, data_dir, ["factory.work_order"], server, WORK_ORDER)
    gone = F.col("op") == "d"
    keyed = events.select("op", "log_ms", "log_file", "log_pos", "log_row", gone.alias("gone"),
                          F.when(gone, F.col("before.order_id")).otherwise(F.col("after.order_id")).alias("order_id"),
                          F.when(~gone, F.col("after.state")).alias("state")).where("order_id is not null")
    turns = _with_previous(keyed, ["order_id"], gone=F.col("gone"), state=F.col("state"))
    turns = turns.where("previous is null or gone <> previous.gone or not state <=> previous.state").drop("previous", "log_index")
    turns = _with_previous(turns, ["order_id"], gone=F.col("gone"), state=F.col("state"), op=F.col("op"), began=F.col("log_ms"))
    begun = F.when(~F.col("gone"), F.struct("state", F.lit(1).alias("ongoing"), F.lit(None).cast("double").alias("seconds")))
    known = F.when(F.col("previous.op") != "r", (F.col("log_ms") - F.col("previous.began")) / 1000)
    ended = F.when(~F.col("previous.gone"), F.struct(F.col("previous.state").alias("state"), F.lit(-1).alias("ongoing"), known.alias("seconds")))
    stays = turns.select(F.inline(F.filter(F.array(begun, ended), lambda s: s.isNotNull())))
    return stays.groupBy("state").agg(F.sum("ongoing").alias("ongoing"), F.count("seconds").alias("finished"),
                                      F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds"))


def device_threshold_breaches(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Every reading with its device's threshold at that time, and whether it is above.

    Threshold changes and readings of a device are put in order of time, and the latest
    change in the log runs along. A later change never alters an earlier reading's row.
    """
    readings = read_table(configure(spark), data_dir, "sensor_readings")
    devices = read_table(spark, data_dir, "sensor_devices").select(F.col("id").alias("sensor"), "device_id")
    placed = readings.join(devices, _sensor(F.col("id")) == F.col("sensor"), "left").select(
        "seq", "id", "timestamp", "temperature", "device_id", F.col("timestamp").alias("at"))
    events = _events(spark, data_dir, ["factory.device"], server, DEVICE_THRESHOLD)
    gone = F.col("op") == "d"
    # Changes from before the first reading count as made then, so that ranges of time stay even.
    first = readings.agg(F.min("timestamp").alias("t")).select("t").scalar()
    changes = events.select(F.when(gone, F.col("before.device_id")).otherwise(F.col("after.device_id")).alias("device_id"),
                            F.greatest(F.ceil(F.col("log_ms") / 1000), first).alias("at"),
                            F.struct(cdc.log_order().alias("log"), F.when(~gone, F.col("after.threshold")).alias("threshold")).alias("change"))
    both = placed.unionByName(changes.where("device_id is not null"), allowMissingColumns=True)
    both = both.withColumns({"is_reading": F.col("seq").isNotNull(), "device": F.coalesce("device_id", F.lit(-1))})
    known = running(both, ["device"], ["at", "is_reading"], [RunningAgg("max", F.col("change"), inclusive="latest")])
    threshold = F.when(F.col("device_id").isNotNull(), F.col("latest.threshold"))
    return known.where("is_reading").select("seq", "id", "timestamp", "temperature", "device_id", threshold.alias("threshold")).withColumn(
        "breach", F.coalesce(F.col("temperature") > F.col("threshold"), F.lit(False)))


def sensor_outages(spark: SparkSession, data_dir: str, longest_gap: int = 60) -> DataFrame:
    """Periods of more than ``longest_gap`` seconds without a report of a sensor.

    ``back_at`` is null for a sensor silent until the end of the table.
    """
    reports = read_table(configure(spark), data_dir, "sensor_readings").select(_sensor(F.col("id")).alias("id"), "timestamp").distinct()
    gaps = running(reports, ["id"], ["timestamp"], [RunningAgg("max", F.col("timestamp"), exclusive="last_seen")])
    gaps = gaps.select("id", "last_seen", F.col("timestamp").alias("back_at"), (F.col("timestamp") - F.col("last_seen")).alias("seconds"))
    end = reports.agg(F.max("timestamp").alias("t")).select("t").scalar()
    silent = reports.groupBy("id").agg(F.max("timestamp").alias("last_seen")).select(
        "id", "last_seen", F.lit(None).cast("bigint").alias("back_at"), (end - F.col("last_seen")).alias("seconds"))
    return gaps.unionByName(silent).where(F.col("seconds") > longest_gap)


def site_hourly_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None, server: str = SERVER) -> DataFrame:
    """Sensors, readings, mean and highest temperature per plant site and UTC hour.

    Invalid lines go to the quarantine table. Sensors without a known device count under
    the null site. Readings are summed per sensor and hour before anything is joined.
    """
    hour = F.floor(F.col("timestamp") / 3600) * 3600
    hourly = valid_lines(spark, data_dir, quarantine_dir).groupBy(_sensor(F.col("id")).alias("sensor"), hour.alias("hour")).agg(
        F.count("*").alias("n"), F.sum("temperature").alias("total"), F.max("temperature").alias("highest"))
    devices = read_table(spark, data_dir, "sensor_devices").select(F.col("id").alias("sensor"), "device_id")
    sites = cdc_apply_devices(spark, data_dir, server=server).select("device_id", "site")
    placed = hourly.join(devices, "sensor", "left").join(sites, "device_id", "left")
    return placed.groupBy("site", F.timestamp_seconds("hour").alias("hour_start")).agg(
        F.count("*").alias("sensors"), F.sum("n").alias("readings"), (F.sum("total") / F.sum("n")).alias("avg_temp"),
        F.max("highest").alias("max_temp"))


def temperature_jump_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None, degrees: float = 10.0) -> DataFrame:
    """Streaming: readings that differ from their sensor's reading before by more than
    ``degrees``. The last reading of each sensor is kept across micro-batches and restarts."""
    return run_readings_job(spark, data_dir, "temperature-jumps", steps.temperature_jump_step(degrees), "last",
                            "seq bigint, id string, previous_temp double, temperature double", work_dir, max_files_per_trigger)


def sensor_activity_periods(spark: SparkSession, data_dir: str, longest_gap: int = 60) -> DataFrame:
    """Periods in which a sensor reported at least every ``longest_gap`` seconds.

    Readings of one sensor in the same ``longest_gap`` seconds surely belong together and are
    added up first. So a sensor gives the table function one row for each such stretch at
    most, however often it reports.
    """
    readings = read_table(configure(spark), data_dir, "sensor_readings")
    stretch = F.floor(F.col("timestamp") / F.lit(max(1, longest_gap)))
    stretches = readings.groupBy(_sensor(F.col("id")).alias("id"), stretch.alias("stretch")).agg(
        F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("last"),
        F.count("*").alias("readings"), F.count("temperature").alias("measured"), F.sum("temperature").alias("total")).drop("stretch")
    found = activity_periods(stretches.asTable(), F.lit("id"), F.lit("timestamp"), F.lit(longest_gap), F.lit("last"))
    return found.select("id", "started", "ended", "readings", F.when(F.col("measured") > 0, F.col("total") / F.col("measured")).alias("avg_temp"))
