"""Jobs over captured database changes (``change_log``) and the capture's
DDL history (``schema_history``).

Filters on ``topic`` reach the Parquet scan. Jobs that count messages drop
redelivered copies first; jobs that keep the latest event per key do not
need to, since a copy can only tie with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import cdc
from rivulet.operators.highest import highest_over_time
from rivulet.operators.merge import as_target, current_rows, merge_into
from rivulet.session import configure, new_work_dir
from rivulet.sinks import tables
from rivulet.sources import read_table

CHANGES = "change_log"
HISTORY = "schema_history"
SERVER = "plant"
DEFAULT_DATABASES = ["factory"]
DEFAULT_TABLES = ["factory.device", "factory.work_order", "factory.tag"]

WORK_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("note", T.StringType()),
    T.StructField("opened_at", T.LongType()),
])

# The tag table as its changelog consumer declares it: code INT NOT NULL and
# a column literally named "table".
TAG = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("table", T.StringType()),
])


def topic_of(db_table: str, server: str = SERVER) -> str:
    return f"{server}.{db_table}"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, CHANGES)


def _table_events(spark: SparkSession, data_dir: str, db_table: str, server: str = SERVER,
                  distinct: bool = True, image_schema: T.StructType | None = None) -> DataFrame:
    """Parsed change events of one captured table."""
    return table_events_of(_messages(spark, data_dir), db_table, server, distinct, image_schema)


# ---- message-level transforms (a batch table or a stream of messages) ------

def table_events_of(messages: DataFrame, db_table: str, server: str = SERVER,
                    distinct: bool = True, image_schema: T.StructType | None = None) -> DataFrame:
    """Parsed change events of one captured table (topic filter first, so it
    reaches the scan); with ``image_schema`` the row images come out typed
    from the same single parse."""
    m = cdc.data_messages(messages.where(F.col("topic") == topic_of(db_table, server)), server)
    ev = cdc.parse_envelope(m, image_schema)
    return cdc.distinct_messages(ev) if distinct else ev


def all_events_of(messages: DataFrame, server: str = SERVER, keep=None) -> DataFrame:
    """Parsed change events of every captured table, each message once.

    Copies are dropped after parsing and after the optional ``keep``
    condition: copies parse to equal rows, so the shuffle then carries only
    kept events and only the fields a job goes on to use, not the whole
    JSON value."""
    ev = cdc.parse_envelope(cdc.data_messages(messages, server))
    if keep is not None:
        ev = ev.where(keep)
    return cdc.distinct_messages(ev)


def parse_envelope_of(messages: DataFrame, server: str = SERVER) -> DataFrame:
    return all_events_of(messages, server).select(
        "topic", "partition", "offset", "op", "before", "after", "ts_ms", "db", "table_name",
        "log_file", "log_pos", "log_row", "snapshot", "txn_id", "txn_order")


def table_filter_of(messages: DataFrame, databases: list[str] | None = None,
                    tables_: list[str] | None = None, server: str = SERVER) -> DataFrame:
    keep = cdc.table_condition(databases or DEFAULT_DATABASES, tables_ or DEFAULT_TABLES)
    return all_events_of(messages, server, keep).select("topic", "partition", "offset", "db", "table_name")


def raw_strings_of(messages: DataFrame, databases: list[str] | None = None,
                   tables_: list[str] | None = None, server: str = SERVER) -> DataFrame:
    m = cdc.data_messages(messages, server)
    e = m.select("*", cdc.envelope(F.col("value")).alias("_e")).select(
        "*", F.col("_e.source.db").alias("db"), F.col("_e.source.table").alias("table_name"))
    kept = cdc.filter_tables(e, databases or DEFAULT_DATABASES, tables_ or DEFAULT_TABLES)
    return cdc.raw_event_text(cdc.distinct_messages(kept.select(
        "topic", "partition", "offset", "timestamp", "key", "value")))


def flat_json_of(messages: DataFrame, database: str = "factory", server: str = SERVER) -> DataFrame:
    return cdc.flat_json(all_events_of(messages, server, F.col("db") == database))


def typed_changelog_of(messages: DataFrame, server: str = SERVER, validator=None) -> DataFrame:
    return cdc.changelog_rows(table_events_of(messages, "factory.tag", server, image_schema=TAG),
                              TAG, validator)


def snapshot_then_log_of(messages: DataFrame, database: str = "factory",
                         server: str = SERVER) -> DataFrame:
    ev = all_events_of(messages, server, F.col("db") == database)
    return ev.select("topic", "partition", "offset", "op", cdc.phase(F.col("snapshot")).alias("phase"),
                     "log_file", "log_pos", "log_row")


def json_change_feed_of(messages: DataFrame, databases: list[str] | None = None,
                        tables_: list[str] | None = None, server: str = SERVER) -> DataFrame:
    dbs = databases or DEFAULT_DATABASES
    tbls = [t for t in (tables_ or ["factory.work_order"]) if t.split(".", 1)[0] in dbs]
    topics = [topic_of(t, server) for t in tbls] + [cdc.marker_topic(server)]
    m = messages.where(F.col("topic").isin(topics))
    return cdc.distinct_messages(m).select("topic", "partition", "offset", "key", "value")


# ---- batch jobs -------------------------------------------------------------

def cdc_parse_envelope(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Typed envelope columns of every change message (markers and
    tombstones skipped, payload wrapper removed)."""
    return parse_envelope_of(_messages(spark, data_dir), server)


def cdc_table_filter(spark: SparkSession, data_dir: str, databases: list[str] | None = None,
                     tables_: list[str] | None = None, server: str = SERVER) -> DataFrame:
    """Change events of the listed databases and ``db.table`` names."""
    return table_filter_of(_messages(spark, data_dir), databases, tables_, server)


def cdc_raw_strings(spark: SparkSession, data_dir: str, databases: list[str] | None = None,
                    tables_: list[str] | None = None, server: str = SERVER) -> DataFrame:
    """Every change of the selected tables as one JSON string of topic, key
    and value, nothing reshaped."""
    return raw_strings_of(_messages(spark, data_dir), databases, tables_, server)


def cdc_flat_json(spark: SparkSession, data_dir: str, database: str = "factory",
                  server: str = SERVER) -> DataFrame:
    """Each change of ``database`` as flat JSON parts: db, table, before and
    after objects without null fields, and the operation spelled out."""
    return flat_json_of(_messages(spark, data_dir), database, server)


def cdc_typed_changelog(spark: SparkSession, data_dir: str, server: str = SERVER,
                        validator=None) -> DataFrame:
    """Changes of the keyless tag table as typed changelog rows."""
    return typed_changelog_of(_messages(spark, data_dir), server, validator)


TAG_RETRACT_SQL = """
SELECT partition, offset, sub, row_kind IN ('+I', '+U') AS is_add, code
FROM {view}
"""


def cdc_sql_retract(spark: SparkSession, data_dir: str, server: str = SERVER,
                    view: str = "tag_source") -> DataFrame:
    """The tag table declared with one column, ``code INT``, and queried in
    SQL; each changelog row becomes an add or withdraw row."""
    cl = cdc_typed_changelog(spark, data_dir, server)
    cl.select("partition", "offset", "sub", "row_kind", "code").createOrReplaceTempView(view)
    return spark.sql(TAG_RETRACT_SQL.format(view=view))


def cdc_snapshot_then_log(spark: SparkSession, data_dir: str, database: str = "factory",
                          server: str = SERVER) -> DataFrame:
    """Every change of ``database`` tagged with its phase (snapshot or log)
    and log position; ordering by position puts each table's snapshot first."""
    return snapshot_then_log_of(_messages(spark, data_dir), database, server)


def cdc_json_change_feed(spark: SparkSession, data_dir: str, databases: list[str] | None = None,
                         tables_: list[str] | None = None, server: str = SERVER) -> DataFrame:
    """Messages of the included tables (tombstones included) and all
    transaction markers, with key and value exactly as stored."""
    return json_change_feed_of(_messages(spark, data_dir), databases, tables_, server)


def cdc_current_tags(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Current content of the keyless tag table: distinct rows with their
    positive net number of copies."""
    ev = _table_events(spark, data_dir, "factory.tag", server, image_schema=TAG)
    return cdc.bag_from_changes(ev, TAG).select("code", "table", "copies")


def _merge_current(spark: SparkSession, changes: DataFrame, key: str, columns: list[str],
                   target_dir: str | None, name: str) -> DataFrame:
    """Merge a change set into the versioned target and return its live rows."""
    root = target_dir or new_work_dir(spark, name)
    target = tables.read_current(spark, root)
    if target is None:
        target = as_target(changes.limit(0).drop("_deleted", "_version"),
                           changes.schema["_version"].dataType.simpleString())
    for field in changes.schema:
        if field.name not in target.columns:  # the table has got a column since
            target = target.withColumn(field.name, F.lit(None).cast(field.dataType))
    merged = merge_into(target, changes.select(*target.columns), [key])
    path = tables.commit(merged, root)
    return current_rows(spark.read.parquet(path)).select(key, *columns)


def cdc_apply_work_orders(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                          server: str = SERVER) -> DataFrame:
    """Apply the work-order change feed in log order and merge the result
    into the target table by order_id (deletes remove rows; replaying the
    same feed leaves the target unchanged)."""
    ev = _table_events(spark, data_dir, "factory.work_order", server, distinct=False,
                       image_schema=WORK_ORDER)
    changes = cdc.apply_changes(ev, WORK_ORDER, "order_id")
    cols = [f.name for f in WORK_ORDER.fields if f.name != "order_id"]
    return _merge_current(spark, changes, "order_id", cols, target_dir, "work-orders")


def table_image_schema(spark: SparkSession, data_dir: str, table_id: str) -> T.StructType:
    """Row-image schema of ``table_id`` from the schema history (its current
    columns in position order). The column list is tiny and is the only
    thing brought to the driver."""
    cols = cdc.current_table_schemas(read_table(spark, data_dir, HISTORY)) \
        .where(F.col("table_id") == table_id) \
        .select("column_name", "position", "type_name").collect()
    if not cols:
        raise ValueError(f"table {table_id} has no current definition in the schema history")
    return cdc.image_schema_from_columns([(r[0], r[1], r[2]) for r in cols])


def cdc_apply_devices(spark: SparkSession, data_dir: str, target_dir: str | None = None,
                      server: str = SERVER) -> DataFrame:
    """Apply the device change feed with the table's current (widest) schema
    from the schema history; images from before a column existed read it as
    null. Merged into the target by device_id."""
    configure(spark)
    schema = table_image_schema(spark, data_dir, "factory.device")
    ev = _table_events(spark, data_dir, "factory.device", server, distinct=False, image_schema=schema)
    changes = cdc.apply_changes(ev, schema, "device_id")
    cols = [f.name for f in schema.fields if f.name != "device_id"]
    return _merge_current(spark, changes, "device_id", cols, target_dir, "devices")


def cdc_device_history(spark: SparkSession, data_dir: str, server: str = SERVER,
                       slices: int | None = None) -> DataFrame:
    """The device table as a history of versions: each version's columns
    (current schema from the schema history), the log position where it
    became valid, where it was replaced or deleted, and whether it is
    current. Redelivered messages are dropped first."""
    configure(spark)
    schema = table_image_schema(spark, data_dir, "factory.device")
    ev = _table_events(spark, data_dir, "factory.device", server, image_schema=schema)
    return cdc.version_history(ev, schema, "device_id", slices=slices)


def cdc_count_by_state(spark: SparkSession, data_dir: str, server: str = SERVER,
                       slices: int | None = None) -> DataFrame:
    """Current number of work orders per state, folded from a retract stream
    that withdraws an order's old state and adds its new one at each change."""
    ev = _table_events(spark, data_dir, "factory.work_order", server, image_schema=WORK_ORDER)
    changes = cdc.value_count_changes(ev, WORK_ORDER, "order_id", "state", slices=slices)
    return cdc.counts_from_retractions(changes, "state")


def cdc_state_retractions(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """The retract stream behind :func:`cdc_count_by_state`."""
    ev = _table_events(spark, data_dir, "factory.work_order", server, image_schema=WORK_ORDER)
    return cdc.value_count_changes(ev, WORK_ORDER, "order_id", "state")


def cdc_transactions(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Per transaction: BEGIN/END seen, announced and received event counts,
    and completeness."""
    return cdc.transaction_summary(_messages(spark, data_dir), server)


def cdc_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current columns and primary key of each captured table."""
    configure(spark)
    return cdc.current_table_schemas(read_table(spark, data_dir, HISTORY))


def cdc_schema_at_change(spark: SparkSession, data_dir: str, server: str = SERVER) -> DataFrame:
    """Every change decoded with the columns and types that its table had at that point
    of the log, one row per change and column."""
    messages = cdc.distinct_messages(cdc.data_messages(_messages(spark, data_dir), server))
    return cdc.columns_at_change(messages, read_table(spark, data_dir, HISTORY))


PLACED_DEVICE = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])


def site_highest_threshold(spark: SparkSession, data_dir: str, server: str = SERVER,
                           slices: int | None = None) -> DataFrame:
    """The highest device threshold of each site as it changes along the log: the old
    result is withdrawn, then the new one added. When the highest goes, the next one
    comes back."""
    ev = _table_events(spark, data_dir, "factory.device", server, image_schema=PLACED_DEVICE)
    versions = cdc.version_history(ev, PLACED_DEVICE, "device_id", slices=slices)
    position = lambda end: F.when(F.col(f"valid_{end}_pos").isNotNull(), F.struct(
        F.col(f"valid_{end}_file").alias("file"), F.col(f"valid_{end}_pos").alias("pos"), F.col(f"valid_{end}_row").alias("row")))
    spans = versions.select("site", F.col("threshold").alias("value"), position("from").alias("since"), position("to").alias("until"))
    found = highest_over_time(spans, ["site"], cdc.log_index("since.file", "since.pos"), cdc.log_index("until.file", "until.pos"), slices)
    return found.select(F.col("at.file").alias("log_file"), F.col("at.pos").alias("log_pos"), F.col("at.row").alias("log_row"),
                        "site", "is_add", F.col("value").alias("max_threshold"))
