"""Change-data-capture events delivered as JSON messages on a topic.

A message has ``topic`` (``<server>.<db>.<table>``), ``partition``,
``offset``, ``timestamp``, a JSON ``key`` and a JSON ``value`` holding the
change envelope: ``before`` and ``after`` row images, ``op`` (``r`` snapshot
read, ``c`` create, ``u`` update, ``d`` delete), ``ts_ms``, ``source``
(db, table, binlog ``file``/``pos``/``row``, ``snapshot``) and
``transaction``. The envelope may be wrapped as ``{"schema":..,"payload":..}``.
A delete is followed by a tombstone (null value); transaction markers arrive
on ``<server>.transaction``. The same message may be delivered twice.

Everything here is a projection, filter or keyed aggregation over those
messages, so it runs the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.merge import latest_per_key
from rivulet.operators.scan import RunningAgg, running

SOURCE = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("thread", T.LongType()),
    T.StructField("query", T.StringType()),
])

TRANSACTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("total_order", T.LongType()),
    T.StructField("data_collection_order", T.LongType()),
])

# Row images stay JSON text here; typed projections parse them later.
ENVELOPE = T.StructType([
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", SOURCE),
    T.StructField("transaction", TRANSACTION),
])

MARKER = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("data_collections", T.ArrayType(T.StructType([
        T.StructField("data_collection", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]))),
])

MESSAGE_ID = ["topic", "partition", "offset"]
OPS = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def marker_topic(server: str) -> str:
    return f"{server}.transaction"


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies dropped.

    On a stream, every message id is kept as state, however late a partition
    comes: a watermark would drop its messages. The session's state store
    should be RocksDB, which holds that state on disk.
    """
    return df.dropDuplicates(MESSAGE_ID)


def data_messages(df: DataFrame, server: str = "plant") -> DataFrame:
    """Change messages only: no transaction markers, no tombstones."""
    return df.where((F.col("topic") != marker_topic(server)) & F.col("value").isNotNull())


def envelope_schema(image_schema: T.StructType | None = None) -> T.StructType:
    """The envelope schema; with ``image_schema`` the row images are parsed
    as typed structs in the same pass instead of kept as JSON text."""
    if image_schema is None:
        return ENVELOPE
    return T.StructType([T.StructField(f.name, image_schema) if f.name in ("before", "after") else f
                         for f in ENVELOPE.fields])


def envelope(value: Column, image_schema: T.StructType | None = None, fields: list[str] | None = None) -> Column:
    """The change envelope of a JSON value, unwrapping an optional payload. With
    ``fields`` only these are parsed, which spares copying the row images."""
    env = envelope_schema(image_schema)
    if fields is not None:
        env = T.StructType([env[name] for name in fields])
    w = F.from_json(value, T.StructType(env.fields + [T.StructField("payload", T.StringType())]))
    inner = F.from_json(w["payload"], env)
    plain = F.struct(*[w[f.name].alias(f.name) for f in env.fields])
    return F.when(w["payload"].isNotNull(), inner).otherwise(plain)


def parse_envelope(df: DataFrame, image_schema: T.StructType | None = None) -> DataFrame:
    """Typed envelope columns for each change message.

    Adds ``op, before, after`` (JSON text, or structs of ``image_schema``
    when given), ``ts_ms``, ``db``, ``table_name``, ``log_file``,
    ``log_pos``, ``log_row``, ``log_ms`` (the time of the change),
    ``snapshot``, ``txn_id`` and ``txn_order`` next to the message coordinates. Each value is parsed once.
    """
    keep = [c for c in ("topic", "partition", "offset", "timestamp", "key") if c in df.columns]
    e = df.select(*keep, envelope(F.col("value"), image_schema).alias("_e"))
    return e.select(
        *keep,
        F.col("_e.op").alias("op"),
        F.col("_e.before").alias("before"),
        F.col("_e.after").alias("after"),
        F.col("_e.ts_ms").alias("ts_ms"),
        F.col("_e.source.db").alias("db"),
        F.col("_e.source.table").alias("table_name"),
        F.col("_e.source.file").alias("log_file"),
        F.col("_e.source.pos").alias("log_pos"),
        F.col("_e.source.row").alias("log_row"),
        F.col("_e.source.ts_ms").alias("log_ms"),
        F.col("_e.source.snapshot").alias("snapshot"),
        F.col("_e.transaction.id").alias("txn_id"),
        F.col("_e.transaction.total_order").alias("txn_order"),
    )


def log_order(prefix: str = "log_") -> Column:
    """Position in the change log: (file, pos, row), file compared as text."""
    return F.struct(F.col(prefix + "file").alias("file"), F.col(prefix + "pos").alias("pos"),
                    F.col(prefix + "row").alias("row"))


def log_index(file_col: str = "log_file", pos_col: str = "log_pos") -> Column:
    """A 64-bit number increasing with (file, pos): the file's numeric suffix
    times 2^32 plus the position. Used to cut the log into ranges."""
    num = F.regexp_extract(F.col(file_col), r"([0-9]+)$", 1).try_cast("bigint")
    return F.coalesce(num, F.lit(0)) * F.lit(4294967296) + F.coalesce(F.col(pos_col), F.lit(0))


def _names(names: list[str] | str) -> list[str]:
    """A list of names, which may be given as comma-separated text."""
    return [n.strip() for n in names.split(",")] if isinstance(names, str) else list(names)


def table_condition(databases: list[str] | str, tables: list[str] | str) -> Column:
    """Source db listed and ``db.table`` listed (exact, case-sensitive)."""
    full = F.concat_ws(".", F.col("db"), F.col("table_name"))
    return F.col("db").isin(_names(databases)) & full.isin(_names(tables))


def filter_tables(df: DataFrame, databases: list[str], tables: list[str]) -> DataFrame:
    """Keep events of the listed databases and ``db.table`` names."""
    return df.where(table_condition(databases, tables))


def phase(snapshot: Column) -> Column:
    """``snapshot`` for snapshot reads (``true`` or ``last``), else ``log``."""
    return F.when(snapshot.isin("true", "last"), F.lit("snapshot")).otherwise(F.lit("log"))


def image_without_nulls(image: Column) -> Column:
    """A JSON object text with null-valued fields removed; ``{}`` for null.

    Parsed as ``map<string, variant>`` so values keep their JSON types.
    """
    as_map = F.parse_json(image).cast("map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~F.is_variant_null(v))
    return F.when(image.isNull(), F.lit("{}")).otherwise(F.to_json(kept))


def flat_json(events: DataFrame, topic_parts: tuple[int, int] = (1, 2)) -> DataFrame:
    """Each event as ``db, table_name`` (dot-separated topic parts, zero-based
    1 and 2), ``before``/``after`` JSON objects without null fields (``{}``
    when absent) and ``op`` spelled out."""
    parts = F.split(F.col("topic"), r"\.", -1)
    op = F.col("op")
    spelled = F.when(op == "r", "READ").when(op == "c", "CREATE") \
        .when(op == "u", "UPDATE").when(op == "d", "DELETE")
    return events.select(
        "topic", "partition", "offset",
        F.try_element_at(parts, F.lit(topic_parts[0] + 1)).alias("db"),
        F.try_element_at(parts, F.lit(topic_parts[1] + 1)).alias("table_name"),
        image_without_nulls(F.col("before")).alias("before"),
        image_without_nulls(F.col("after")).alias("after"),
        spelled.alias("op"),
    )


def raw_event_text(df: DataFrame) -> DataFrame:
    """One unreshaped JSON string per message: ``topic``, ``key`` (parsed, or
    null) and ``value`` (the envelope, payload wrapper removed)."""
    v = F.parse_json(F.col("value"))
    env = F.coalesce(F.try_variant_get(v, "$.payload", "variant"), v)
    event = F.to_json(
        F.struct(F.col("topic").alias("topic"), F.try_parse_json(F.col("key").cast("string")).alias("key"),
                 env.alias("value")),
        {"ignoreNullFields": "false"},
    )
    return df.select("topic", "partition", "offset", event.alias("event"))


# ---- typed changelog --------------------------------------------------------

def _images(events: DataFrame, image_schema: T.StructType) -> tuple[Column, Column]:
    """Typed before and after images: parsed from JSON text, or taken as they
    are when the events were parsed with ``image_schema`` already."""
    if isinstance(events.schema["after"].dataType, T.StructType):
        return F.col("before"), F.col("after")
    return F.from_json(F.col("before"), image_schema), F.from_json(F.col("after"), image_schema)


def changelog_rows(events: DataFrame, image_schema: T.StructType,
                   validator: Column | None = None) -> DataFrame:
    """Typed changelog rows with row kinds ``+I``, ``-U``, ``+U``, ``-D``.

    Reads and creates give ``+I`` of the after image; an update gives ``-U``
    of the before image (``sub`` 0) then ``+U`` of the after image (``sub``
    1); a delete gives ``-D`` of the before image. Fields outside
    ``image_schema`` are ignored, missing ones are null. ``validator`` is a
    predicate over the image columns; a row failing it fails the job.
    """
    before, after = _images(events, image_schema)

    def row(sub: int, kind: str, img: Column) -> Column:
        return F.struct(F.lit(sub).alias("sub"), F.lit(kind).alias("row_kind"), img.alias("img"))

    op = F.col("op")
    rows = (
        F.when(op.isin("r", "c"), F.array(row(0, "+I", after)))
        .when(op == "u", F.array(row(0, "-U", before), row(1, "+U", after)))
        .when(op == "d", F.array(row(0, "-D", before)))
    )
    keep = [c for c in ("partition", "offset") if c in events.columns]
    out = events.select(*keep, F.inline(rows)).select(
        *keep, "sub", "row_kind", *[F.col("img." + f.name).alias(f.name) for f in image_schema.fields])
    if validator is not None:
        out = out.where(F.when(validator, F.lit(True)).otherwise(
            F.raise_error(F.lit("changelog row rejected by validator"))))
    return out


def retract_rows(changelog: DataFrame) -> DataFrame:
    """Retract form of a changelog: ``+I``/``+U`` add, ``-U``/``-D`` withdraw."""
    return changelog.withColumn("is_add", F.col("row_kind").isin("+I", "+U"))


def bag_from_changes(events: DataFrame, image_schema: T.StructType) -> DataFrame:
    """Current content of a keyless table (a bag) from its change events.

    Reads and creates add one copy of the after image, deletes remove one of
    the before image, updates do both. Copies are summed per distinct row
    (nulls equal) and only rows with a positive net count remain. The result
    does not depend on event order.
    """
    cl = changelog_rows(events, image_schema)
    names = [f.name for f in image_schema.fields]
    weight = F.when(F.col("row_kind").isin("+I", "+U"), 1).otherwise(-1)
    return (
        cl.groupBy(*names).agg(F.sum(weight).cast("bigint").alias("copies"))
        .where(F.col("copies") > 0)
    )


def keyed_changes(events: DataFrame, image_schema: T.StructType, key: str) -> DataFrame:
    """Per event: its key (from the after image, or before for deletes), the
    typed after image, a delete flag and its log position."""
    before, after = _images(events, image_schema)
    is_delete = F.col("op") == "d"
    keyed = events.where(F.col("op").isin(*OPS)).select(
        F.when(is_delete, before[key]).otherwise(after[key]).alias(key),
        after.alias("after"),
        is_delete.alias("is_delete"),
        log_order().alias("log"),
    )
    # an event whose image carries no key value belongs to no row
    return keyed.where(F.col(key).isNotNull())


def apply_changes(events: DataFrame, image_schema: T.StructType, key: str) -> DataFrame:
    """The latest event per key in log order, as a merge-ready change set:
    the image columns plus ``_deleted`` and ``_version`` (log position)."""
    ch = keyed_changes(events, image_schema, key)
    names = [f.name for f in image_schema.fields if f.name != key]
    flat = ch.select(key, *[F.col("after." + n).alias(n) for n in names], "is_delete", "log")
    return latest_per_key(flat, [key], F.col("log"), names, deleted=F.col("is_delete"))


def current_table(events: DataFrame, image_schema: T.StructType, key: str) -> DataFrame:
    """Rows of a keyed table after applying all its events: deleted keys are
    absent, others show their last after image."""
    applied = apply_changes(events, image_schema, key)
    return applied.where(~F.col("_deleted")).select(*[f.name for f in image_schema.fields])


def value_count_changes(events: DataFrame, image_schema: T.StructType, key: str, column: str,
                        slices: int | None = None) -> DataFrame:
    """Retractions and additions of per-value counts as rows change.

    For each event of a key, in log order: ``-1`` for the value the key held
    before (as last applied) and ``+1`` for its new value; a delete only
    withdraws. The previous value is a running "latest by log position" per
    key, computed as a two-phase scan so a busy key is not one task.
    Output: ``key, log position, sub, is_add, <column>``.
    """
    ch = keyed_changes(events, image_schema, key).select(
        key, "log", F.col("after." + column).alias("_new"), "is_delete",
        log_index("log.file", "log.pos").alias("_log_index"))
    ch = ch.withColumn("_new", F.when(F.col("is_delete"), F.lit(None)).otherwise(F.col("_new")))
    latest = F.struct(F.col("log").alias("log"), F.col("is_delete").alias("gone"),
                      F.col("_new").alias("value"))
    res = running(ch, [key], ["_log_index", "log"], [RunningAgg("max", latest, exclusive="_prev")],
                  slices=slices)
    prev = F.when(~F.col("_prev.gone"), F.col("_prev.value"))
    pairs = F.filter(
        F.array(
            F.struct(F.lit(0).alias("sub"), F.lit(False).alias("is_add"), prev.alias(column)),
            F.struct(F.lit(1).alias("sub"), F.lit(True).alias("is_add"), F.col("_new").alias(column)),
        ),
        lambda r: r[column].isNotNull() & ~(r["is_add"] & F.col("is_delete")),
    )
    return res.select(key, "log", F.inline(pairs))


def counts_from_retractions(changes: DataFrame, column: str) -> DataFrame:
    """Fold a retract stream of values into the current count per value."""
    w = F.when(F.col("is_add"), 1).otherwise(-1)
    return changes.groupBy(column).agg(F.sum(w).cast("bigint").alias("cnt")) \
        .where(F.col("cnt") > 0)


# ---- transactions -----------------------------------------------------------

def transaction_summary(messages: DataFrame, server: str = "plant") -> DataFrame:
    """Per transaction id: markers seen, announced and received event counts,
    and whether it is complete (END seen and counts equal)."""
    m = messages.where(F.col("topic") == marker_topic(server)) \
        .select(F.from_json("value", MARKER).alias("m"))
    markers = m.groupBy(F.col("m.id").alias("txn_id")).agg(
        F.max(F.col("m.status") == "BEGIN").alias("begin_seen"),
        F.max(F.col("m.status") == "END").alias("end_seen"),
        F.max(F.when(F.col("m.status") == "END", F.col("m.event_count"))).alias("expected_events"),
    ).where(F.col("txn_id").isNotNull())
    data = parse_envelope(data_messages(messages, server)) \
        .select(*MESSAGE_ID, "timestamp", "txn_id").where(F.col("txn_id").isNotNull())
    received = distinct_messages(data).groupBy("txn_id") \
        .agg(F.count(F.lit(1)).alias("received_events"))
    j = markers.join(received, "txn_id", "full_outer")
    begin = F.coalesce(F.col("begin_seen"), F.lit(False))
    end = F.coalesce(F.col("end_seen"), F.lit(False))
    got = F.coalesce(F.col("received_events"), F.lit(0)).cast("bigint")
    return j.select(
        "txn_id", begin.alias("begin_seen"), end.alias("end_seen"),
        F.col("expected_events").cast("bigint").alias("expected_events"),
        got.alias("received_events"),
        (end & (got == F.col("expected_events")) & F.col("expected_events").isNotNull()).alias("complete"),
    )


# ---- schema history ---------------------------------------------------------

HISTORY_COLUMN = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("jdbcType", T.IntegerType()),
    T.StructField("typeName", T.StringType()),
    T.StructField("typeExpression", T.StringType()),
    T.StructField("charsetName", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("optional", T.BooleanType()),
    T.StructField("autoIncremented", T.BooleanType()),
    T.StructField("generated", T.BooleanType()),
])

HISTORY_RECORD = T.StructType([
    T.StructField("source", T.StructType([T.StructField("server", T.StringType())])),
    T.StructField("position", T.StructType([
        T.StructField("ts_sec", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("gtids", T.StringType()),
        T.StructField("snapshot", T.BooleanType()),
    ])),
    T.StructField("databaseName", T.StringType()),
    T.StructField("ddl", T.StringType()),
    T.StructField("tableChanges", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("table", T.StructType([
            T.StructField("defaultCharsetName", T.StringType()),
            T.StructField("primaryKeyColumnNames", T.ArrayType(T.StringType())),
            T.StructField("columns", T.ArrayType(HISTORY_COLUMN)),
        ])),
    ]))),
])


def current_table_schemas(history: DataFrame) -> DataFrame:
    """Current columns of every table from a schema-history log.

    Each table change carries a full definition; the latest per table id by
    (position file, position pos, record order) wins, and a DROP removes the
    table. DDL text is not parsed. Output: ``table_id`` (quotes removed),
    ``column_name``, ``position``, ``type_name``, ``optional``, ``is_key``.
    """
    rec = history.select("line_no", F.from_json("record", HISTORY_RECORD).alias("r"))
    changes = rec.select(
        "line_no", F.col("r.position.file").alias("file"), F.col("r.position.pos").alias("pos"),
        F.explode("r.tableChanges").alias("tc"))
    order = F.struct("file", "pos", "line_no")
    latest = changes.groupBy(F.col("tc.id").alias("raw_id")).agg(
        F.max_by(F.col("tc"), order).alias("tc"))
    live = latest.where(F.upper(F.col("tc.type")) != "DROP")
    cols = live.select(
        F.regexp_replace("raw_id", '["`]', "").alias("table_id"),
        F.col("tc.table.primaryKeyColumnNames").alias("pk"),
        F.explode("tc.table.columns").alias("c"))
    return cols.select(
        "table_id", F.col("c.name").alias("column_name"), F.col("c.position").alias("position"),
        F.col("c.typeName").alias("type_name"), F.col("c.optional").alias("optional"),
        F.coalesce(F.array_contains(F.coalesce("pk", F.array().cast("array<string>")),
                                    F.col("c.name")), F.lit(False)).alias("is_key"),
    )


def table_definitions(history: DataFrame) -> DataFrame:
    """Every definition that a table has had, with the range of log positions in which
    it was in force: from ``since`` to before ``until``, which is null for the last one.

    Of several definitions at one position only the last one gets a range. ``columns`` is
    null where the table was dropped.
    """
    record = history.select("line_no", F.from_json("record", HISTORY_RECORD).alias("r"))
    changes = record.select("line_no", F.struct("r.position.file", "r.position.pos").alias("since"), F.explode("r.tableChanges").alias("change"))
    table = F.regexp_replace("change.id", '["`]', "")
    following = Window.partitionBy("table_id").orderBy("since", "line_no")
    ranged = changes.withColumn("table_id", table).withColumn("until", F.lead("since").over(following))
    columns = F.when(F.upper("change.type") != "DROP", F.col("change.table.columns"))
    return ranged.where("until is null or since < until").select("table_id", "since", "until", columns.alias("columns"))


#: A string of a JSON text, or a number outside of strings.
JSON_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?[0-9][0-9.eE+\-]*+)'


def images_as_text(value: Column) -> Column:
    """The before and after images of a message as maps from column to text. Numbers are
    put in quotes first, since reading them as numbers would write 1.50 as 1.5."""
    images = "before map<string,string>, after map<string,string>"
    read = F.from_json(F.regexp_replace(value, JSON_TOKEN, '"$1$2"'), f"{images}, payload struct<{images}>")
    plain = F.struct(read["before"].alias("before"), read["after"].alias("after"))
    return F.when(read["payload"].isNotNull(), read["payload"]).otherwise(plain)


def columns_at_change(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Per change message and column of its table as it was defined at that point of the
    log: the column's ``before_value`` and ``after_value`` as text, as the message has them.

    Fields that the definition lacks are left out, and so are changes of tables that had
    no definition then. The definitions are few, so Spark can send them to all tasks.
    """
    read = messages.select(*MESSAGE_ID, envelope(F.col("value"))["source"].alias("source"), images_as_text(F.col("value")).alias("image"))
    at = F.struct("source.file", "source.pos")
    in_force = (F.concat_ws(".", "source.db", "source.table") == F.col("table_id")) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    found = read.join(table_definitions(history), in_force).select(*MESSAGE_ID, "image", F.explode("columns").alias("column"))
    name = F.col("column.name")
    return found.select(*MESSAGE_ID, name.alias("column_name"), F.col("column.typeName").alias("type_name"),
                        F.try_element_at("image.before", name).alias("before_value"), F.try_element_at("image.after", name).alias("after_value"))


# Spark type of each captured column type, as the change events encode it:
# date-time types arrive as epoch numbers.
TYPE_MAP = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "INTEGER": T.IntegerType(),
    "SMALLINT": T.IntegerType(), "TINYINT": T.IntegerType(), "MEDIUMINT": T.IntegerType(),
    "DOUBLE": T.DoubleType(), "FLOAT": T.DoubleType(), "REAL": T.DoubleType(),
    "BOOLEAN": T.BooleanType(), "BOOL": T.BooleanType(), "BIT": T.BooleanType(),
    "DATETIME": T.LongType(), "TIMESTAMP": T.LongType(), "DATE": T.IntegerType(),
    "TIME": T.LongType(), "YEAR": T.IntegerType(),
}


def image_schema_from_columns(columns: list[tuple[str, int, str]]) -> T.StructType:
    """Build a row-image schema from ``(name, position, type_name)`` rows;
    unknown types read as text."""
    fields = [T.StructField(n, TYPE_MAP.get((t or "").upper(), T.StringType()))
              for n, _, t in sorted(columns, key=lambda c: c[1])]
    return T.StructType(fields)


def version_history(events: DataFrame, image_schema: T.StructType, key: str,
                    slices: int | None = None) -> DataFrame:
    """Every version of every row of a keyed table, with the log positions
    where it became valid and where the next change of its key replaced it.

    Reads, creates and updates open a version; a delete opens none but ends
    the version before it. ``valid_to`` is null for the current version.
    The next change per key is found as a running aggregate in reverse log
    order, split into log ranges like every running scan here, so a key
    with very many changes is still spread over many tasks.
    """
    ch = keyed_changes(events, image_schema, key).select(
        key, "after", "is_delete", "log",
        (-log_index("log.file", "log.pos")).alias("_neg_index"),
        (-F.col("log.row")).alias("_neg_row"))
    later = F.struct("_neg_index", "_neg_row", F.col("log").alias("log"))
    res = running(ch, [key], ["_neg_index", "_neg_row"],
                  [RunningAgg("max", later, exclusive="_next")], slices=slices)
    names = [f.name for f in image_schema.fields if f.name != key]
    return res.where(~F.col("is_delete")).select(
        key, *[F.col("after." + n).alias(n) for n in names],
        F.col("log.file").alias("valid_from_file"), F.col("log.pos").alias("valid_from_pos"),
        F.col("log.row").alias("valid_from_row"),
        F.col("_next.log.file").alias("valid_to_file"), F.col("_next.log.pos").alias("valid_to_pos"),
        F.col("_next.log.row").alias("valid_to_row"),
        F.col("_next").isNull().alias("is_current"),
    )
