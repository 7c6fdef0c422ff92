"""Change-feed jobs on change messages built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from rivulet.plans import cdc

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def envelope(op, before, after, file="binlog.000101", pos=100, row=0, snapshot="false",
             db="factory", table="tag", txn=None, wrap=False):
    env = {"before": before, "after": after, "op": op, "ts_ms": 1,
           "source": {"snapshot": snapshot, "db": db, "table": table, "file": file, "pos": pos, "row": row},
           "transaction": txn}
    if wrap:
        env = {"schema": {"type": "struct"}, "payload": env}
    return json.dumps(env)


def write_change_log(folder, rows):
    import os

    os.makedirs(folder, exist_ok=True)
    df = pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp", "key", "value"])
    df["partition"] = df["partition"].astype("int32")
    df["timestamp"] = df["timestamp"].astype("datetime64[us, UTC]")
    df["key"] = df["key"].astype("string")
    df["value"] = df["value"].astype("string")
    df.to_parquet(f"{folder}/change_log.parquet", index=False)
    return folder


TAG = "plant.factory.tag"
WO = "plant.factory.work_order"
TX = "plant.transaction"


@pytest.fixture
def tags(tmp_path):
    rows = [
        (TAG, 0, 0, T0, None, envelope("r", None, {"code": 1, "table": "a"}, pos=4, snapshot="true")),
        (TAG, 0, 1, T0, None, envelope("c", None, {"code": 2, "table": "b"}, pos=10)),
        (TAG, 0, 2, T0, None, envelope("u", {"code": 1, "table": "a"}, {"code": 1, "table": "c"}, pos=20,
                                       wrap=True)),
        (TAG, 0, 3, T0, None, envelope("d", {"code": 2, "table": "b"}, None, pos=30)),
        (TAG, 0, 3, T0, None, envelope("d", {"code": 2, "table": "b"}, None, pos=30)),  # redelivered
        (TAG, 0, 4, T0, None, None),  # tombstone
        (TX, 0, 0, T0, None, json.dumps({"status": "BEGIN", "id": "t1"})),
    ]
    return write_change_log(str(tmp_path / "tags"), rows)


def test_typed_changelog_and_retract(spark, tags):
    cl = cdc.cdc_typed_changelog(spark, tags).orderBy("offset", "sub").collect()
    assert [(r.row_kind, r.code, r.table) for r in cl] == [
        ("+I", 1, "a"), ("+I", 2, "b"), ("-U", 1, "a"), ("+U", 1, "c"), ("-D", 2, "b")]
    rt = cdc.cdc_sql_retract(spark, tags).orderBy("offset", "sub").collect()
    assert [(r.is_add, r.code) for r in rt] == [(True, 1), (True, 2), (False, 1), (True, 1), (False, 2)]


def test_bag_and_flat_json(spark, tags):
    bag = [(r.code, r.table, r.copies) for r in cdc.cdc_current_tags(spark, tags).collect()]
    assert bag == [(1, "c", 1)]
    fj = cdc.cdc_flat_json(spark, tags).orderBy("offset").collect()
    assert [r.op for r in fj] == ["READ", "CREATE", "UPDATE", "DELETE"]
    assert (fj[0].db, fj[0].table_name, fj[0].before) == ("factory", "tag", "{}")
    assert json.loads(fj[2].after) == {"code": 1, "table": "c"}
    assert json.loads(fj[2].before) == {"code": 1, "table": "a"}


def test_raw_strings_and_envelope(spark, tags):
    raw = {r.offset: json.loads(r.event) for r in cdc.cdc_raw_strings(spark, tags).collect()}
    assert set(raw) == {0, 1, 2, 3}
    assert raw[2]["key"] is None and raw[2]["value"]["op"] == "u"
    env = {r.offset: r for r in cdc.cdc_parse_envelope(spark, tags).collect()}
    assert env[2].op == "u" and json.loads(env[2].after) == {"code": 1, "table": "c"}
    assert env[0].before is None and env[0].snapshot == "true"
    snap = {r.offset: r.phase for r in cdc.cdc_snapshot_then_log(spark, tags).collect()}
    assert snap == {0: "snapshot", 1: "log", 2: "log", 3: "log"}


def wo(order_id, state, note="n"):
    return {"order_id": order_id, "device_id": 1, "state": state, "priority": 1, "note": note,
            "opened_at": 5}


@pytest.fixture
def orders(tmp_path):
    rows = [
        (WO, 0, 0, T0, '{"order_id":1}', envelope("r", None, wo(1, "open"), pos=4, table="work_order",
                                                  snapshot="true")),
        (WO, 0, 1, T0, '{"order_id":2}', envelope("r", None, wo(2, "open"), pos=4, row=1,
                                                  table="work_order", snapshot="last")),
        # key change: delete 2, create 3 in one transaction
        (WO, 1, 0, T0, '{"order_id":2}', envelope("d", wo(2, "open"), None, pos=50, table="work_order",
                                                  txn={"id": "t1", "total_order": 1})),
        (WO, 1, 1, T0, '{"order_id":2}', None),
        (WO, 2, 0, T0, '{"order_id":3}', envelope("c", None, wo(3, "open", None), pos=50, row=1,
                                                  table="work_order", txn={"id": "t1", "total_order": 2})),
        # an update of order 1 that arrives before an older one on another partition
        (WO, 3, 0, T0, '{"order_id":1}', envelope("u", wo(1, "assigned"), wo(1, "done"), pos=90,
                                                  table="work_order", txn={"id": "t2", "total_order": 1})),
        (WO, 4, 0, T0, '{"order_id":1}', envelope("u", wo(1, "open"), wo(1, "assigned"), pos=70,
                                                  table="work_order", txn={"id": "t3", "total_order": 1})),
        (WO, 4, 0, T0, '{"order_id":1}', envelope("u", wo(1, "open"), wo(1, "assigned"), pos=70,
                                                  table="work_order", txn={"id": "t3", "total_order": 1})),
        (TX, 0, 0, T0, None, json.dumps({"status": "BEGIN", "id": "t1"})),
        (TX, 0, 1, T0, None, json.dumps({"status": "END", "id": "t1", "event_count": 2,
                                          "data_collections": []})),
        (TX, 0, 2, T0, None, json.dumps({"status": "BEGIN", "id": "t2"})),
        (TX, 0, 3, T0, None, json.dumps({"status": "END", "id": "t3", "event_count": 2})),
    ]
    return write_change_log(str(tmp_path / "orders"), rows)


def test_apply_in_log_order(spark, orders, tmp_path):
    got = {r.order_id: (r.state, r.note) for r in
           cdc.cdc_apply_work_orders(spark, orders, target_dir=str(tmp_path / "t")).collect()}
    assert got == {1: ("done", "n"), 3: ("open", None)}
    counts = {r.state: r.cnt for r in cdc.cdc_count_by_state(spark, orders).collect()}
    assert counts == {"done": 1, "open": 1}


def test_transactions(spark, orders):
    got = {r.txn_id: (r.begin_seen, r.end_seen, r.expected_events, r.received_events, r.complete)
           for r in cdc.cdc_transactions(spark, orders).collect()}
    assert got == {"t1": (True, True, 2, 2, True), "t2": (True, False, None, 1, False),
                   "t3": (False, True, 2, 1, False)}


def test_change_feed_and_filters(spark, orders):
    feed = cdc.cdc_json_change_feed(spark, orders)
    assert feed.count() == 11  # 7 distinct work-order messages (one tombstone) and 4 markers
    kept = cdc.cdc_table_filter(spark, orders, databases=["factory"], tables_=["factory.tag"])
    assert kept.count() == 0
    assert cdc.cdc_table_filter(spark, orders).count() == 6


def test_schema_history_latest_definition(spark, tmp_path):
    def rec(line, ddl, changes, pos=154):
        return (line, json.dumps({"source": {"server": "s"}, "position": {"file": "binlog.000100", "pos": pos},
                                  "databaseName": "x", "ddl": ddl, "tableChanges": changes}))

    def table(cols, pk):
        return {"primaryKeyColumnNames": pk, "columns": [
            {"name": n, "typeName": t, "position": i + 1, "optional": o} for i, (n, t, o) in enumerate(cols)]}

    rows = [
        rec(1, "SET x", []),
        rec(2, "CREATE a", [{"type": "CREATE", "id": '"x"."a"', "table": table([("k", "INT", False)], ["k"])}]),
        rec(3, "CREATE b", [{"type": "CREATE", "id": '"x"."b"', "table": table([("v", "VARCHAR", True)], [])}]),
        rec(4, "ALTER a", [{"type": "ALTER", "id": '"x"."a"',
                            "table": table([("k", "INT", False), ("f", "VARCHAR", True)], ["k"])}]),
        rec(5, "DROP b", [{"type": "DROP", "id": '"x"."b"', "table": None}]),
    ]
    import os

    os.makedirs(tmp_path / "h")
    pd.DataFrame(rows, columns=["line_no", "record"]).to_parquet(tmp_path / "h" / "schema_history.parquet")
    got = sorted((r.table_id, r.column_name, r.position, r.type_name, r.optional, r.is_key)
                 for r in cdc.cdc_schema_history(spark, str(tmp_path / "h")).collect())
    assert got == [("x.a", "f", 2, "VARCHAR", True, False), ("x.a", "k", 1, "INT", False, True)]


def test_devices_take_widest_schema(spark, sf001, tmp_path):
    got = cdc.cdc_apply_devices(spark, sf001, target_dir=str(tmp_path / "d"))
    assert got.columns == ["device_id", "name", "site", "status", "threshold", "updated_at", "firmware"]
    assert got.where("firmware IS NOT NULL").count() > 0
    assert got.select("device_id").distinct().count() == got.count()


@pytest.mark.parametrize("slices", [1, 3, 1000])
def test_device_history_does_not_depend_on_log_ranges(spark, sf001, slices):
    from tests.helpers import rows_of

    base = rows_of(cdc.cdc_device_history(spark, sf001))
    assert rows_of(cdc.cdc_device_history(spark, sf001, slices=slices)) == base
