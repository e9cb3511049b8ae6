"""Locks, member flaps, late events and family changes on small logs made up for the tests, with results worked out by hand."""

import datetime as dt
import os

import pytest

from tallyframe.operators import cells as C
from tallyframe.operators import nodes as N
from tallyframe.plans import nodes
from tallyframe.sources.cell_store import CellStore
from tallyframe.sources.node_snapshot import NodeSnapshotStore
from tallyframe.sources.tables import CELL_MUTATIONS, CLIENT_SESSIONS, FAMILY_CHANGES, ZNODE_EVENTS
from tallyframe.streaming import nodes as node_stream
from tallyframe.streaming.common import run_until_done

T0 = dt.datetime(2026, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def event(zxid, path, op, minutes, data=None, mode="PERSISTENT"):
    return (zxid, 1, path, op, mode if op == "create" else None, data, at(minutes), at(minutes))


def tables(spark, folder, events):
    spark.createDataFrame(events, ZNODE_EVENTS).write.parquet(f"{folder}/znode_events.parquet")
    spark.createDataFrame([(1, "h", T0, None, None, 1000)], CLIENT_SESSIONS).write.parquet(f"{folder}/client_sessions.parquet")
    return str(folder)


def test_waiters_older_than_the_log_hold_back_later_ones(spark, tmp_path):
    log = [event(1, "/locks/a/seq-2", "create", 0), event(2, "/locks/a/seq-1", "set", 5), event(3, "/locks/a/seq-1", "set", 6), event(4, "/locks/a/seq-1", "delete", 60)]
    rows = nodes.lock_holders(spark, tables(spark, tmp_path, log)).collect()
    assert [(r["path"], r["acquired_at"]) for r in rows] == [("/locks/a/seq-2", at(60))]


def test_flaps_count_from_the_latest_departure(spark, tmp_path):
    name = lambda i: f"/servers/h{i:010d}"
    log = [
        event(1, name(1), "create", 0), event(2, name(2), "create", 1), event(3, name(1), "delete", 10),  # 2 is still there
        event(4, name(3), "create", 12), event(5, name(2), "delete", 30), event(6, name(4), "create", 36), event(7, name(5), "create", 34),
    ]
    (row,) = nodes.member_flaps(spark, tables(spark, tmp_path, log)).collect()
    assert tuple(row) == ("h", 5, 2, 0, 2)


def test_events_eight_days_late_reach_feed_and_snapshot(spark, tmp_path):
    days = 24 * 60
    early = [event(3, "/a", "delete", 3), event(9, "/b", "create", 8 * days, "x"), event(10, "/c", "create", 8 * days, "y")]
    late = [event(1, "/a", "create", 1, "v"), event(2, "/a", "set", 2, "w"), event(5, "/d", "create", 4, "z"), event(11, "/c", "delete", 5), event(4, "/b", "create", 3, "old")]
    source, feed, done = (os.path.join(tmp_path, x) for x in ("source", "feed", "done"))
    store = NodeSnapshotStore(spark, os.path.join(tmp_path, "snapshot"))
    sessions = spark.createDataFrame([], CLIENT_SESSIONS)
    assert store.current(sessions).count() == 0
    for i, part in enumerate((early, late)):
        spark.createDataFrame(part, ZNODE_EVENTS).coalesce(1).write.parquet(f"{source}/{i}")
        run_until_done(lambda: node_stream.start_change_feed(spark, f"{source}/*", feed, done))
        store.apply_log(spark.read.schema(ZNODE_EVENTS).parquet(f"{source}/*"))
    changes = sorted((r["zxid"], r["change"]) for r in node_stream.read_feed(spark, feed).collect())
    assert changes == [(1, "created"), (2, "changed"), (3, "deleted"), (4, "created"), (5, "created"), (9, "created"), (10, "created"), (11, "deleted")]
    assert sorted((r["path"], r["data"]) for r in store.current(sessions).collect()) == [("/b", "x"), ("/d", "z")]


@pytest.mark.parametrize(
    ("declared", "actions", "limit"),
    [
        (False, [("add", 2), ("modify", 4)], 4), (True, [("delete", None), ("modify", 4)], None),
        (True, [("delete", None), ("add", 2), ("modify", 5)], 5), (False, [("modify", 4)], None), (True, [("modify", 4)], 4), (True, [], 3),
    ],
)
def test_family_changes_apply_in_order(spark, declared, actions, limit):
    families = spark.createDataFrame([("t", "f", 3)] if declared else [], "table_name string, family string, max_versions int")
    changes = spark.createDataFrame([(i, "t", "f", a, n, T0) for i, (a, n) in enumerate(actions)], FAMILY_CHANGES)
    assert [r["max_versions"] for r in C.final_families(families, changes).collect()] == ([limit] if limit else [])


def test_merged_mutations_join_loaded_cells(spark, tmp_path):
    families = spark.createDataFrame([("t", "f", 2)], "table_name string, family string, max_versions int")
    store = CellStore(spark, str(tmp_path / "store"))
    put = lambda i, row, ts, value, kind="Put": (i, "t", row, "f", "q", ts, kind, value)
    loaded = C.apply_mutations(spark.createDataFrame([put(1, "r1", 1, "a"), put(2, "r3", 1, "c")], CELL_MUTATIONS), families)
    store.create_tables(families)
    store.load(loaded)
    batch = spark.createDataFrame([put(3, "r2", 1, "b"), put(4, "r1", 2, "new"), put(5, "r3", 9, None, "DeleteColumn")], CELL_MUTATIONS)
    for _ in range(2):
        store.merge(batch, 0)
    want = [("r1", 1, "a"), ("r1", 2, "new"), ("r2", 1, "b")]
    assert sorted((r["row_key"], r["ts"], r["value"]) for r in store.current_cells().collect()) == want
    empty = CellStore(spark, str(tmp_path / "empty"))
    assert empty.current_cells().count() == 0
    empty.create_tables(families)
    empty.load(loaded.where("false"))
    assert empty.current_cells().count() == 0


def test_feed_ignores_deletes_of_nodes_that_left_with_their_session(spark):
    made = lambda z, path: event(z, path, "create", 1, "x", "EPHEMERAL")
    log = [made(1, "/a"), event(2, "/a", "delete", 20), made(3, "/b"), event(4, "/b", "delete", 10), made(5, "/c"), event(6, "/c", "set", 15), event(7, "/c", "delete", 20)]
    sessions = spark.createDataFrame([(1, "h", T0, at(10), "closed", 1000)], CLIENT_SESSIONS)
    feed = N.change_feed(spark.createDataFrame(log, ZNODE_EVENTS), sessions)
    assert sorted(r["zxid"] for r in feed.where("change = 'deleted'").collect()) == [4, 7]


def test_late_set_keeps_an_ephemeral_node_in_the_feed(spark):
    log = [event(1, "/a", "create", 1, "x", "EPHEMERAL"), event(2, "/a", "set", 12), event(3, "/a", "set", 9), event(4, "/a", "delete", 14)]
    sessions = spark.createDataFrame([(1, "h", T0, at(10), "closed", 1000)], CLIENT_SESSIONS)
    feed = N.change_feed(spark.createDataFrame(log, ZNODE_EVENTS), sessions)
    assert sorted(r["zxid"] for r in feed.collect()) == [1, 2, 3, 4]


def test_waiters_with_equal_numbers_do_not_block_each_other(spark, tmp_path):
    log = [event(1, "/locks/a/seq-1", "create", 1), event(2, "/locks/a/seq-1", "create", 2), event(3, "/locks/a/seq-2", "create", 3)]
    spark.createDataFrame(log, ZNODE_EVENTS).write.parquet(f"{tmp_path}/znode_events.parquet")
    spark.createDataFrame([], CLIENT_SESSIONS).write.parquet(f"{tmp_path}/client_sessions.parquet")
    assert sorted((r["path"][-1], r["acquired_at"]) for r in nodes.lock_holders(spark, str(tmp_path)).collect() if r["acquired_at"]) == [("1", at(1)), ("1", at(2))]


def test_node_taken_over_by_a_persistent_create_is_not_removed_by_the_session(spark, tmp_path):
    log = [event(1, "/a", "create", 1, "x", "EPHEMERAL"), event(2, "/a", "create", 5, "x", "PERSISTENT"), event(3, "/b", "create", 1, "x", "EPHEMERAL")]
    spark.createDataFrame(log, ZNODE_EVENTS).write.parquet(f"{tmp_path}/znode_events.parquet")
    spark.createDataFrame([(1, "h", T0, at(10), "closed", 1000)], CLIENT_SESSIONS).write.parquet(f"{tmp_path}/client_sessions.parquet")
    assert [r["n_removed"] for r in nodes.session_ephemeral_cleanup(spark, str(tmp_path)).collect()] == [1]


def test_value_periods_of_a_cell(spark):
    families = spark.createDataFrame([("t", "f", 1)], "table_name string, family string, max_versions int")
    row = lambda i, ts, kind, value=None, qualifier="q": (i, "t", "r", "f", qualifier, ts, kind, value)
    log = [
        row(1, 10, "Put", "a"), row(2, 20, "Put", "b"), row(3, 20, "Delete"), row(4, 30, "Put", "c"), row(5, 35, "DeleteColumn"),
        row(6, 40, "Put", "d"), row(7, 40, "DeleteFamily", None, None), row(8, 50, "Put", "e"), row(9, 50, "Put", "f"), row(9, 50, "Put", "f"),
    ]
    periods = C.value_periods(spark.createDataFrame(log, CELL_MUTATIONS), families).collect()
    assert sorted((r["value"], r["valid_from"], r["valid_to"]) for r in periods) == [("a", 10, 30), ("c", 30, 35), ("f", 50, None)]


def test_value_periods_end_with_deletes_of_their_own_cell_or_family(spark):
    families = spark.createDataFrame([("t", "f", 1), ("t", "g", 1)], "table_name string, family string, max_versions int")
    log = [
        (1, "t", "r", "f", "a", 10, "Put", "a10"), (2, "t", "r", "f", "b", 11, "Put", "b11"), (3, "t", "r", "g", "a", 12, "Put", "g12"),
        (4, "t", "r", "f", "a", 20, "DeleteColumn", None), (5, "t", "r", "f", "ignored", 30, "DeleteFamily", None),
        (6, "t", None, "f", "a", 10, "Put", "no key"), (7, "t", None, "f", "a", 10, "Delete", None), (8, "t", None, "f", None, 15, "DeleteFamily", None),
        (9, "t", "s", "f", "a", None, "Put", "no time"), (10, "t", "s", "f", "a", None, "DeleteColumn", None),
    ]
    periods = C.value_periods(spark.createDataFrame(log, CELL_MUTATIONS), families).collect()
    assert {r["value"]: (r["valid_from"], r["valid_to"]) for r in periods} == {
        "a10": (10, 20), "b11": (11, 30), "g12": (12, None), "no key": (10, 15), "no time": (None, None),
    }


def test_long_values_are_sorted_into_ranges_once(spark, monkeypatch):
    from tallyframe.operators import cells

    scans = []
    monkeypatch.setattr(cells, "running", lambda *given, once=cells.running: scans.append(given) or once(*given))
    families = spark.createDataFrame([("t", "f", 1)], "table_name string, family string, max_versions int")
    log = [(1, "t", "r", "f", "a", 10, "Put", "v"), (2, "t", "r", "f", None, 30, "DeleteFamily", None)]
    assert C.value_periods(spark.createDataFrame(log, CELL_MUTATIONS), families).count() == 1
    assert len(scans) == 1


def test_altered_families_rewrite_only_their_own_cells(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "store"))
    store.create_tables(spark.createDataFrame([("n:t", "f", 3), ("n:t", "g", 2), ("n:t", "h", 1)], "table_name string, family string, max_versions int"))
    rows = [(i, "n:t", "r", family, "q", ts, "Put", f"{family}{ts}") for i, (family, ts) in enumerate((f, ts) for f in "fgh" for ts in (1, 2, 3))]
    store.merge(spark.createDataFrame(rows, CELL_MUTATIONS), 0)
    changes = [(1, "n:t", "f", "modify", 1, T0), (2, "n:t", "f", "modify", 2, T0), (3, "n:t", "h", "delete", None, T0), (4, "n:t", "h", "add", 5, T0)]
    store.alter_families(spark.createDataFrame(changes, FAMILY_CHANGES))
    assert sorted(r["value"] for r in store.current_cells().collect()) == ["f2", "f3", "g2", "g3"]
    assert {r["family"]: r["max_versions"] for r in store.read_families().collect()} == {"f": 2, "g": 2, "h": 5}
    assert {(r["family"], r["batch"]) for r in store.read_mutations().collect()} == {("f", 1), ("g", 0)}


def test_batches_of_a_family_are_known_without_reading_it(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "store"))
    store.create_tables(spark.createDataFrame([("n:t", "f", 3), ("n:t", "g", 2)], "table_name string, family string, max_versions int"))
    for batch, family in ((0, "f"), (3, "f"), (5, "g")):
        store.merge(spark.createDataFrame([(batch, "n:t", "r", family, "q", batch, "Put", "v")], CELL_MUTATIONS), batch)
    assert sorted(store._batches("n:t", "f")) == [0, 3]
    store.alter_families(spark.createDataFrame([(1, "n:t", "f", "modify", 1, T0)], FAMILY_CHANGES))
    assert {(r["family"], r["ts"], r["batch"]) for r in store.read_mutations().collect()} == {("f", 3, 4), ("g", 5, 5)}
