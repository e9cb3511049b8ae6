"""Random small logs: the cell state against its literal SQL definition, and
the chunked node snapshot against the one-pass node state."""

import datetime as dt
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.operators import cells as C
from tallyframe.operators import nodes as N
from tallyframe.plans.cells import CELL_STATE_SQL
from tallyframe.sources.node_snapshot import NodeSnapshotStore
from tallyframe.sources.tables import CELL_MUTATIONS, CLIENT_SESSIONS, COLUMN_FAMILIES, ZNODE_EVENTS
from tests.oracle import bag, duckdb_rows

SETTINGS = settings(max_examples=10, deadline=None)
T = "t:x"

mutation = st.tuples(
    st.sampled_from(["r1", "r2"]),
    st.sampled_from(["f", "g", "F"]),
    st.one_of(st.none(), st.sampled_from(["a", "b"])),
    st.integers(1, 6),
    st.sampled_from(["Put", "Put", "Put", "Delete", "DeleteColumn", "DeleteFamily", "Increment"]),
    st.one_of(st.none(), st.sampled_from(["v", "w", ""])),
    st.booleans(),
)


@SETTINGS
@given(st.lists(mutation, max_size=25))
def test_cell_state_matches_definition(spark, log):
    rows = []
    for i, (row, fam, qual, ts, kind, value, resend) in enumerate(log):
        rows.append((i, T, row, fam, qual, ts, kind, value))
        if resend:
            rows.append((i, T, row, fam, qual, ts, kind, value))
    folder = tempfile.mkdtemp(prefix="tallyframe-cells-")
    mutations = spark.createDataFrame(rows, CELL_MUTATIONS)
    families = spark.createDataFrame([(T, "f", 2), (T, "g", 1)], COLUMN_FAMILIES)
    mutations.coalesce(1).write.parquet(os.path.join(folder, "cell_mutations.parquet"))
    families.coalesce(1).write.parquet(os.path.join(folder, "column_families.parquet"))
    got = bag(C.apply_mutations(mutations, families).collect())
    assert got == bag(duckdb_rows(folder, CELL_STATE_SQL))


event = st.tuples(
    st.sampled_from(["/a", "/b", "/servers/m1"]),
    st.sampled_from(["create", "set", "delete"]),
    st.sampled_from(["PERSISTENT", "EPHEMERAL", None]),
    st.sampled_from([1, 2]),
    st.one_of(st.none(), st.sampled_from(["x", "y"])),
)


@SETTINGS
@given(st.lists(event, max_size=20), st.integers(1, 4))
def test_node_snapshot_chunks_match_one_pass(spark, log, n_chunks):
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (z + 1, sid, path, op, mode if op == "create" else None, data,
         t0 + dt.timedelta(minutes=z), t0 + dt.timedelta(minutes=z))
        for z, (path, op, mode, sid, data) in enumerate(log)
    ]
    events = spark.createDataFrame(rows, ZNODE_EVENTS)
    sessions = spark.createDataFrame(
        [(1, "h1", t0, None, None, 1000), (2, "h2", t0, t0 + dt.timedelta(days=1), "expired", 1000)], CLIENT_SESSIONS
    )
    cols = ["path", "data", "created_zxid", "last_zxid", "n_sets", "owner_session"]
    want = bag(N.existing_paths(events, sessions).select(*cols).collect())
    store = NodeSnapshotStore(spark, tempfile.mkdtemp(prefix="tallyframe-snap-"))
    if rows:
        store.apply_log(events.where(F.col("zxid") % (n_chunks + 1) > 0))  # the rest arrives late
        store.apply_log(events)
        got = bag(store.current(sessions).select(*cols).collect())
    else:
        got = bag([])
    assert got == want


@SETTINGS
@given(st.lists(mutation, max_size=25), st.lists(st.integers(0, 2), min_size=25, max_size=25))
def test_cell_store_batches_match_one_pass(spark, log, batch_of):
    from tallyframe.sources.cell_store import CellStore

    rows = [(i, T, row, fam, qual, ts, kind, value) for i, (row, fam, qual, ts, kind, value, _) in enumerate(log)]
    mutations = spark.createDataFrame(rows, CELL_MUTATIONS)
    families = spark.createDataFrame([(T, "f", 2), (T, "g", 1)], COLUMN_FAMILIES)
    store = CellStore(spark, tempfile.mkdtemp(prefix="tallyframe-store-"))
    store.create_tables(families)
    for b in range(3):
        part = [r for r in rows if batch_of[r[0]] == b]
        batch = spark.createDataFrame(part, CELL_MUTATIONS)
        store.merge(batch, b)
        if b == 1:
            store.merge(batch, b)
    got = bag(store.current_cells().collect())
    assert got == bag(C.apply_mutations(mutations, families).collect())


@settings(max_examples=6, deadline=None)
@given(st.lists(event, min_size=1, max_size=20), st.lists(st.integers(0, 50), min_size=20, max_size=20), st.booleans())
def test_change_feed_stream_matches_batch(spark, log, delays, redeliver):
    from tallyframe.streaming import nodes as node_stream
    from tallyframe.streaming.common import run_until_done

    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for z, (path, op, mode, sid, data) in enumerate(log):
        at = t0 + dt.timedelta(minutes=10 * z)
        rows.append((z + 1, sid, path, op, mode if op == "create" else None, data, at, at + dt.timedelta(minutes=delays[z])))
    if redeliver:
        rows.append(rows[0][:7] + (rows[0][7] + dt.timedelta(minutes=5),))
    arrival = sorted(rows, key=lambda r: (r[7], r[0]))
    tmp = tempfile.mkdtemp(prefix="tallyframe-feed-")
    src = os.path.join(tmp, "source")
    step = max(1, -(-len(arrival) // 3))
    for i in range(0, len(arrival), step):
        spark.createDataFrame(arrival[i:i + step], ZNODE_EVENTS).coalesce(1).write.parquet(f"{src}/part-{i:04d}")
    feed, ck = f"{tmp}/feed", f"{tmp}/ck"
    run_until_done(
        lambda: node_stream.start_change_feed(spark, f"{src}/*", feed, ck, max_files_per_trigger=1)
    )
    got = bag(node_stream.read_feed(spark, feed).collect())
    want = bag(N.change_feed(spark.createDataFrame(rows, ZNODE_EVENTS)).collect())
    assert got == want
