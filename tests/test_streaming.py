"""Streaming jobs: fed in several files, stopped and restarted from their
checkpoints, they must end with the batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tallyframe.plans import cells, nodes, words
from tallyframe.sources.cell_store import CellStore
from tallyframe.streaming import cells as cell_stream
from tallyframe.streaming import nodes as node_stream
from tallyframe.streaming import word_count as word_stream
from tallyframe.streaming.common import run_until_done
from tests.oracle import bag


def _split(table_path, out_dir, n_files, sort_by=None):
    """Write the table as n_files Parquet files in arrival order."""
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by([(c, "ascending") for c in sort_by])
    step = -(-t.num_rows // n_files)
    paths = []
    for i in range(n_files):
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _staged(tmp, table_path, n_files, first, sort_by=None):
    """A source folder holding the first `first` files, and the rest held back."""
    src = os.path.join(tmp, "source")
    hold = os.path.join(tmp, "held")
    os.makedirs(src)
    os.makedirs(hold)
    parts = _split(table_path, hold, n_files, sort_by)
    for p in parts[:first]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    return src, parts[first:]


def _release(src, held):
    for p in held:
        os.rename(p, os.path.join(src, os.path.basename(p)))


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="tallyframe-stream-")


def test_word_count_stream_restart(spark, sf_small, tmp):
    src, held = _staged(tmp, f"{sf_small}/text_lines.parquet", 6, 2)
    out, ck = f"{tmp}/result", f"{tmp}/ck"
    run_until_done(lambda: word_stream.start(spark, src, out, ck, max_files_per_trigger=1))
    _release(src, held)
    run_until_done(lambda: word_stream.start(spark, src, out, ck, max_files_per_trigger=1))
    got = word_stream.current_counts(spark, out)
    assert bag(got.collect()) == bag(words.word_count(spark, sf_small).collect())


def test_cell_stream_restart_matches_batch(spark, sf_small, tmp):
    families = spark.read.parquet(f"{sf_small}/column_families.parquet")
    src, held = _staged(tmp, f"{sf_small}/cell_mutations.parquet", 5, 2)
    store, ck = f"{tmp}/store", f"{tmp}/ck"
    run_until_done(lambda: cell_stream.start(spark, src, families, store, ck, max_files_per_trigger=1))
    _release(src, held)
    run_until_done(lambda: cell_stream.start(spark, src, families, store, ck, max_files_per_trigger=1))
    got = CellStore(spark, store).current_cells().select(*cells.VERSION_COLS)
    want = cells.cell_state(spark, sf_small).select(*cells.VERSION_COLS)
    assert bag(got.collect()) == bag(want.collect())


def test_cell_merge_replay_is_idempotent(spark, sf_small, tmp):
    families = spark.read.parquet(f"{sf_small}/column_families.parquet")
    mutations = spark.read.parquet(f"{sf_small}/cell_mutations.parquet")
    store = CellStore(spark, f"{tmp}/store")
    store.create_tables(families)
    first, second = mutations.randomSplit([0.5, 0.5], seed=7)
    store.merge(second, 0)
    store.merge(first, 1)
    store.merge(first, 1)
    store.merge(second, 2)
    got = store.current_cells().select(*cells.VERSION_COLS)
    want = cells.cell_state(spark, sf_small).select(*cells.VERSION_COLS)
    assert bag(got.collect()) == bag(want.collect())


def test_change_feed_out_of_order_restart(spark, sf_small, tmp):
    # Arrival order (received_at) differs from zxid order.
    src, held = _staged(tmp, f"{sf_small}/znode_events.parquet", 6, 3, sort_by=["received_at", "zxid"])
    feed, ck = f"{tmp}/feed", f"{tmp}/ck"
    run_until_done(lambda: node_stream.start_change_feed(spark, src, feed, ck, max_files_per_trigger=1))
    _release(src, held)
    run_until_done(lambda: node_stream.start_change_feed(spark, src, feed, ck, max_files_per_trigger=1))
    got = node_stream.read_feed(spark, feed)
    want = nodes.znode_change_feed_batch(spark, sf_small)
    assert bag(got.collect()) == bag(want.collect())


def test_change_feed_late_create_revives_delete(spark, tmp):
    # Made-up log: the create of /a arrives after its two deletes.
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (3, 1, "/a", "delete", None, None, t0 + dt.timedelta(seconds=3), t0 + dt.timedelta(seconds=3)),
        (4, 1, "/a", "delete", None, None, t0 + dt.timedelta(seconds=4), t0 + dt.timedelta(seconds=4)),
        (1, 1, "/a", "create", "PERSISTENT", "x", t0 + dt.timedelta(seconds=1), t0 + dt.timedelta(seconds=9)),
        (1, 1, "/a", "create", "PERSISTENT", "x", t0 + dt.timedelta(seconds=1), t0 + dt.timedelta(seconds=9)),
    ]
    from tallyframe.sources.tables import ZNODE_EVENTS

    src = os.path.join(tmp, "source")
    df = spark.createDataFrame(rows, ZNODE_EVENTS)
    df.limit(2).coalesce(1).write.parquet(f"{src}/a")
    feed, ck = f"{tmp}/feed", f"{tmp}/ck"
    run_until_done(lambda: node_stream.start_change_feed(spark, f"{src}/*", feed, ck))
    assert node_stream.read_feed(spark, feed).count() == 0
    df.where("zxid = 1").coalesce(1).write.parquet(f"{src}/b")
    run_until_done(lambda: node_stream.start_change_feed(spark, f"{src}/*", feed, ck))
    got = sorted((r.zxid, r.change) for r in node_stream.read_feed(spark, feed).collect())
    assert got == [(1, "created"), (3, "deleted")]


def test_live_members_stream_restart(spark, sf_small, tmp):
    src, held = _staged(tmp, f"{sf_small}/znode_events.parquet", 4, 1, sort_by=["received_at", "zxid"])
    out, ck = f"{tmp}/result", f"{tmp}/ck"
    run_until_done(lambda: node_stream.start_members(spark, src, out, ck, max_files_per_trigger=1))
    _release(src, held)
    run_until_done(lambda: node_stream.start_members(spark, src, out, ck, max_files_per_trigger=1))
    sessions = spark.read.parquet(f"{sf_small}/client_sessions.parquet")
    got = node_stream.current_members(spark, out, sessions)
    assert bag(got.collect()) == bag(nodes.live_members(spark, sf_small).collect())


def test_node_snapshot_resumes(spark, sf_small, tmp):
    from tallyframe.sources.node_snapshot import NodeSnapshotStore

    events = spark.read.parquet(f"{sf_small}/znode_events.parquet")
    sessions = spark.read.parquet(f"{sf_small}/client_sessions.parquet")
    middle = events.approxQuantile("zxid", [0.6], 0.0)[0]
    store = NodeSnapshotStore(spark, f"{tmp}/snapshot")
    store.apply_log(events.where(events.zxid <= middle))
    first = store.version()
    store.apply_log(events)
    assert store.version() > first
    store.apply_log(events)
    got = store.current(sessions).select("path", "data", "created_zxid", "last_zxid", "n_sets", "owner_session")
    assert bag(got.collect()) == bag(nodes.tree_state(spark, sf_small).collect())
