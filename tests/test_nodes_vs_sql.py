"""Node-log and session queries against reference SQL in DuckDB."""

import pytest

from tallyframe.plans import nodes
from tests.oracle import assert_same

CASES = [
    (nodes.znode_tree_snapshot, nodes.ZNODE_TREE_SNAPSHOT_SQL),
    (nodes.tree_state, nodes.ZNODE_TREE_SNAPSHOT_SQL),
    (nodes.znode_children, nodes.ZNODE_CHILDREN_SQL),
    (nodes.live_members, nodes.LIVE_MEMBERS_SQL),
    (nodes.member_history, nodes.MEMBER_HISTORY_SQL),
    (nodes.service_capacity_hourly, nodes.SERVICE_CAPACITY_HOURLY_SQL),
    (nodes.lock_holders, nodes.LOCK_HOLDERS_SQL),
    (nodes.session_ephemeral_cleanup, nodes.SESSION_EPHEMERAL_CLEANUP_SQL),
    (nodes.znode_event_dedupe, nodes.ZNODE_EVENT_DEDUPE_SQL),
    (nodes.late_event_report, nodes.LATE_EVENT_REPORT_SQL),
    (nodes.event_row_counts, nodes.EVENT_ROW_COUNTS_SQL),
    (nodes.first_event, nodes.FIRST_EVENT_SQL),
    (nodes.first_events, nodes.FIRST_EVENTS_SQL),
    (nodes.oldest_open_sessions, nodes.OLDEST_OPEN_SESSIONS_SQL),
    (nodes.session_event_lists, nodes.SESSION_EVENT_LISTS_SQL),
    (nodes.session_events_joined, nodes.SESSION_EVENTS_JOINED_SQL),
    (nodes.sessions_with_members, nodes.SESSIONS_WITH_MEMBERS_SQL),
    (nodes.sessions_lock_and_member, nodes.SESSIONS_LOCK_AND_MEMBER_SQL),
    (nodes.lock_sessions_minus_members, nodes.LOCK_SESSIONS_MINUS_MEMBERS_SQL),
    (nodes.session_slices, nodes.SESSION_SLICES_SQL),
    (nodes.session_timeout_seconds, nodes.SESSION_TIMEOUT_SECONDS_SQL),
    (nodes.znode_change_feed_batch, nodes.ZNODE_CHANGE_FEED_SQL),
    (nodes.lock_wait_stats, nodes.LOCK_WAIT_STATS_SQL),
    (nodes.session_activity, nodes.SESSION_ACTIVITY_SQL),
    (nodes.member_flaps, nodes.MEMBER_FLAPS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_node_query_matches_sql(spark, data_root, which, query, sql):
    data_dir = f"{data_root}/{which}"
    assert_same(query(spark, data_dir), data_dir, sql)
