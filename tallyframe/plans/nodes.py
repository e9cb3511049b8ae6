"""Queries over the coordination service's node change log (`znode_events`)
and its client sessions (`client_sessions`)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.paths import base_name, parent_path
from tallyframe.operators import nodes as N
from tallyframe.operators.combine import intersect_rows, join_inner, join_left, subtract_rows
from tallyframe.operators.ordering import glom, take_ordered, top_n, with_slices
from tallyframe.operators.scans import running
from tallyframe.operators.rows import map_partitions
from tallyframe.session import new_output_dir
from tallyframe.sources.node_snapshot import NodeSnapshotStore
from tallyframe.sources.tables import load


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "znode_events")


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "client_sessions")


# --- node tree at the end of the log ---------------------------------------------

def znode_tree_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path that exists at the end, with its payload, creating and last
    write transactions, sets since its creation and ephemeral owner: the log
    is folded into a stored snapshot, which is then read."""
    store = NodeSnapshotStore(spark, new_output_dir(spark, "node_snapshot"))
    store.apply_log(_events(spark, data_dir))
    return store.current(_sessions(spark, data_dir)).select(
        "path", "data", "created_zxid", "last_zxid", "n_sets", "owner_session"
    )


def tree_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same snapshot computed in one pass, without a store."""
    return N.existing_paths(_events(spark, data_dir), _sessions(spark, data_dir)).select(
        "path", "data", "created_zxid", "last_zxid", "n_sets", "owner_session"
    )


def znode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parent of an existing path: its existing children's names, sorted."""
    paths = N.existing_paths(_events(spark, data_dir), _sessions(spark, data_dir))
    grouped = paths.groupBy(parent_path("path").alias("parent")).agg(
        F.count(F.lit(1)).alias("n_children"), F.array_sort(F.collect_list(base_name("path"))).alias("children")
    )
    return grouped.select("parent", F.col("n_children").cast("long"), "children")


def live_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members: existing paths directly under /servers, with their
    latest payload and the session and time of their latest create."""
    paths = N.existing_paths(_events(spark, data_dir), _sessions(spark, data_dir)).where(N.is_member("path"))
    return paths.select(
        "path",
        base_name("path").alias("member"),
        "data",
        F.col("create_session").alias("session_id"),
        F.col("created_at").alias("since"),
    )


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One interval per member create: joined, left, and whether a delete or
    the session's end removed it (NULL while still present)."""
    lives = N.create_lifetimes(_events(spark, data_dir), _sessions(spark, data_dir), N.is_member("path"))
    return lives.select(
        "path",
        "session_id",
        F.col("created_at").alias("joined_at"),
        F.col("ended_at").alias("left_at"),
        F.col("ended_by").alias("left_by"),
    )


def service_capacity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour, how many members were up: fewest, most and on average, and how many joined and left."""
    return capacity_by_hour(member_history(spark, data_dir))


def capacity_by_hour(history: DataFrame) -> DataFrame:
    """(hour, min_up, max_up, mean_up, n_joined, n_left) from the first join to the last change, quiet hours included.

    `history` has joined_at and left_at (NULL while up). Changes at one instant count together. Only the instants are sorted,
    over many tasks, so neither a busy hour nor a long history ends up in one."""
    up = F.col("left_at").isNull() | (F.col("left_at") > F.col("joined_at"))
    joins = history.select(F.col("joined_at").alias("at"), up.cast("long").alias("delta"), F.lit(1).alias("joined"), F.lit(0).alias("left"))
    leaves = history.where("left_at is not null").select(F.col("left_at").alias("at"), (-up.cast("long")).alias("delta"), F.lit(0).alias("joined"), F.lit(1).alias("left"))
    changes = joins.union(leaves).groupBy("at").agg(*[F.sum(c).alias(c) for c in ("delta", "joined", "left")])
    ends = history.agg(F.date_trunc("hour", F.min("joined_at")).alias("first"), F.date_trunc("hour", F.greatest(F.max("joined_at"), F.max("left_at"))).alias("last"))
    hours = ends.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("at"))
    marks = hours.select("at", *[F.lit(0).cast("long").alias(c) for c in ("delta", "joined", "left")], F.lit(True).alias("start"))
    instants = changes.withColumn("start", F.lit(False)).union(marks).groupBy("at").agg(*[F.sum(c).alias(c) for c in ("delta", "joined", "left")], F.max("start").alias("start"))
    levels = running(instants, [], [F.col("at").asc()], {"level": ("sum", F.col("delta"))}, include_current=True)
    hour = F.date_trunc("hour", "at")
    # A level holds until the hour's end; each later change adds its part of the hour.
    rest = 3_600_000_000 - (F.unix_micros("at") - F.unix_micros(hour))
    area = F.sum(F.when(F.col("start"), F.col("level") * 3_600_000_000).otherwise(F.col("delta") * rest))
    by_hour = levels.groupBy(hour.alias("hour")).agg(
        F.min("level").alias("min_up"), F.max("level").alias("max_up"), (area / 3_600_000_000).alias("mean_up"),
        F.sum("joined").alias("n_joined"), F.sum("left").alias("n_left"), F.max("start").alias("_in_range"),
    )
    return by_hour.where("_in_range").drop("_in_range")


def lock_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each lock waiter /locks/<res>/seq-<n>: when it acquired the lock
    (it exists and no existing sibling has a smaller n) and when it released it.
    A waiter acquires at the later of its creation and the ends of all smaller
    siblings; never if a smaller sibling never ends or it ends by then."""
    is_waiter = F.col("path").rlike(r"^/locks/[^/]+/seq-[0-9]+$")
    events = _events(spark, data_dir).where(is_waiter)
    waiters = N.create_lifetimes(events, _sessions(spark, data_dir))
    # Waiters older than the log are not reported, but hold back later ones.
    waiters = waiters.select("path", "zxid", "created_at", "ended_at").unionByName(N.older_nodes(events), allowMissingColumns=True)
    seq = F.regexp_extract("path", r"seq-([0-9]+)$", 1).cast("decimal(38,0)")
    ranked = waiters.withColumn("resource", parent_path("path")).withColumn("_n", seq)
    # Ends of all siblings with a smaller n: a running scan over the lock's
    # distinct numbers, split over many tasks even for a lock with a huge queue.
    numbers = ranked.groupBy("resource", "_n").agg(F.max("ended_at").alias("_end"), F.count_if(F.col("ended_at").isNull()).alias("_open"))
    before = running(numbers, ["resource"], [F.col("_n").asc()], {"_prev_end": ("max", F.col("_end")), "_prev_open": ("sum", F.col("_open"))})
    with_prev = ranked.join(before.drop("_end", "_open"), ["resource", "_n"]).withColumn("_prev_open", F.coalesce("_prev_open", F.lit(0)))
    candidate = F.greatest(F.col("created_at"), F.coalesce(F.col("_prev_end"), F.col("created_at")))
    acquired = F.when(
        (F.col("_prev_open") == 0) & (F.col("ended_at").isNull() | (F.col("ended_at") > candidate)), candidate
    )
    out = with_prev.where(F.col("created_at").isNotNull()).withColumn("acquired_at", acquired)
    return out.select(
        "resource",
        "path",
        "created_at",
        "acquired_at",
        F.when(F.col("acquired_at").isNotNull(), F.col("ended_at")).alias("released_at"),
    )


def session_ephemeral_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sessions that still owned ephemeral nodes just before closing,
    with how many nodes the close removed."""
    sessions = _sessions(spark, data_dir)
    lives = N.create_lifetimes(_events(spark, data_dir), sessions)
    # A later create before the close, by whichever session, takes the node over.
    latest = F.col("recreated_at").isNull() | (F.col("recreated_at") >= F.col("closed_at"))
    alive_at_close = lives.where(N.is_ephemeral("mode") & latest).where(
        F.col("closed_at").isNotNull()
        & (F.col("created_at") < F.col("closed_at"))
        & (F.col("deleted_at").isNull() | (F.col("deleted_at") >= F.col("closed_at")))
    )
    counts = alive_at_close.groupBy("session_id").agg(F.countDistinct("path").alias("n_removed"))
    return sessions.join(counts, "session_id").select(
        "session_id", "client_host", "closed_at", "close_reason", F.col("n_removed").cast("long")
    )


# --- validating the log ------------------------------------------------------------

EVENT_COLS = ["zxid", "session_id", "path", "op", "mode", "data", "event_at", "received_at"]


def dedupe_report(events: DataFrame) -> DataFrame:
    """Per zxid seen in more than one row: rows, distinct full rows (NULLs
    equal), and 'duplicate' (all copies) or 'conflict'."""
    versions = events.groupBy(*EVENT_COLS).agg(F.count(F.lit(1)).alias("_c"))
    per_zxid = versions.groupBy("zxid").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions")
    )
    return per_zxid.where(F.col("n_rows") > 1).select(
        "zxid",
        "n_rows",
        "n_versions",
        F.when(F.col("n_versions") == 1, F.lit("duplicate")).otherwise(F.lit("conflict")).alias("status"),
    )


def znode_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated zxids; write the cleaned log (one row per zxid without
    conflict) and quarantine every row of a conflicting zxid."""
    events = _events(spark, data_dir)
    versions = events.groupBy(*EVENT_COLS).agg(F.count(F.lit(1)).alias("_c"))
    n_versions = F.count(F.lit(1)).over(Window.partitionBy("zxid"))
    tagged = versions.withColumn("_v", n_versions)
    out = new_output_dir(spark, "znode_log")
    tagged.where(F.col("_v") == 1).select(*EVENT_COLS).write.parquet(f"{out}/clean")
    conflicts = tagged.where(F.col("_v") > 1)
    conflicts.select(*EVENT_COLS, F.col("_c").alias("n_copies")).write.parquet(f"{out}/quarantine")
    return dedupe_report(events)


def late_event_report(spark: SparkSession, data_dir: str, lateness_ms: int = 3_600_000) -> DataFrame:
    """Rows that arrive behind an event-time watermark trailing the largest
    event time seen so far by `lateness_ms`, in arrival order (received_at,
    then zxid; re-deliveries count at their first arrival).

    The running maximum runs in parallel (`tallyframe.operators.scans.running`):
    rows are range-partitioned in arrival order, each task scans its own rows,
    and each partition starts from the maximum of the partitions before it.
    """
    ev = _events(spark, data_dir).select("zxid", "path", "event_at", "received_at").distinct()
    seen = running(ev, [], [F.col("received_at").asc(), F.col("zxid").asc()], {"_top": ("max", F.col("event_at"))})
    top = F.col("_top")
    watermark = top - F.expr(f"make_dt_interval(0, 0, 0, {lateness_ms / 1000.0})")
    late = seen.withColumn("_wm", watermark).where(F.col("event_at") < F.col("_wm"))
    behind = F.floor((F.unix_micros("_wm") - F.unix_micros("event_at")) / 1000).cast("long")
    return late.select("zxid", "path", "event_at", "received_at", behind.alias("behind_ms"))


def event_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows and distinct transactions of the log."""
    events = _events(spark, data_dir)
    return events.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.countDistinct("zxid").cast("long").alias("n_zxids")
    )


def first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction with the smallest zxid; no rows for an empty log."""
    return _events(spark, data_dir).orderBy("zxid").limit(1).select("zxid", "path", "op", "event_at")


def first_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n distinct transactions by zxid, with pos 0..n-1."""
    ev = _events(spark, data_dir).select("zxid", "path", "op").distinct()
    return take_ordered(ev, [F.col("zxid").asc()], n).select("pos", "zxid", "path", "op")


def oldest_open_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n open sessions opened first (ties by session_id), ranked 1..n."""
    open_sessions = _sessions(spark, data_dir).where(F.col("closed_at").isNull())
    top = top_n(open_sessions, [F.col("opened_at").asc(), F.col("session_id").asc()], n)
    return top.select("rank", "session_id", "client_host", "opened_at")


# --- sessions and their events -------------------------------------------------------

def session_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's distinct events as one list in zxid order."""
    ev = _events(spark, data_dir).select("session_id", "zxid", "path", "op", "data").distinct()
    grouped = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_events"),
        F.array_sort(F.collect_list(F.struct("zxid", "path", "op", "data"))).alias("events"),
    )
    return grouped


def session_events_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events joined to the sessions that made them (inner join)."""
    ev = _events(spark, data_dir).select("zxid", "path", "op", "session_id").distinct()
    sessions = _sessions(spark, data_dir).select("session_id", "client_host")
    return join_inner(ev, sessions, ["session_id"], null_safe=False).select("zxid", "path", "op", "client_host")


def _member_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir).where((F.col("op") == "create") & N.is_member("path"))
    return ev.select("zxid", "session_id", "path").distinct()


def _lock_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir).where((F.col("op") == "create") & F.col("path").startswith("/locks/"))
    return ev.select("zxid", "session_id", "path").distinct()


def sessions_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with each member node it created; NULL path if none."""
    sessions = _sessions(spark, data_dir).select("session_id", "client_host")
    members = _member_creates(spark, data_dir).select("session_id", "path")
    return join_left(sessions, members, ["session_id"], null_safe=False).select("session_id", "client_host", "path")


def sessions_lock_and_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that created a member node and also waited on a lock."""
    members = _member_creates(spark, data_dir).select("session_id")
    lockers = _lock_creates(spark, data_dir).select("session_id")
    return intersect_rows(members, lockers)


def lock_sessions_minus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session of every lock create, minus sessions that created a member
    node; a session appears once per lock create."""
    lockers = _lock_creates(spark, data_dir).select("session_id")
    members = _member_creates(spark, data_dir).select("session_id")
    return subtract_rows(lockers, members)


def session_slices(spark: SparkSession, data_dir: str, n_slices: int = 4) -> DataFrame:
    """Sessions in opened order cut into contiguous slices, each as an array."""
    order = [F.col("opened_at").asc(), F.col("session_id").asc()]
    sliced = with_slices(_sessions(spark, data_dir).select("session_id", "opened_at"), order, n_slices)
    return glom(sliced, "slice", n_slices, "session_id", "pos", alias="session_ids")


def timeout_seconds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """User code run once per partition: negotiated timeout in whole seconds."""
    for batch in batches:
        yield pd.DataFrame(
            {"session_id": batch["session_id"], "timeout_s": (batch["timeout_ms"] // 1000).astype("int32")}
        )


def session_timeout_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's timeout in whole seconds, computed per partition."""
    sessions = _sessions(spark, data_dir).select("session_id", "timeout_ms")
    return map_partitions(sessions, timeout_seconds, "session_id long, timeout_s int")


def znode_change_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed computed over the whole log at once."""
    return N.change_feed(_events(spark, data_dir))


# Reference SQL over the same tables, used by the tests.

_E = "e AS (SELECT DISTINCT ON (zxid) * FROM znode_events)"

_STATES = f"""
{_E},
last AS (SELECT path, arg_max(op, zxid) AS last_op FROM e GROUP BY path),
lc AS (SELECT path, max(zxid) AS cz, arg_max_null(mode, zxid) AS cmode, arg_max_null(session_id, zxid) AS csess,
              arg_max_null(event_at, zxid) AS cat
       FROM e WHERE op = 'create' GROUP BY path),
lw AS (SELECT path, arg_max_null(data, zxid) AS data, max(zxid) AS wz FROM e WHERE op IN ('create', 'set') GROUP BY path),
ns AS (SELECT e.path, count(*) AS n FROM e LEFT JOIN lc USING (path)
       WHERE e.op = 'set' AND (lc.cz IS NULL OR e.zxid > lc.cz) GROUP BY e.path),
st AS (SELECT last.path, last.last_op, lc.cz, lc.cmode, lc.csess, lc.cat, lw.data, lw.wz,
              coalesce(ns.n, 0) AS n_sets, s.closed_at
       FROM last LEFT JOIN lc USING (path) LEFT JOIN lw USING (path) LEFT JOIN ns USING (path)
       LEFT JOIN client_sessions s ON s.session_id = lc.csess),
live AS (SELECT * FROM st WHERE last_op <> 'delete'
         AND NOT (coalesce(starts_with(cmode, 'EPHEMERAL'), false) AND closed_at IS NOT NULL))
"""

_PARENT = "CASE WHEN regexp_replace(path, '/[^/]*$', '') = '' THEN '/' ELSE regexp_replace(path, '/[^/]*$', '') END"

ZNODE_TREE_SNAPSHOT_SQL = f"""
WITH {_STATES}
SELECT path, data, cz AS created_zxid, wz AS last_zxid, n_sets::BIGINT AS n_sets,
       CASE WHEN starts_with(cmode, 'EPHEMERAL') THEN csess END AS owner_session
FROM live
"""

ZNODE_CHILDREN_SQL = f"""
WITH {_STATES}
SELECT {_PARENT} AS parent, count(*)::BIGINT AS n_children,
       list_sort(list(regexp_extract(path, '[^/]*$'))) AS children
FROM live GROUP BY 1
"""

LIVE_MEMBERS_SQL = f"""
WITH {_STATES}
SELECT path, regexp_extract(path, '[^/]*$') AS member, data, csess AS session_id, cat AS since
FROM live WHERE regexp_matches(path, '^/servers/[^/]+$')
"""

_LIFETIMES = f"""
{_E},
c AS (SELECT * FROM e WHERE op = 'create'),
lt AS (SELECT c.path, c.zxid, c.session_id, c.mode, c.event_at AS created_at,
              (SELECT min_by(d.event_at, d.zxid) FROM e d
               WHERE d.path = c.path AND d.op = 'delete' AND d.zxid > c.zxid) AS del_at,
              CASE WHEN starts_with(c.mode, 'EPHEMERAL') THEN s.closed_at END AS close_at
       FROM c LEFT JOIN client_sessions s USING (session_id))
"""

MEMBER_HISTORY_SQL = f"""
WITH {_LIFETIMES}
SELECT path, session_id, created_at AS joined_at, least(del_at, close_at) AS left_at,
       CASE WHEN del_at IS NOT NULL AND (close_at IS NULL OR del_at <= close_at) THEN 'delete'
            WHEN close_at IS NOT NULL THEN 'session_end' END AS left_by
FROM lt WHERE regexp_matches(path, '^/servers/[^/]+$')
"""

SERVICE_CAPACITY_HOURLY_SQL = f"""
WITH m AS ({MEMBER_HISTORY_SQL}),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(joined_at)), date_trunc('hour', greatest(max(joined_at), max(left_at))), INTERVAL 1 HOUR)) AS hour FROM m),
t AS (SELECT hour, hour AS t0 FROM h
      UNION SELECT date_trunc('hour', joined_at), joined_at FROM m
      UNION SELECT date_trunc('hour', left_at), left_at FROM m WHERE left_at >= (SELECT min(hour) FROM h)),
n AS (SELECT hour, t0, (SELECT count(*) FROM m WHERE joined_at <= t.t0 AND (left_at IS NULL OR t.t0 < left_at)) AS up,
             coalesce(lead(t0) OVER (PARTITION BY hour ORDER BY t0), hour + INTERVAL 1 HOUR) AS t1 FROM t)
SELECT hour, min(up) AS min_up, max(up) AS max_up, sum(up * (epoch_us(t1) - epoch_us(t0))) / 3.6e9 AS mean_up,
       (SELECT count(*) FROM m WHERE date_trunc('hour', joined_at) = n.hour) AS n_joined,
       (SELECT count(*) FROM m WHERE date_trunc('hour', left_at) = n.hour) AS n_left
FROM n GROUP BY hour
"""

LOCK_HOLDERS_SQL = f"""
WITH {_LIFETIMES},
w AS (SELECT regexp_replace(path, '/[^/]*$', '') AS resource, path, created_at,
             least(del_at, close_at) AS end_at,
             regexp_extract(path, 'seq-([0-9]+)$', 1)::HUGEINT AS n
      FROM (SELECT path, created_at, del_at, close_at FROM lt
            UNION ALL  -- nodes older than the log, first seen by a set
            SELECT e.path, NULL, (SELECT min_by(d.event_at, d.zxid) FROM e d WHERE d.path = e.path AND d.op = 'delete' AND d.zxid > e.zxid), NULL
            FROM e WHERE op = 'set' AND NOT EXISTS (SELECT 1 FROM e p WHERE p.path = e.path AND p.op = 'create' AND p.zxid < e.zxid))
      WHERE regexp_matches(path, '^/locks/[^/]+/seq-[0-9]+$')),
a AS (SELECT w.*,
             (SELECT count(*) FROM w b WHERE b.resource = w.resource AND b.n < w.n AND b.end_at IS NULL) AS open_before,
             greatest(w.created_at, coalesce((SELECT max(b.end_at) FROM w b
                                              WHERE b.resource = w.resource AND b.n < w.n), w.created_at)) AS cand
      FROM w),
h AS (SELECT *, CASE WHEN open_before = 0 AND (end_at IS NULL OR end_at > cand) THEN cand END AS acquired_at FROM a)
SELECT resource, path, created_at, acquired_at, CASE WHEN acquired_at IS NOT NULL THEN end_at END AS released_at
FROM h WHERE created_at IS NOT NULL
"""

SESSION_EPHEMERAL_CLEANUP_SQL = f"""
WITH {_LIFETIMES},
k AS (SELECT session_id, count(DISTINCT path) AS n FROM lt
      WHERE starts_with(mode, 'EPHEMERAL') AND close_at IS NOT NULL AND created_at < close_at
        AND (del_at IS NULL OR del_at >= close_at)
        AND NOT EXISTS (SELECT 1 FROM e n WHERE n.op = 'create' AND n.path = lt.path AND n.zxid > lt.zxid AND n.event_at < close_at)
      GROUP BY session_id)
SELECT s.session_id, s.client_host, s.closed_at, s.close_reason, k.n::BIGINT AS n_removed
FROM client_sessions s JOIN k USING (session_id)
"""

ZNODE_EVENT_DEDUPE_SQL = """
SELECT zxid, count(*)::BIGINT AS n_rows,
       count(DISTINCT (session_id, path, op, mode, data, event_at, received_at))::BIGINT AS n_versions,
       CASE WHEN count(DISTINCT (session_id, path, op, mode, data, event_at, received_at)) = 1
            THEN 'duplicate' ELSE 'conflict' END AS status
FROM znode_events GROUP BY zxid HAVING count(*) > 1
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_E},
a AS (SELECT *, max(event_at) OVER (ORDER BY received_at, zxid
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS wm
      FROM e)
SELECT zxid, path, event_at, received_at,
       ((epoch_us(wm) - epoch_us(event_at)) // 1000)::BIGINT AS behind_ms
FROM a WHERE event_at < wm
"""

EVENT_ROW_COUNTS_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT zxid)::BIGINT AS n_zxids FROM znode_events
"""

FIRST_EVENT_SQL = """
SELECT zxid, path, op, event_at FROM znode_events ORDER BY zxid LIMIT 1
"""

FIRST_EVENTS_SQL = f"""
WITH {_E}
SELECT (row_number() OVER (ORDER BY zxid) - 1)::INT AS pos, zxid, path, op FROM e ORDER BY zxid LIMIT 100
"""

OLDEST_OPEN_SESSIONS_SQL = """
SELECT row_number() OVER (ORDER BY opened_at, session_id)::INT AS rank, session_id, client_host, opened_at
FROM client_sessions WHERE closed_at IS NULL ORDER BY opened_at, session_id LIMIT 10
"""

SESSION_EVENT_LISTS_SQL = f"""
WITH {_E}
SELECT session_id, count(*)::BIGINT AS n_events,
       list(struct_pack(zxid := zxid, path := path, op := op, data := data) ORDER BY zxid) AS events
FROM e GROUP BY session_id
"""

SESSION_EVENTS_JOINED_SQL = f"""
WITH {_E}
SELECT e.zxid, e.path, e.op, s.client_host FROM e JOIN client_sessions s USING (session_id)
"""

SESSIONS_WITH_MEMBERS_SQL = f"""
WITH {_E}, m AS (SELECT session_id, path FROM e WHERE op = 'create' AND regexp_matches(path, '^/servers/[^/]+$'))
SELECT s.session_id, s.client_host, m.path FROM client_sessions s LEFT JOIN m USING (session_id)
"""

SESSIONS_LOCK_AND_MEMBER_SQL = f"""
WITH {_E}
SELECT session_id FROM e WHERE op = 'create' AND regexp_matches(path, '^/servers/[^/]+$')
INTERSECT
SELECT session_id FROM e WHERE op = 'create' AND starts_with(path, '/locks/')
"""

LOCK_SESSIONS_MINUS_MEMBERS_SQL = f"""
WITH {_E}
SELECT session_id FROM e WHERE op = 'create' AND starts_with(path, '/locks/')
  AND session_id NOT IN (SELECT session_id FROM e WHERE op = 'create'
                         AND regexp_matches(path, '^/servers/[^/]+$'))
"""

SESSION_SLICES_SQL = """
WITH p AS (SELECT session_id, (row_number() OVER (ORDER BY opened_at, session_id) - 1) AS pos,
                  count(*) OVER () AS n FROM client_sessions),
q AS (SELECT session_id, pos, ((pos + 1) * 4 - 1) // n AS slice FROM p),
r AS (SELECT range::INT AS slice FROM range(4))
SELECT r.slice, count(q.session_id)::BIGINT AS n_rows,
       coalesce(list(q.session_id ORDER BY q.pos) FILTER (WHERE q.session_id IS NOT NULL), []) AS session_ids
FROM r LEFT JOIN q USING (slice) GROUP BY r.slice
"""

SESSION_TIMEOUT_SECONDS_SQL = """
SELECT session_id, (timeout_ms // 1000)::INT AS timeout_s FROM client_sessions
"""

ZNODE_CHANGE_FEED_SQL = f"""
WITH {_E},
p AS (SELECT *, lag(op) OVER (PARTITION BY path ORDER BY zxid) AS prev_op FROM e)
SELECT zxid, path,
       CASE op WHEN 'create' THEN 'created' WHEN 'set' THEN 'changed' ELSE 'deleted' END AS change,
       CASE WHEN op = 'delete' THEN NULL ELSE data END AS data, event_at
FROM p WHERE op IN ('create', 'set') OR (op = 'delete' AND prev_op IS NOT NULL AND prev_op <> 'delete')
"""


def lock_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lock: waiters, how many acquired it, the longest and mean wait
    before acquiring, and the mean time held (released waiters only), in
    milliseconds."""
    holders = lock_holders(spark, data_dir)
    wait_ms = (F.unix_micros("acquired_at") - F.unix_micros("created_at")) / 1000.0
    hold_ms = (F.unix_micros("released_at") - F.unix_micros("acquired_at")) / 1000.0
    return holders.groupBy("resource").agg(
        F.count(F.lit(1)).cast("long").alias("n_waiters"),
        F.count("acquired_at").cast("long").alias("n_acquired"),
        F.max(wait_ms).cast("double").alias("max_wait_ms"),
        F.avg(wait_ms).cast("double").alias("mean_wait_ms"),
        F.avg(hold_ms).cast("double").alias("mean_hold_ms"),
    )


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: its distinct events by kind, member nodes registered,
    lock waits, and how long it was open (NULL while open)."""
    ev = _events(spark, data_dir).select("zxid", "session_id", "path", "op").distinct()
    is_create = F.col("op") == "create"
    per_session = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(is_create, 1)).alias("n_creates"),
        F.count(F.when(F.col("op") == "set", 1)).alias("n_sets"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("n_deletes"),
        F.count(F.when(is_create & N.is_member("path"), 1)).alias("n_members"),
        F.count(F.when(is_create & F.col("path").startswith("/locks/"), 1)).alias("n_lock_waits"),
    )
    sessions = _sessions(spark, data_dir)
    counts = ["n_events", "n_creates", "n_sets", "n_deletes", "n_members", "n_lock_waits"]
    open_s = (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / 1_000_000.0
    return join_left(sessions, per_session, ["session_id"], null_safe=False).select(
        "session_id",
        "client_host",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        open_s.cast("double").alias("open_seconds"),
    )


def member_flaps(spark: SparkSession, data_dir: str, window_s: int = 300) -> DataFrame:
    """Per member host (the member name without its 10-digit sequence counter): joins,
    departures by delete and by session end, and flaps, joins that come within
    `window_s` seconds after the host's latest departure before them."""
    history = member_history(spark, data_dir).withColumn("host", F.regexp_replace(base_name("path"), "[0-9]{10}$", ""))
    joins = history.select("host", F.col("joined_at").alias("at"), F.lit(1).alias("is_join"), "path", F.lit(None).cast("string").alias("left_by"))
    leaves = history.where("left_at is not null").select("host", F.col("left_at").alias("at"), F.lit(0).alias("is_join"), "path", "left_by")
    last_leave = {"_left": ("max", F.when(F.col("is_join") == 0, F.col("at")))}
    steps = running(joins.union(leaves), ["host"], [F.col("at").asc(), F.col("is_join").asc(), F.col("path").asc()], last_leave)
    soon = F.unix_micros("at") - F.unix_micros("_left") <= window_s * 1_000_000
    return steps.groupBy("host").agg(
        F.sum("is_join").cast("long").alias("n_joins"),
        F.count(F.when(F.col("left_by") == "delete", 1)).cast("long").alias("n_deletes"),
        F.count(F.when(F.col("left_by") == "session_end", 1)).cast("long").alias("n_session_ends"),
        F.count(F.when((F.col("is_join") == 1) & soon, 1)).cast("long").alias("n_flaps"),
    )


MEMBER_FLAPS_SQL = f"""
WITH h AS (SELECT *, regexp_replace(regexp_extract(path, '[^/]*$'), '[0-9]{{10}}$', '') AS host
           FROM ({MEMBER_HISTORY_SQL})),
p AS (SELECT *, (SELECT max(b.left_at) FROM h b WHERE b.host = h.host AND b.left_at <= h.joined_at) AS prev_left FROM h)
SELECT host, count(*)::BIGINT AS n_joins,
       count(*) FILTER (WHERE left_by = 'delete')::BIGINT AS n_deletes,
       count(*) FILTER (WHERE left_by = 'session_end')::BIGINT AS n_session_ends,
       count(*) FILTER (WHERE prev_left IS NOT NULL
                          AND (epoch_us(joined_at) - epoch_us(prev_left)) BETWEEN 0 AND 300000000)::BIGINT AS n_flaps
FROM p GROUP BY host
"""

LOCK_WAIT_STATS_SQL = f"""
SELECT resource, count(*)::BIGINT AS n_waiters, count(acquired_at)::BIGINT AS n_acquired,
       max((epoch_us(acquired_at) - epoch_us(created_at)) / 1000.0)::DOUBLE AS max_wait_ms,
       avg((epoch_us(acquired_at) - epoch_us(created_at)) / 1000.0)::DOUBLE AS mean_wait_ms,
       avg((epoch_us(released_at) - epoch_us(acquired_at)) / 1000.0)::DOUBLE AS mean_hold_ms
FROM ({LOCK_HOLDERS_SQL}) GROUP BY resource
"""

SESSION_ACTIVITY_SQL = f"""
WITH {_E},
a AS (SELECT session_id, count(*) AS n_events,
             count(*) FILTER (WHERE op = 'create') AS n_creates,
             count(*) FILTER (WHERE op = 'set') AS n_sets,
             count(*) FILTER (WHERE op = 'delete') AS n_deletes,
             count(*) FILTER (WHERE op = 'create' AND regexp_matches(path, '^/servers/[^/]+$')) AS n_members,
             count(*) FILTER (WHERE op = 'create' AND starts_with(path, '/locks/')) AS n_lock_waits
      FROM e GROUP BY session_id)
SELECT s.session_id, s.client_host,
       coalesce(a.n_events, 0)::BIGINT AS n_events, coalesce(a.n_creates, 0)::BIGINT AS n_creates,
       coalesce(a.n_sets, 0)::BIGINT AS n_sets, coalesce(a.n_deletes, 0)::BIGINT AS n_deletes,
       coalesce(a.n_members, 0)::BIGINT AS n_members, coalesce(a.n_lock_waits, 0)::BIGINT AS n_lock_waits,
       ((epoch_us(s.closed_at) - epoch_us(s.opened_at)) / 1000000.0)::DOUBLE AS open_seconds
FROM client_sessions s LEFT JOIN a USING (session_id)
"""
