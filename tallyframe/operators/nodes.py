"""Node lifetimes in a coordination service's change log.

Events (zxid, session_id, path, op, mode, data, event_at, received_at) apply in
zxid order; rows repeating a zxid are re-deliveries and count once. A path
exists from a create, or from a set while it is absent (the node predates the
log), until a delete; a delete of an absent path does nothing. A node whose
latest create has an EPHEMERAL mode also ends when its session closes.

The end-of-log state of every path is a per-path aggregate of max_by
expressions, which Spark combines map-side, so a path with a huge history
never gathers its events in one task. Per-create lifetimes find the first
later delete of the same path, and the change feed the previous event, with
segmented running scans (`tallyframe.operators.scans.running`) that split a
hot path over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.scans import running

MEMBER_PATH = r"^/servers/[^/]+$"


def unique_events(events: DataFrame) -> DataFrame:
    """One row per zxid. Re-deliveries are exact copies (conflicting reuses
    are reported by the log validation), so whole-row distinct suffices."""
    return events.distinct()


def is_ephemeral(mode: Column | str) -> Column:
    mode = F.col(mode) if isinstance(mode, str) else mode
    return F.coalesce(mode.startswith("EPHEMERAL"), F.lit(False))


def is_member(path: Column | str) -> Column:
    """A path directly under /servers."""
    path = F.col(path) if isinstance(path, str) else path
    return path.rlike(MEMBER_PATH)


def path_history(events: DataFrame) -> DataFrame:
    """What the log says of every path it names: data (payload of the latest create or set), created_zxid
    (latest create, NULL if none) with created_at, create_session and create_mode, last_zxid (latest create or
    set), n_sets (sets after the latest create, or all sets if there is none) and deleted (the last event is a delete)."""
    # max_by is unaffected by re-delivered copies, so only the set count
    # needs distinct rows, and only of (path, zxid).
    is_create = F.col("op") == "create"
    is_write = F.col("op").isin("create", "set")
    per_path = events.groupBy("path").agg(
        F.max_by("op", "zxid").alias("last_op"),
        F.max(F.when(is_create, F.col("zxid"))).alias("created_zxid"),
        F.max_by(F.struct("mode", "session_id", "event_at"), F.when(is_create, F.col("zxid"))).alias("_c"),
        F.max_by(F.struct("zxid", "data"), F.when(is_write, F.col("zxid"))).alias("_w"),
    )
    sets_after = (
        events.where(F.col("op") == "set")
        .select("path", "zxid")
        .distinct()
        .join(per_path.select("path", "created_zxid"), "path")
        .where(F.col("created_zxid").isNull() | (F.col("zxid") > F.col("created_zxid")))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_sets"))
    )
    return per_path.join(sets_after, "path", "left").select(
        "path",
        F.col("_w.data").alias("data"),
        "created_zxid",
        F.col("_c.event_at").alias("created_at"),
        F.col("_c.session_id").alias("create_session"),
        F.col("_c.mode").alias("create_mode"),
        F.col("_w.zxid").alias("last_zxid"),
        F.coalesce("n_sets", F.lit(0)).cast("long").alias("n_sets"),
        (F.col("last_op") == "delete").alias("deleted"),
    )


def after_session_ends(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """Replace `deleted` of a path history by `exists`, false also for ephemeral nodes whose session has ended, and add
    owner_session (session of an EPHEMERAL latest create)."""
    closes = sessions.select(F.col("session_id").alias("_sid"), F.col("closed_at").alias("_closed_at"))
    joined = history.join(closes, F.col("create_session") == F.col("_sid"), "left")
    ephemeral = F.col("created_zxid").isNotNull() & is_ephemeral("create_mode")
    return joined.select(
        *[c for c in history.columns if c != "deleted"],
        (~F.col("deleted") & ~(ephemeral & F.col("_closed_at").isNotNull())).alias("exists"),
        F.when(ephemeral, F.col("create_session")).alias("owner_session"),
    )


def path_states(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """State of every path at the end of the log and after all session ends, one row per path ever named."""
    return after_session_ends(path_history(events), sessions)


def existing_paths(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Paths that exist at the end of the log, after every session end."""
    return path_states(events, sessions).where("exists").drop("exists")


def older_nodes(events: DataFrame) -> DataFrame:
    """(path, ended_at) of nodes that a set finds although no earlier event created them: they are older than the log.
    They end with the first later delete, or not at all (NULL)."""
    ev = events.select("path", "zxid", "op", "event_at").distinct()
    ev = running(ev, ["path"], [F.col("zxid").asc()], {"_made": ("last", F.when(F.col("op") == "create", F.lit(True)))})
    found = ev.where((F.col("op") == "delete") | ((F.col("op") == "set") & F.col("_made").isNull())).drop("_made")
    delete_mark = F.when(F.col("op") == "delete", F.struct("zxid", "event_at"))
    ended = running(found, ["path"], [F.col("zxid").desc()], {"_next_delete": ("min", delete_mark)})
    return ended.where(F.col("op") == "set").select("path", F.col("_next_delete.event_at").alias("ended_at"))


def create_lifetimes(events: DataFrame, sessions: DataFrame, paths: Column | None = None) -> DataFrame:
    """One row per create event (optionally of the paths `paths` selects):
    path, zxid, session_id, mode, created_at, deleted_at (event time of the
    first later delete of the path), closed_at (the session's end, for
    EPHEMERAL creates only), ended_at (the earlier of the two) and ended_by
    ('delete', 'session_end' or NULL; a tie counts as 'delete')."""
    ev = events.where(F.col("op").isin("create", "delete"))
    if paths is not None:
        ev = ev.where(paths)
    ev = ev.select("path", "zxid", "op", "session_id", "mode", "event_at").distinct()
    # The first later delete: a running minimum over the path's events in
    # descending zxid order, so a path with a huge history is still split
    # over many tasks.
    delete_mark = F.when(F.col("op") == "delete", F.struct("zxid", "event_at"))
    scanned = running(ev, ["path"], [F.col("zxid").desc()], {
        "_next_delete": ("min", delete_mark), "recreated_at": ("min", F.when(F.col("op") == "create", F.col("event_at"))),
    })
    creates = scanned.where(F.col("op") == "create")
    closes = sessions.select("session_id", F.col("closed_at").alias("_closed_at"))
    joined = creates.join(closes, "session_id", "left")
    deleted_at = F.col("_next_delete.event_at")
    closed_at = F.when(is_ephemeral("mode"), F.col("_closed_at"))
    ended_by = (
        F.when(deleted_at.isNotNull() & (closed_at.isNull() | (deleted_at <= closed_at)), F.lit("delete"))
        .when(closed_at.isNotNull(), F.lit("session_end"))
    )
    return joined.select(
        "path",
        "zxid",
        "session_id",
        "mode",
        F.col("event_at").alias("created_at"),
        deleted_at.alias("deleted_at"),
        "recreated_at",
        closed_at.alias("closed_at"),
        F.least(deleted_at, closed_at).alias("ended_at"),
        ended_by.alias("ended_by"),
    )


def decided_changes(events: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """Every event with its `change`: 'created' for a create, 'changed' for a set, 'deleted' for a delete of a path that
    exists, and NULL for a delete of an absent path.

    With `sessions`, an ephemeral node is absent after its session's end, unless a set since its create happened later than that."""
    gone_at = F.lit(None).cast("timestamp")
    ev = events
    if sessions is not None:
        ev = events.join(sessions.select("session_id", F.col("closed_at").alias("_closed_at")), "session_id", "left")
        gone_at = F.when((F.col("op") == "create") & is_ephemeral("mode"), F.col("_closed_at"))
    ev = ev.select("zxid", "path", "op", "data", "event_at", gone_at.alias("_gone_at")).distinct()
    # The struct keeps the end of the latest create only, even when that is NULL.
    latest_create = F.when(F.col("op") == "create", F.struct("zxid", "_gone_at"))
    ev = running(ev, ["path"], [F.col("zxid").asc()], {"_prev_op": ("last", F.col("op")), "_create": ("last", latest_create)})
    if sessions is not None:
        # The latest set since the create; sets after earlier creates compare lower.
        set_since = F.when(F.col("op") == "set", F.struct(F.col("_create.zxid").alias("made"), "event_at"))
        ev = running(ev, ["path"], [F.col("zxid").asc()], {"_set": ("max", set_since)})
        set_again = (F.col("_set.made") == F.col("_create.zxid")) & (F.col("_set.event_at") > F.col("_create._gone_at"))
        vanished = F.coalesce((F.col("event_at") > F.col("_create._gone_at")) & ~F.coalesce(set_again, F.lit(False)), F.lit(False))
    else:
        vanished = F.lit(False)
    exists = F.col("_prev_op").isNotNull() & (F.col("_prev_op") != "delete") & ~vanished
    change = (
        F.when(F.col("op") == "create", F.lit("created"))
        .when(F.col("op") == "set", F.lit("changed"))
        .when((F.col("op") == "delete") & exists, F.lit("deleted"))
    )
    return ev.select("zxid", "path", change.alias("change"), F.when(F.col("op") != "delete", F.col("data")).alias("data"), "event_at")


def change_feed(events: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """The changes that take effect, in zxid order, as `decided_changes` finds them."""
    return decided_changes(events, sessions).where("change is not null")
