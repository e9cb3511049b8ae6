"""Streaming views of the node change log: the change feed and live members.

Events arrive out of zxid order (some hours late) and some are re-delivered.

Change feed. Whether a delete takes effect depends on the events before it in zxid order, which may
arrive at any later time. Each micro-batch is stored, and the feed gets its changes and the deletes of
the paths it names, decided anew; the latest decision counts. So the stored feed is right after every batch.

Live members. The end state of a member path is an order-free aggregate
(max_by over zxid), so a streaming aggregation in update mode upserts it per
micro-batch; members whose session has ended are removed when the table is
read, against the current session table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.paths import base_name
from tallyframe.operators import nodes as N
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import ZNODE_EVENTS, load
from tallyframe.streaming.common import UpsertLog, read_stream, run_until_done, table_glob

FEED_COLUMNS = ["zxid", "session_id", "path", "op", "mode", "data", "event_at"]


def start_change_feed(
    spark: SparkSession, source: str, feed_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, sessions: DataFrame | None = None
) -> StreamingQuery:
    """Keep the change feed in `feed_dir` up to date with the events that arrive.

    A batch that runs again after a stop replaces what it wrote before."""
    schema = T.StructType([ZNODE_EVENTS[c] for c in FEED_COLUMNS])
    feed = _feed(feed_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = f"{feed_dir}/events/batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(own)
        arrived = batch.sparkSession.read.schema(schema).parquet(own)
        stored = batch.sparkSession.read.schema(schema).parquet(f"{feed_dir}/events")
        history = stored.join(arrived.select("path").distinct(), "path", "left_semi")
        decided = N.decided_changes(history, sessions)
        new = arrived.select("zxid").distinct().withColumn("_new", F.lit(True))
        fresh = decided.join(new, "zxid", "left").where(F.col("_new") | F.coalesce(F.col("change") == "deleted", F.lit(True))).drop("_new")
        feed.write_batch(fresh, batch_id)

    events = read_stream(spark, source, ZNODE_EVENTS, max_files_per_trigger).select(*FEED_COLUMNS)
    return events.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _feed(feed_dir: str) -> UpsertLog:
    return UpsertLog(f"{feed_dir}/feed", ["zxid"])


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The effective changes of all events that have arrived, however late."""
    return _feed(feed_dir).current(spark).where("change is not null").select("zxid", "path", "change", "data", "event_at")


def znode_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the node log into a change-feed table and read the feed."""
    root = new_output_dir(spark, "change_feed")
    sessions = load(spark, data_dir, "client_sessions")
    run_until_done(
        lambda: start_change_feed(spark, table_glob(data_dir, "znode_events"), f"{root}/feed", f"{root}/checkpoint", sessions=sessions)
    )
    return read_feed(spark, f"{root}/feed")


def start_members(
    spark: SparkSession, source: str, result_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep each member path's end state up to date from the log."""
    events = read_stream(spark, source, ZNODE_EVENTS, max_files_per_trigger).where(N.is_member("path"))
    is_create = F.col("op") == "create"
    is_write = F.col("op").isin("create", "set")
    state = events.groupBy("path").agg(
        F.max_by("op", "zxid").alias("last_op"),
        F.max_by(F.struct("data"), F.when(is_write, F.col("zxid"))).alias("_w"),
        F.max_by(F.struct("session_id", "event_at", "mode"), F.when(is_create, F.col("zxid"))).alias("_c"),
        F.max(F.when(is_create, F.col("zxid"))).alias("created_zxid"),
    )
    flat = state.select(
        "path",
        "last_op",
        F.col("_w.data").alias("data"),
        "created_zxid",
        F.col("_c.session_id").alias("session_id"),
        F.col("_c.event_at").alias("since"),
        F.col("_c.mode").alias("mode"),
    )
    sink = UpsertLog(result_dir, ["path"])
    return (
        flat.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_members(spark: SparkSession, result_dir: str, sessions: DataFrame) -> DataFrame:
    """Members that exist now: not deleted, and not ephemeral nodes of a
    session that has ended."""
    states = UpsertLog(result_dir, ["path"]).current(spark)
    closes = sessions.select(F.col("session_id").alias("_sid"), F.col("closed_at").alias("_closed_at"))
    joined = states.join(closes, states["session_id"] == closes["_sid"], "left")
    ended = F.col("created_zxid").isNotNull() & N.is_ephemeral("mode") & F.col("_closed_at").isNotNull()
    live = joined.where((F.col("last_op") != "delete") & ~ended)
    has_create = F.col("created_zxid").isNotNull()
    return live.select(
        "path",
        base_name("path").alias("member"),
        "data",
        F.when(has_create, F.col("session_id")).alias("session_id"),
        F.when(has_create, F.col("since")).alias("since"),
    )


def live_members_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the node log into a member table and read the current members."""
    root = new_output_dir(spark, "members")
    run_until_done(
        lambda: start_members(spark, table_glob(data_dir, "znode_events"), f"{root}/result", f"{root}/checkpoint")
    )
    return current_members(spark, f"{root}/result", load(spark, data_dir, "client_sessions"))
