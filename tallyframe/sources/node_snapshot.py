"""A stored snapshot of the node tree, kept up to date from the change log.

Every version holds the state of each path ever named, deleted ones too, and the zxids it
covers. Events may arrive long after later ones, so a run looks for zxids that no version covers,
whatever their order, and computes the paths they name anew from the log. A version counts once it is
listed among the finished ones; a run that stops before that is simply repeated. Nodes of ended sessions are removed
when the snapshot is read, against the current session table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import nodes as N
from tallyframe.sources.folders import read_if_present

STATE = (
    "path string, data string, created_zxid bigint, created_at timestamp, create_session bigint, "
    "create_mode string, last_zxid bigint, n_sets bigint, deleted boolean"
)


class NodeSnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """The newest finished version, 0 before the first."""
        return read_if_present(self.spark, f"{self.root}/finished", "version int").agg(F.max("version")).first()[0] or 0

    def read(self) -> DataFrame:
        """The state of every path in the newest version."""
        return read_if_present(self.spark, f"{self.root}/v={self.version()}/state", STATE)

    def apply_log(self, events: DataFrame) -> None:
        """Bring the snapshot up to date with `events`, the whole log as it has arrived."""
        done = self.version()
        covered = read_if_present(self.spark, f"{self.root}/v={done}/covered", "zxid bigint")
        touched = events.join(covered, "zxid", "left_anti").select("path").distinct()
        if touched.isEmpty():
            return
        kept = self.read().join(touched, "path", "left_anti")
        version = f"{self.root}/v={done + 1}"
        kept.unionByName(N.path_history(events.join(touched, "path", "left_semi"))).write.mode("overwrite").parquet(f"{version}/state")
        events.select("zxid").distinct().write.mode("overwrite").parquet(f"{version}/covered")
        self.spark.createDataFrame([(done + 1,)], "version int").coalesce(1).write.mode("append").parquet(f"{self.root}/finished")

    def current(self, sessions: DataFrame) -> DataFrame:
        """Existing paths now, with owner_session: nodes of EPHEMERAL creates whose session has closed are left out."""
        return N.after_session_ends(self.read(), sessions).where("exists").drop("exists")
