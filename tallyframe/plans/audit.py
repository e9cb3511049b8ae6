"""Queries for those who run the coordination service: who changed which setting, and how long clients wait for locks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.settings import setting_changes
from tallyframe.plans.nodes import lock_holders
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import load


def config_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of one setting under /config: old and new value, when, and by which client host."""
    events = load(spark, data_dir, "znode_events").where(F.col("path").startswith("/config/"))
    changes = setting_changes(events, new_output_dir(spark, "config_payloads"))
    hosts = load(spark, data_dir, "client_sessions").select("session_id", "client_host")
    return changes.join(hosts, "session_id", "left").select("zxid", "path", "setting", "change", "old_value", "new_value", "event_at", "client_host")


def lock_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the milliseconds that clients waited for each lock.

    Each is one of the waits, and its rank is off by one in 10,000 at most. A busy lock's waits are summarised in every task before they meet.
    """
    quantiles = [0.5, 0.9, 0.99]
    waited = lock_holders(spark, data_dir).where("acquired_at is not null")
    wait = F.floor((F.unix_micros("acquired_at") - F.unix_micros("created_at")) / 1000)
    found = waited.groupBy("resource").agg(F.count("*").alias("n_waits"), F.percentile_approx(wait, quantiles, 10_000).alias("waits"))
    rows = found.select("resource", "n_waits", F.posexplode("waits").alias("i", "wait_ms"))
    return rows.select("resource", F.get(F.array(*map(F.lit, quantiles)), F.col("i")).alias("q"), "n_waits", "wait_ms")


# Reference SQL over the same tables, used by the tests.

CONFIG_CHANGE_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT ON (zxid) * FROM znode_events WHERE starts_with(path, '/config/')),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY zxid) AS i
      FROM e WHERE op = 'delete' OR CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END),
k AS (SELECT path, i, key AS setting, data ->> ('$."' || key || '"') AS v
      FROM (SELECT path, i, data, unnest(json_keys(data)) AS key FROM r WHERE op <> 'delete')
      WHERE json_type(data, '$."' || key || '"') NOT IN ('OBJECT', 'ARRAY', 'NULL')),
d AS (SELECT coalesce(n.path, o.path) AS path, coalesce(n.i, o.i + 1) AS i, coalesce(n.setting, o.setting) AS setting, o.v AS old_value, n.v AS new_value
      FROM k n FULL JOIN k o ON n.path = o.path AND n.i = o.i + 1 AND n.setting = o.setting)
SELECT r.zxid, r.path, d.setting, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value, r.event_at, s.client_host
FROM d JOIN r USING (path, i) LEFT JOIN client_sessions s USING (session_id)
WHERE old_value IS DISTINCT FROM new_value AND (i > 1 OR r.op = 'create')
"""
