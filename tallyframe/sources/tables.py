"""Declared schemas of the input tables and a loader that applies them.

Each table is one Parquet dataset named `<name>.parquet` inside a data folder.
Reading with the declared schema keeps types stable and lets Spark push
filters and column selections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

FILE_STATUS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("owner", T.StringType()),
    T.StructField("grp", T.StringType()),
    T.StructField("permission", T.StringType()),
    T.StructField("replication", T.IntegerType()),
    T.StructField("block_size", T.LongType()),
])

CELL_MUTATIONS = T.StructType([
    T.StructField("mutation_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
])

COLUMN_FAMILIES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("max_versions", T.IntegerType()),
])

FAMILY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("max_versions", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
])

CLIENT_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("client_host", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("close_reason", T.StringType()),
    T.StructField("timeout_ms", T.IntegerType()),
])

ZNODE_EVENTS = T.StructType([
    T.StructField("zxid", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "file_status": FILE_STATUS,
    "cell_mutations": CELL_MUTATIONS,
    "column_families": COLUMN_FAMILIES,
    "family_changes": FAMILY_CHANGES,
    "client_sessions": CLIENT_SESSIONS,
    "znode_events": ZNODE_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
