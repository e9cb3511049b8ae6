"""Stream sources, an idempotent keyed sink, and a run-to-completion helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under `path` (a folder or a glob), as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching table `name` in `data_dir`, whether it is one file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


class UpsertLog:
    """A keyed result table kept as an append-only log of micro-batches.

    Each batch writes the rows it changes to its own folder `batch=<id>`,
    overwriting that folder if the batch is replayed after a failure, so every
    batch counts exactly once. The current table holds, per key, the row of
    the latest batch (and, within a batch, of the largest `order` column).
    """

    def __init__(self, path: str, keys: list[str], order: str | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def current(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        rank = F.struct("batch", self.order) if self.order else F.col("batch")
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_until_done(query_builder: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available, then stops."""
    query = query_builder()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
