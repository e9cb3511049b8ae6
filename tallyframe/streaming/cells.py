"""Apply the cell mutation log to a stored cell table as a stream.

Each micro-batch is merged into a `CellStore` under its batch id; merging is
keyed by that id and order-free, so a replayed batch changes
nothing, late mutations are merged by their ts and not by arrival, and the
final table equals the batch merge of the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.session import new_output_dir
from tallyframe.sources.cell_store import CellStore
from tallyframe.sources.tables import CELL_MUTATIONS, load
from tallyframe.streaming.common import read_stream, run_until_done, table_glob


def start(
    spark: SparkSession,
    source: str,
    families: DataFrame,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    store = CellStore(spark, store_root)
    store.create_tables(families, exist_ok=True)
    stream = read_stream(spark, source, CELL_MUTATIONS, max_files_per_trigger)

    return (
        stream.writeStream.foreachBatch(store.merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def cell_mutation_stream_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mutation log into a new store, then read the visible cells."""
    families = load(spark, data_dir, "column_families").dropDuplicates(["table_name", "family"])
    root = new_output_dir(spark, "cell_stream")
    run_until_done(
        lambda: start(spark, table_glob(data_dir, "cell_mutations"), families, f"{root}/store", f"{root}/checkpoint")
    )
    cells = CellStore(spark, f"{root}/store").current_cells()
    return cells.select("table_name", "row_key", "family", "qualifier", "ts", "value")
