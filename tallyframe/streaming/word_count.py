"""Running word counts over text_lines files as they arrive.

Re-read lines (equal file_path and line_offset) are dropped by a streaming
de-duplication whose state lives in the checkpoint; the counts are a streaming
aggregation in update mode, and each micro-batch upserts the words it changed
into an `UpsertLog`. Stopping at any point and restarting from the checkpoint
neither loses nor double-counts a line. For very large inputs, run with the
RocksDB state store (`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.words import tokens
from tallyframe.session import new_output_dir
from tallyframe.sources.tables import TEXT_LINES
from tallyframe.streaming.common import UpsertLog, read_stream, run_until_done, table_glob


def start(
    spark: SparkSession,
    source: str,
    result_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    lines = read_stream(spark, source, TEXT_LINES, max_files_per_trigger)
    counts = (
        tokens(lines.dropDuplicates(["file_path", "line_offset"]))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    sink = UpsertLog(result_dir, ["word"])
    writer = counts.writeStream.outputMode("update").foreachBatch(sink.write_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    return UpsertLog(result_dir, ["word"]).current(spark).select("word", F.col("cnt").cast("long"))


def word_count_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text_lines into a running word-count table and read the table."""
    root = new_output_dir(spark, "word_count_stream")
    run_until_done(lambda: start(spark, table_glob(data_dir, "text_lines"), f"{root}/result", f"{root}/checkpoint"))
    return current_counts(spark, f"{root}/result")
