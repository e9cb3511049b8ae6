"""Text sources and sinks: lines, lines with byte offsets, whole files, and
key<TAB>value files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import shared_dir, ship_package

def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line of the text files under `path`: column `line`.

    Lines end at LF only, so a stray carriage return stays in its line.
    `min_partitions` asks for at least that many partitions.
    """
    df = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to the rows of each split (file, block, line, n_bytes) the bytes of the split's lines before them."""
    split, done = None, 0
    for batch in batches:
        path, block, size = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(), batch.column(3).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (path[1:] != path[:-1])])) if len(block) else []
        before = np.cumsum(size) - size
        for start, end in zip(starts, [*starts[1:], len(block)], strict=True):
            if (path[start], block[start]) != split:
                split, done = (path[start], block[start]), 0
            before[start:end] += done - before[start]
            done = int(before[end - 1] + size[end - 1])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(before)], names=["file_path", "block", "raw", "before"])


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, byte_offset, line) for every line of the UTF-8 text files under `path`.

    The offset counts bytes from the start of the file, terminators included. A line ends at LF, CR LF or a lone
    CR; a terminator at the end of the file starts no further line. 'é y\\r\\nz\\n' gives (0, 'é y') and (6, 'z').

    A large file is read in many splits, wherever they fall. Splits are cut into lines at LF; each counts its bytes, a table with
    one row per split adds up those of the splits before, and lines are then cut at lone CRs. A file
    without any LF is read by one task.
    """
    ship_package(spark)
    rows = spark.read.option("lineSep", "\n").text(path)
    place = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block")]
    size = (F.octet_length("value") + 1).cast("long").alias("n_bytes")
    splits = rows.select(*place, size).groupBy("file_path", "block").agg(F.sum("n_bytes").alias("n_bytes"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "block", F.coalesce(F.sum("n_bytes").over(earlier), F.lit(0)).alias("first"))
    lines = rows.select(*place, F.col("value"), size).mapInArrow(_with_offsets, "file_path string, block bigint, raw string, before bigint")
    lines = lines.join(splits, ["file_path", "block"]).withColumn("start", F.col("first") + F.col("before"))
    # The CR of a CR LF, or at the end of the file, goes with the line; others end lines of their own.
    parts = F.split(F.regexp_replace("raw", "\r\\z", ""), "\r", -1)
    parts = lines.select("file_path", "start", F.posexplode(parts).alias("nth", "line"), parts.alias("parts"))
    skipped = F.when(F.col("nth") > 0, F.octet_length(F.array_join(F.slice("parts", F.lit(1), F.col("nth")), "\r")) + 1).otherwise(0)
    return parts.select("file_path", (F.col("start") + skipped).alias("byte_offset"), "line")


def read_whole_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """(file_path, content): one row per file under `path`, its whole text."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def write_lines(df: DataFrame, path: str, column: str | Column = "line", mode: str = "errorifexists") -> None:
    """Write one column as text: each value followed by a newline, one part
    file per partition. Refuses an existing folder unless `mode` says otherwise."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.cast(T.StringType()).alias("value")).write.mode(mode).text(path)


def in_one_partition(ordered: DataFrame) -> DataFrame:
    """A sorted table in a single partition, for a writer that makes one file.

    Many tasks sort and save the rows; the one that writes them only reads the saved ranges one after another, so its memory
    does not grow with the table.
    """
    shared_dir(ordered.sparkSession)
    return ordered.checkpoint().coalesce(1)


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """'key<TAB>value' with no quoting or escaping; NULL renders as empty text."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.coalesce(key.cast("string"), F.lit("")),
        F.lit("\t"),
        F.coalesce(value.cast("string"), F.lit("")),
    )


def write_sorted_key_values(
    df: DataFrame, key: str, value: str, path: str, n_files: int = 1, mode: str = "errorifexists"
) -> None:
    """Write `key<TAB>value` lines sorted by key in byte order.

    The rows of a single file are sorted by many tasks and written by one; more files hold consecutive key ranges.
    """
    line = key_value_line(key, value).alias("value")
    if n_files == 1:
        lines = in_one_partition(df.orderBy(F.col(key).asc()).select(line))
    else:
        lines = df.repartitionByRange(n_files, F.col(key).asc()).sortWithinPartitions(F.col(key).asc()).select(line)
    lines.write.mode(mode).text(path)


def read_key_values(
    spark: SparkSession, path: str, key_type: str = "string", value_type: str = "bigint"
) -> DataFrame:
    """Read `key<TAB>value` lines back as (key, value). The value follows the
    last tab, so keys may hold tabs. Lines end at LF only."""
    raw = spark.read.option("lineSep", "\n").text(path)
    value_text = F.substring_index("value", "\t", -1)
    key_len = F.length("value") - F.length(value_text) - 1
    return raw.select(
        F.substring(F.col("value"), F.lit(1), key_len).cast(key_type).alias("key"),
        value_text.cast(value_type).alias("value"),
    )
