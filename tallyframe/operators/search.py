"""An inverted index of text files: for each word, the files and lines that hold it.

The stored index is dealt into shelves by a hash of the word, and sorted by word within each. A lookup opens one shelf only,
and there only the row groups whose range of words fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.words import dealt_lines, tokens_with_position

SHELVES = 64


def _shelf(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def search_index(lines: DataFrame) -> DataFrame:
    """(word, file_path, cnt, line_offsets, n_files, tf_idf) of each word and file that holds it.

    `lines` has file_path, line_offset and line; rows that repeat a line count once. tf_idf is cnt times the natural logarithm of
    all files over those with the word. Occurrences are counted for each line before they are collected, so a file's
    frequent word sends one row per line."""
    found = tokens_with_position(dealt_lines(lines), keep=["file_path", "line_offset"]).where("token != ''")
    by_line = found.groupBy(F.col("token").alias("word"), "file_path", "line_offset").agg(F.count("*").alias("n"))
    by_file = by_line.groupBy("word", "file_path").agg(F.sum("n").alias("cnt"), F.array_sort(F.collect_list("line_offset")).alias("line_offsets"))
    holders = found.select(F.col("token").alias("word"), "file_path").distinct().groupBy("word").agg(F.count("*").alias("n_files"))
    total = lines.agg(F.count_distinct("file_path").alias("total"))
    weighted = by_file.join(holders, "word").crossJoin(F.broadcast(total))  # a single row
    return weighted.select("word", "file_path", "cnt", "line_offsets", "n_files", (F.col("cnt") * F.log(F.col("total") / F.col("n_files"))).alias("tf_idf"))


def write_search_index(index: DataFrame, path: str) -> None:
    """Store an index. A word that very many files hold is spread over several files of its shelf."""
    placed = index.withColumn("shelf", _shelf(F.col("word"))).repartitionByRange("shelf", "word", "file_path")
    placed.sortWithinPartitions("shelf", "word", "file_path").write.partitionBy("shelf").parquet(path)


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("shelf")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that hold `word`, from one shelf of a stored index."""
    return spark.read.parquet(path).where((F.col("shelf") == _shelf(F.lit(word))) & (F.col("word") == word)).drop("shelf")
