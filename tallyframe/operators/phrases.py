"""Set phrases: pairs of neighbouring words that occur together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import split_words
from tallyframe.operators.words import dealt_lines
from tallyframe.session import shared_dir


def word_pairs(lines: DataFrame) -> DataFrame:
    """(first_word, second_word, cnt, n_files, lift) for every word and its next word in a line.

    `lines` has file_path, line_offset and line; rows that repeat a line count once. Empty tokens are no words. lift is
    cnt * N / (f * s): N counts all pairs, f and s those with the same first and second word. Pairs are counted in each file
    before they meet, and the counted pairs are saved once, for the three sums that lift needs. Adaptive execution
    splits the pairs of a very frequent word in the joins.
    """
    shared_dir(lines.sparkSession)
    words = dealt_lines(lines).select("file_path", F.array_remove(split_words("line"), "").alias("words"))
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice("words", 1, pairs).alias("first_word"), F.slice("words", 2, pairs).alias("second_word"))
    by_file = words.select("file_path", F.inline(neighbours).alias("first_word", "second_word")).groupBy("file_path", "first_word", "second_word").agg(F.count("*").alias("n"))
    counted = by_file.groupBy("first_word", "second_word").agg(F.sum("n").alias("cnt"), F.count("*").alias("n_files")).checkpoint()
    first = counted.groupBy("first_word").agg(F.sum("cnt").alias("f"))
    second = counted.groupBy("second_word").agg(F.sum("cnt").alias("s"))
    total = counted.agg(F.sum("cnt").cast("double").alias("total"))
    joined = counted.join(first, "first_word").join(second, "second_word").crossJoin(F.broadcast(total))  # a single row
    return joined.select("first_word", "second_word", "cnt", "n_files", (F.col("cnt") * F.col("total") / (F.col("f").cast("double") * F.col("s"))).alias("lift"))
