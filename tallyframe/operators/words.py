"""Word operators over a DataFrame of text lines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import split_words
from tallyframe.session import ship_package


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop re-read copies: rows equal in (file_path, line_offset) are exact
    copies and count once (whole-row distinct, combined map-side)."""
    return lines.distinct()


def dealt_lines(lines: DataFrame) -> DataFrame:
    """The distinct lines, dealt over eight tasks for each one that reads `lines`.

    For steps that count what they take from each line, file by file: they hold many times the size of a line in memory.
    """
    return lines.repartition(8 * lines.rdd.getNumPartitions(), *lines.columns).distinct()


def tokens(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per space-separated token, column `word`, plus any `keep` columns."""
    keep = keep or []
    return lines.select(*keep, F.explode(split_words(line)).alias("word"))


def tokens_with_position(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based place in the line (`pos` INT, `token`)."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_words(line)).alias("pos", "token"))


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, cnt BIGINT) over all tokens. Partial counts are combined map-side,
    so a very frequent word costs one row per task in the shuffle."""
    return tokens(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def first_letter_bucket(word: Column | str) -> Column:
    """0 for a first character a-i, 1 for j-q, 2 for anything else (upper case,
    digits, other scripts, the empty word)."""
    word = F.col(word) if isinstance(word, str) else word
    first = F.substring(word, 1, 1)
    return (
        F.when(first.between("a", "i") & (F.length(first) == 1), F.lit(0))
        .when(first.between("j", "q") & (F.length(first) == 1), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all
    counters and drop those that fall to zero (Misra-Gries decrement)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(words: DataFrame, support: float, error: float, word: str = "word") -> DataFrame:
    """Approximate heavy hitters in one pass over `words` (one row per token).

    Each partition keeps a Misra-Gries summary of k = ceil(1/error) counters;
    each counter underestimates its word's count by at most n_p/(k+1). The
    summaries (at most k rows per partition) are summed, so every estimate lies
    within error*N below the true count, N being the number of tokens. Words
    with estimate >= (support - error)*N are reported: all words with count
    >= support*N are, and none below (support - 2*error)*N is.
    Returns (word, est_cnt BIGINT).
    """
    k = math.ceil(1.0 / error)
    ship_package(words.sparkSession)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        pending: list[pd.Series] = []
        pending_n = 0

        def fold(counts: pd.Series) -> pd.Series:
            block = pd.concat(pending, ignore_index=True).value_counts(dropna=False)
            merged = block if counts.empty else counts.add(block, fill_value=0).astype("int64")
            return _misra_gries(merged, k)

        for batch in batches:
            col = batch[word]
            total += len(col)
            pending.append(col)
            pending_n += len(col)
            # Count a block of about a million tokens at a time, then fold it in.
            if pending_n >= 1_000_000:
                counts = fold(counts)
                pending, pending_n = [], 0
        if pending:
            counts = fold(counts)
        out = pd.DataFrame({"word": counts.index.astype(object), "c": counts.values.astype("int64"), "is_total": False})
        out = pd.concat([out, pd.DataFrame({"word": [None], "c": [total], "is_total": [True]})], ignore_index=True)
        yield out

    summaries = words.select(F.col(word).alias(word)).mapInPandas(
        summarize, "word string, c long, is_total boolean"
    )
    merged = summaries.groupBy("is_total", "word").agg(F.sum("c").alias("est_cnt"))
    # The total is a single row; it is joined on a constant key.
    total = merged.where("is_total").select(F.lit(1).alias("_k"), F.col("est_cnt").alias("_n"))
    return (
        merged.where(~F.col("is_total"))
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("est_cnt") >= F.lit(support - error) * F.col("_n"))
        .select("word", F.col("est_cnt").cast("long").alias("est_cnt"))
    )
