"""Draw training documents that resemble a target text, by importance resampling.

Words and short runs of words are hashed into buckets. A bucket that is more frequent in the target
texts than in the corpus gains weight, and a document's weight is the sum over its features. Seeded Gumbel noise
on the weights makes the highest scores a sample without replacement. The lowest drawn score is found by bisection
over stored scores, so no task ever sorts or holds more than its own rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.operators.positions import with_positions
from tallyframe.session import new_output_dir, ship_package
from tallyframe.sources.tables import table_path

#: Halvings of the search range that one count job decides.
HALVINGS = 4
_LAST_ID = (1 << 63) - 1


def _buckets(data: np.ndarray, offsets: np.ndarray, longest: int, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to `longest` words, and the number of the text that holds it."""
    start, end = ta.runs(data, offsets, ta.WORD_BYTES)
    text = np.searchsorted(offsets, start, "right") - 1
    # The words of all texts with one space after each, so that a run of words is a slice.
    keep = ta.WORD_BYTES[data]
    joined = np.full(int(keep.sum()) + len(start), 0x20, np.uint8)
    length = end - start
    first = np.cumsum(length + 1) - length - 1
    joined[np.arange(int(length.sum())) + np.repeat(np.arange(len(start)), length)] = ta.lower(data[keep])
    memory, last = memoryview(joined), first + length
    found, owner = [], []
    for n in range(1, longest + 1):
        here = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, np.int64)
        hashes = [zlib.crc32(memory[a:b]) for a, b in zip(first[here].tolist(), last[here + n - 1].tolist(), strict=True)]
        found.append(np.array(hashes, np.int64) % n_buckets)
        owner.append(text[here])
    return np.concatenate(found), np.concatenate(owner)


def bucket_counts(texts: DataFrame, longest: int = 1, n_buckets: int = 10_000) -> np.ndarray:
    """How many features of all `texts` fall into each bucket. Tasks send one row per bucket at most."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in ta.balanced(batches):
            total += np.bincount(_buckets(*ta.utf8(batch.column(0)), longest, n_buckets)[0], minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(n_buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weighted(documents: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_features, n_words, weight) of every document."""
    ship_package(documents.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.balanced(batches):
            data, offsets = ta.utf8(batch.column(1))
            bucket, text = _buckets(data, offsets, longest, len(gain))
            weight = np.zeros(batch.num_rows, np.int64)
            np.add.at(weight, text, gain[bucket])
            words = np.diff(np.searchsorted(ta.runs(data, offsets, ta.WORD_BYTES)[0], offsets))
            features = np.bincount(text, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (features, words, weight))], names=["doc_id", "n_features", "n_words", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features bigint, n_words bigint, weight bigint")


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on the seed and the key only."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _bisect(low: int, high: int, enough: Callable[[list[int]], list[bool]]) -> int:
    """The smallest number in [low, high] that is enough; `high` is. `enough` judges several ascending numbers at once."""
    while low < high:
        steps = min(1 << HALVINGS, high - low + 1)
        tried = sorted({low + (high - low) * i // steps for i in range(steps)})
        good = next((i for i, yes in enumerate(enough(tried)) if yes), len(tried))
        low, high = (tried[good - 1] + 1 if good else low), (tried[good] if good < len(tried) else high)
    return high


def _counts(rows: DataFrame, conditions: list[Column]) -> list[int]:
    return list(rows.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conditions)]).first())


def highest(scored: DataFrame, n: int) -> Column:
    """The condition that the n highest scores fulfil, of equal scores those with the smallest doc_id.

    `scored` should be a stored table: it is counted several times. More than n rows fulfil it only if rows repeat.
    """
    ends = scored.agg(F.min("score"), F.max("score"), F.min("doc_id"), F.max("doc_id")).first()
    if not n or ends[0] is None:
        return F.lit(False)
    # The highest score that n rows reach, as the smallest of the negated scores.
    score = -_bisect(-ends[1], -ends[0], lambda tried: [c >= n for c in _counts(scored, [F.col("score") >= -t for t in tried])])
    above, equal, with_id = _counts(scored, [F.col("score") > score, F.col("score") == score, (F.col("score") == score) & F.col("doc_id").isNotNull()])
    left, tied, last = n - above, scored.filter(F.col("score") == score), _LAST_ID
    doc_id = F.coalesce("doc_id", F.lit(_LAST_ID))
    if left < equal and left <= with_id:
        last = _bisect(ends[2], ends[3], lambda tried: [c >= left for c in _counts(tied, [F.col("doc_id") <= t for t in tried])])
    return (F.col("score") > score) | (F.col("score") == score) & (doc_id <= last)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, n_buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw `percent` of the documents with at least `min_words` words, those most like the target texts first.

    Returns (doc_id, n_features, weight, score, rank) for every row; rank is 1, 2, 3... from the highest score, and null for
    rows that are not drawn. doc_id must be a whole number. Null and empty texts have no features and weight 0.
    A null doc_id draws its noise as an empty key and comes last among equal scores. Repeated rows count as documents of their own.
    Empty tables give no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    gain = gains(bucket_counts(documents, longest, n_buckets), bucket_counts(target, longest, n_buckets))
    path = new_output_dir(spark, "scores")
    weighted(documents, gain, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(path)
    scores = spark.read.parquet(path)
    able = F.col("n_words") >= min_words
    n = percent * _counts(scores, [able])[0] // 100
    drawn = able & highest(scores.filter(able), n)
    columns = ["doc_id", "n_features", "weight", "score"]
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.col("n_features"), F.col("weight")]
    ranked = with_positions(scores.filter(drawn).select(columns), order, "rank")
    rank = F.when(F.col("rank") < n, F.col("rank") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionByName(scores.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
