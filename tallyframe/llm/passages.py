"""Find passages that nearly repeat in several documents.

The five-word shingles of a text are hashed by several functions. Under each, every stretch of at least fifty
words has one smallest hash; a Cartesian tree over the places that are smallest somewhere groups
all stretches with the same one into a compact window. Windows with equal hashes lead
to the first document that has them. That one may hold only part of a passage, so where windows have three holders or more, whole
stretches of fifty words also lead to the first document that has them. Pairs of documents that meet are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.llm.shingles import WORDS, shingle_pairs, shingled, texts_of, with_texts
from tallyframe.session import shared_dir, ship_package
from tallyframe.sources.tables import table_path

PASSAGE_WORDS = 50
WINDOW = PASSAGE_WORDS - WORDS + 1
FUNCTIONS, ENOUGH = 4, 2
# Stretches that share 0.8 of their shingles have equal smallest hashes under all functions of a group with probability 0.41.
GROUPS, GROUPED = 8, 4
SIMILARITY = 0.8
# At least 37 shingles of a passage are shared, and every break between equal runs costs one of the at most 0.25 times as many others.
LEAST_RUN = 4


def slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) of every `size` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (size - span)], values[size - span :]) if span < size else values


def compact_windows(hashes: np.ndarray, bound: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, low, high): each place that is the smallest of some stretch of `size` hashes within its text, and how far it stays the smallest."""
    if len(hashes) < size:
        return (np.zeros(0, np.int64),) * 3
    least = slide(hashes, size, np.minimum)
    least[~ta.within(bound, size, len(least))] = 0
    edge = np.zeros(size - 1, np.uint64)
    at = np.flatnonzero((slide(np.concatenate([edge, least, edge]), size, np.maximum) == hashes) & (hashes > 0))
    owner = np.searchsorted(bound, at, "right") - 1
    low, high = bound[owner].tolist(), (bound[owner + 1] - 1).tolist()
    # The next smaller hash on either side of such a place is such a place itself, so the tree needs no others.
    values, places, owners, stack = hashes[at].tolist(), at.tolist(), owner.tolist(), []
    for i, value in enumerate(values):
        while stack and (owners[stack[-1]] != owners[i] or values[stack[-1]] > value):
            last = stack.pop()
            if owners[last] == owners[i]:
                high[last] = places[i] - 1
        if stack:
            low[i] = places[stack[-1]] + 1
        stack.append(i)
    return at, np.array(low, np.int64), np.array(high, np.int64)


def _hashed(flat: np.ndarray, function: int) -> np.ndarray:
    """The shingle hashes under one of many functions."""
    return ta.mix(flat + np.uint64((function + 1) * 0xD1B54A32D192ED03 % (1 << 64)))


def _window_table(documents: DataFrame) -> DataFrame:
    """(value, id, before, after): compact windows of all documents, their reach on both sides cut at one passage."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.balanced(batches):
            flat, bound = shingled(*ta.word_hashes(*ta.utf8(batch.column(1))))
            for i in range(FUNCTIONS):
                hashes = _hashed(flat, i)
                at, low, high = compact_windows(hashes, bound)
                owner = np.searchsorted(bound, at, "right") - 1
                reach = [pa.array(np.minimum(x, WINDOW).astype(np.int16)) for x in (at - low, high - at)]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), batch.column(0).take(pa.array(owner)), *reach], names=["value", "id", "before", "after"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, "value bigint, id bigint, before smallint, after smallint")


def stretch_keys(flat: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the stretches of fifty words at `at`: one of all their shingles, then one for each group of functions.

    The latter join the smallest hashes under all functions of the group, which stretches with a few changes may share.
    """
    yield ta.gram_hashes(flat, WINDOW)[at]
    for first in range(FUNCTIONS, FUNCTIONS + GROUPS * GROUPED, GROUPED):
        joined = np.zeros(len(at), np.uint64)
        for i in range(first, first + GROUPED):
            joined = ta.mix(joined * np.uint64(3) + slide(_hashed(flat, i), WINDOW, np.minimum)[at])
        yield joined


def _stretch_table(texts: DataFrame) -> DataFrame:
    """(stretch, id): the keys of all stretches with ENOUGH smallest hashes among `values`, for texts (id, text, values)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.balanced(batches):
            flat, bound = shingled(*ta.word_hashes(*ta.utf8(batch.column(1))))
            if len(flat) < WINDOW:
                continue
            known = np.unique(batch.column(2).flatten().to_numpy().view(np.uint64))
            hits = np.zeros(len(flat) - WINDOW + 1, np.int8)
            for i in range(FUNCTIONS):
                least = slide(_hashed(flat, i), WINDOW, np.minimum)
                hits += known[np.minimum(np.searchsorted(known, least), len(known) - 1)] == least
            at = np.flatnonzero((hits >= ENOUGH) & ta.within(bound, WINDOW, len(hits)))
            owner = np.searchsorted(bound, at, "right") - 1
            for keys in stretch_keys(flat, at):
                new = np.ones(len(at), bool)  # neighbours often have the same key
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), batch.column(0).take(pa.array(owner[new]))], names=["stretch", "id"])

    return texts.mapInArrow(find, "stretch bigint, id bigint")


def _run_starts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with a[i] == b[j] whose predecessors differ or are missing."""
    values, own = np.unique(a, return_inverse=True)
    near = np.minimum(np.searchsorted(values, b), len(values) - 1)
    other = np.where(values[near] == b, near, len(values))
    # Places of a by value and predecessor, so that those with b's own predecessor are one range to leave out.
    step = len(values) + 2
    keys = own * step + np.concatenate([[step - 1], own[:-1]])
    order = np.argsort(keys, kind="stable")
    keys, j = keys[order], np.flatnonzero(other < len(values))
    before = np.concatenate([[len(values)], other[:-1]])[j]
    low, high = np.searchsorted(keys, other[j] * step), np.searchsorted(keys, (other[j] + 1) * step)
    skip, resume = np.searchsorted(keys, other[j] * step + before), np.searchsorted(keys, other[j] * step + before, "right")
    first, sizes = np.concatenate([low, resume]), np.concatenate([skip - low, high - resume])
    at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    return order[at], np.repeat(np.concatenate([j, j]), sizes)


def equal_runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start in a, start in b, length) of every run that a and b share and that goes on at neither end, longest first."""
    if not len(a) or not len(b):
        return (np.zeros(0, np.int64),) * 3
    i, j = _run_starts(a, b)
    x, y = _run_starts(a[::-1], b[::-1])
    x, y = len(a) - 1 - x, len(b) - 1 - y
    starts, ends = np.lexsort((j, i - j)), np.lexsort((y, x - y))
    i, j, n = i[starts], j[starts], y[ends] - j[starts] + 1
    order = np.lexsort((i, j, -n))
    return i[order], j[order], n[order]


def _nearest(a: np.ndarray, b: np.ndarray, limit: int) -> tuple[int, int] | None:
    """The (x, y) of smallest sum, at most `limit`, with a[x] == b[y]."""
    if limit < 1:
        return None
    x, y = np.nonzero(a[:16, None] == b[None, :16])
    if len(x) and (x + y).min() <= min(16, limit):
        k = int(np.argmin(x + y))
        return int(x[k]), int(y[k])
    span = 64
    while limit >= 16:
        _, x, y = np.intersect1d(a[:span], b[:span], return_indices=True)
        if len(x) and (x + y).min() <= min(span, limit):
            k = int(np.argmin(x + y))
            return int(x[k]), int(y[k])
        if span > limit:
            break
        span *= 4
    return None


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many values a and b share from their start on."""
    done, span, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(done + span, most)
        differ = np.flatnonzero(a[done:end] != b[done:end])
        if len(differ):
            return done + int(differ[0])
        done, span = end, 2 * span
    return most


def _grown(a: np.ndarray, b: np.ndarray, shared: int, apart: int) -> tuple[int, int, int, int]:
    """How far a passage goes on into a and b, which follow it, and its shared and other shingles then."""
    best, i, j = (0, 0, shared, apart), 0, 0
    # No run in reach is longer than the one the passage began with, so a wider gap could not be made up for.
    while met := _nearest(a[i:], b[j:], shared // 2 - apart):
        i, j = i + met[0], j + met[1]
        n = _equal_length(a[i:], b[j:])
        i, j, shared, apart = i + n, j + n, shared + n, apart + sum(met)
        if shared >= SIMILARITY * (shared + apart):
            best = (i, j, shared, apart)
    return best


def shared_passages(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """(start in a, shingles, start in b, shingles, similarity) of the passages that a and b share.

    Each equal run, the longest first, grows on both sides as long as 0.8 of all shingles in both stay shared. All places
    of a shingle count, so a phrase that a document repeats does not break a passage. Runs that lie in b inside
    passages found before are left out, and passages overlap in both texts only where one would be too short otherwise.
    """
    hits = np.concatenate([[0], np.cumsum(np.isin(b, a))])
    if hits[-1] < WINDOW * SIMILARITY:
        return []
    found, covered = [], np.zeros(len(b), bool)
    starts, others, sizes = equal_runs(a, b)
    # A run grows only while two thirds of b's shingles are shared, so it needs as many around it to become a passage.
    around = hits[np.minimum(others + sizes + WINDOW - 1, len(b))] - hits[np.maximum(others - WINDOW + 1, 0)]
    long = (sizes >= LEAST_RUN) & (3 * around >= 2 * WINDOW)
    for i, j, n in zip(starts[long].tolist(), others[long].tolist(), sizes[long].tolist(), strict=True):
        if covered[j : j + n].all():
            continue
        low_a, low_b, high_a, high_b = 0, 0, len(a), len(b)
        for at, size, to, to_size, _ in found:
            if to + to_size <= j:
                low_b = max(low_b, to + to_size)
            elif to >= j + n:
                high_b = min(high_b, to)
            elif at + size <= i:
                low_a = max(low_a, at + size)
            elif at >= i + n:
                high_a = min(high_a, at)
            else:  # they overlap in both: only what goes on behind or before the other is left
                skip, end = max(at + size - i, to + to_size - j), min(at - i, to - j)
                i, j, n = (i + skip, j + skip, n - skip) if n - skip >= end else (i, j, end)
                if n <= 0:
                    break
        if n <= 0:
            continue
        # Next to passages found before, or into them if there is too little room for fifty words.
        for low_a, low_b, high_a, high_b in ((low_a, low_b, high_a, high_b), (0, 0, len(a), len(b))):
            start, other, end, other_end, shared, apart, more = i, j, i + n, j + n, n, 0, True
            while more:  # what one side gains may make up for a gap on the other
                right_a, right_b, shared, apart = _grown(a[end:high_a], b[other_end:high_b], shared, apart)
                left_a, left_b, shared, apart = _grown(a[low_a:start][::-1], b[low_b:other][::-1], shared, apart)
                start, other, end, other_end, more = start - left_a, other - left_b, end + right_a, other_end + right_b, left_b > 0
            if other_end - other >= WINDOW:
                break
        if other_end - other >= WINDOW:
            covered[other:other_end] = True
            found.append((start, end - start, other, other_end - other, shared / (shared + apart)))
    return sorted(found, key=lambda passage: passage[2])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_words, first_id, first_start, first_n_words, similarity): passages that an earlier document nearly holds.

    A passage has fifty words or more, of whose five-word shingles at least 0.8 are shared. It is reported with the document
    of the smallest doc_id for each set of equal windows or stretches, not with every other copy; `start` counts words. Null, empty and shorter
    texts have none, repeats within one document are not reported, rows without a doc_id are left out and
    rows that share one are taken once. doc_id must be an integer.
    """
    ship_package(documents.sparkSession)
    shared_dir(documents.sparkSession)
    documents = documents.filter("doc_id is not null")
    same = Window.partitionBy("value")
    windows = _window_table(documents).withColumns({"head": F.min(F.struct("id", "before", "after")).over(same), "last": F.max("id").over(same), "holders": F.count("*").over(same)})
    shared = F.least("before", "head.before") + F.least("after", "head.after") + 1
    agreed, crowded = (F.collect_set(F.when(x, F.col("value"))) for x in (shared >= SIMILARITY * WINDOW, F.col("holders") > 2))
    met = windows.filter("head.id < last").groupBy(F.col("head.id").alias("a"), F.col("id").alias("b")).agg(F.size(agreed).alias("n"), crowded.alias("values")).checkpoint()
    # Two documents that did not meet at their common windows share those with an earlier one, so such windows have three holders.
    values = met.groupBy(F.col("b").alias("id")).agg(F.flatten(F.collect_list("values")).alias("values")).filter(F.size("values") >= ENOUGH)
    stretches = _stretch_table(documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(values, "id").select("id", "text", "values"))
    further = stretches.withColumn("a", F.min("id").over(Window.partitionBy("stretch"))).filter("a < id").select("a", F.col("id").alias("b"))
    pairs = met.filter((F.col("a") < F.col("b")) & (F.col("n") >= ENOUGH)).select("a", "b").union(further).distinct().checkpoint()
    texts = texts_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles in shingle_pairs(batches):
            rows = [(i, *passage) for i, pair in enumerate(shingles) for passage in shared_passages(*pair)]
            if rows:
                row, first_start, first_n, start, n, similarity = (np.array(x) for x in zip(*rows, strict=True))
                own, first = (batch.column(c).take(pa.array(row)) for c in (1, 0))
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(start), pa.array(n + WORDS - 1), first, pa.array(first_start), pa.array(first_n + WORDS - 1), pa.array(similarity)],
                    names=["doc_id", "start", "n_words", "first_id", "first_start", "first_n_words", "similarity"],
                )

    schema = "doc_id bigint, start bigint, n_words bigint, first_id bigint, first_start bigint, first_n_words bigint, similarity double"
    return with_texts(pairs, texts).mapInArrow(compare, schema)


def near_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that nearly repeat an earlier document's."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
