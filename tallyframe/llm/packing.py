"""Pack tokenised documents into training sequences by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is decided for the histogram of lengths: a
table with one row per length, whatever the number of documents. A segment tree over the remaining
capacities finds the tightest open sequences. The decisions form a table of a few rows per length, in which
each piece looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.llm.tokens import BATCH_BYTES, before_blanks, encoder, gathered, vocabulary_text
from tallyframe.session import shared_dir, ship_package
from tallyframe.sources.tables import table_path


class TightestFit:
    """Segment tree over capacities 0..size: how many open sequences have each remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += n
            node //= 2

    def find(self, least: int) -> int | None:
        """The smallest capacity of at least `least` that an open sequence has left."""
        node = least + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: its parent holds nothing further right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def best_fit_decreasing(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, first sequence, pieces per sequence, offset).

    Pieces from `first rank` up to the length's next row fill the sequences from `first sequence` on.
    Sequences with equal remaining capacity are kept as runs of consecutive numbers, so the work depends
    on `size`, not on the number of pieces.
    """
    tree, runs, places, opened = TightestFit(size), defaultdict(list), [], 0

    def leave(first: int, n: int, capacity: int) -> None:
        if n and capacity:
            runs[capacity].append((first, n))
            tree.add(capacity, n)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            capacity = tree.find(length)
            if capacity is None:
                capacity, first, n = size, opened, -(-left // (size // length))
                opened += n
            else:
                first, n = runs[capacity].pop()
                tree.add(capacity, -n)
            each = capacity // length
            full = min(n, left // each)
            if full:
                places.append((length, rank, first, each, size - capacity))
                leave(first, full, capacity - each * length)
                rank, left = rank + full * each, left - full * each
            if full < n and left:
                places.append((length, rank, first + full, left, size - capacity))
                leave(first + full, 1, capacity - left * length)
                rank, left, full = rank + left, 0, full + 1
            leave(first + full, n - full, capacity)
    return places


def token_pieces(documents: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part, nth): documents cut into pieces of at most `size` ids.

    `nth` numbers the pieces of one length within the task `part`.
    """
    ship_package(documents.sparkSession)
    vocabulary = vocabulary_text(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary, before_blanks)
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in ta.balanced(batches, max_bytes=BATCH_BYTES):
            codes, bounds = ids_of.encode(batch.column(1))
            lengths = ids_of.sizes[codes]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = gathered(ids_of.ids, ids_of.starts[codes], lengths)
            ids = np.insert(ids, ends[bounds[1:]], end_id).astype("<u4")
            begin = ends[bounds] + np.arange(len(bounds))  # every earlier document has its end id
            total = np.diff(begin)
            n = -(-total // size)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            first = (total - 1) % size + 1
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
            length = np.where(piece == 0, first[row], size)
            memory = memoryview(ids).cast("B")
            crc = [zlib.crc32(memory[4 * a : 4 * b]) for a, b in zip((begin[row] + start).tolist(), (begin[row] + start + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint")


def pack(documents: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into as few sequences of at most `size` ids as best fit finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only
    documents of more than `size` ids are cut, and all their pieces but the first are full. Null and empty texts
    are the end id alone. Repeated rows are packed each. An empty table gives no rows. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    pieces = token_pieces(documents, tokenizer_file, size, end_id).checkpoint()  # ranks must not change when a task is run again
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `size` rows
    places = np.array(best_fit_decreasing(histogram, size), np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = places[:, 0]
        first_row = np.searchsorted(lengths, np.arange(size + 2))
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            at = np.empty(len(rank), np.int64)
            for k in np.unique(length):
                own = length == k
                at[own] = first_row[k] + np.searchsorted(places[first_row[k] : first_row[k + 1], 1], rank[own], "right") - 1
            _, low, sequence, each, offset = places[at].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - low) // each), pa.array(offset + (rank - low) % each * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"))
