"""Find benchmark text inside training documents.

Both sides are winnowed: of every ten consecutive words, the smallest hash of five
consecutive ones is the fingerprint. Two equal ten-word windows have the same fingerprint, so every
shared span of ten words or more is found. Fingerprints that a fixed-size bit table of the benchmark's
fingerprints lets through are extended to their whole windows, which are joined with the
benchmark's windows. The bit table only saves work: were it full, more windows would reach the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.session import ship_package
from tallyframe.sources.tables import table_path

SPAN, GRAM = 10, 5
TABLE_BITS = 22

_WINDOWS = "array<struct<start:int,length:int,window:bigint>>"
_ARROW_WINDOW = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("window", pa.int64())])


def _fingerprints(words: np.ndarray) -> np.ndarray:
    """The fingerprint of every window of SPAN words."""
    grams = ta.gram_hashes(words, GRAM)
    n = max(0, len(words) - SPAN + 1)
    least = grams[:n].copy()
    for i in range(1, SPAN - GRAM + 1):
        np.minimum(least, grams[i : i + n], out=least)
    return least


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - TABLE_BITS)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, length, slot, window) of every distinct ten-word window; an item of fewer words is one window."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.balanced(batches):
            words, bound = ta.word_hashes(*ta.utf8(batch.column(1)))
            rows, lengths, slots, windows = [], [], [], []
            for row, (a, b) in enumerate(zip(bound[:-1], bound[1:], strict=True)):
                own = words[a:b]
                if len(own) >= SPAN:
                    full, marks = ta.gram_hashes(own, SPAN), _fingerprints(own)
                elif len(own):
                    full = marks = ta.gram_hashes(own, len(own))
                else:
                    continue
                rows.append(np.full(len(full), row))
                lengths.append(np.full(len(full), min(SPAN, len(own)), np.int32))
                slots.append(_slot(marks).astype(np.int32))
                windows.append(full.view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), *(pa.array(np.concatenate(x)) for x in (lengths, slots, windows))],
                    names=["item_id", "length", "slot", "window"],
                )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(split, f"item_id {kind}, length int, slot int, window bigint").distinct()


def _document_windows(documents: DataFrame, table: dict[int, np.ndarray]) -> DataFrame:
    """(doc_id, n_words, windows): each document's windows that may be in the benchmark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {length: np.unpackbits(bits).view(bool) for length, bits in table.items()}
        for batch in ta.balanced(batches):
            words, bound = ta.word_hashes(*ta.utf8(batch.column(1)))
            found = []
            for length, bits in seen.items():
                marks = _fingerprints(words) if length == SPAN else ta.gram_hashes(words, length)
                at = np.flatnonzero(bits[_slot(marks)] & ta.within(bound, length, len(marks)))
                if len(at):
                    full = ta.gram_hashes(words, length)[at] if length == SPAN else marks[at]
                    found.append((at, np.full(len(at), length, np.int32), full.view(np.int64)))
            at, length, full = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
            order = np.argsort(at, kind="stable")
            at, length, full = at[order], length[order], full[order]
            owner = np.searchsorted(bound, at, "right") - 1
            rows = pa.StructArray.from_arrays(
                [pa.array((at - bound[owner]).astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(full.astype(np.int64))], fields=list(_ARROW_WINDOW)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bound)), ta.lists(rows, np.searchsorted(at, bound))], names=["doc_id", "n_words", "windows"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words bigint, windows {_WINDOWS}")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence of a benchmark window), items and spans.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. `items` are the
    distinct item ids found, `spans` the (start, length) of the matching windows in words.
    Null and empty texts have no words and hit nothing; items without words or without an id are never found; an empty
    benchmark marks nothing. Rows that repeat a doc_id are reported once. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    known = benchmark_windows(benchmark).checkpoint()
    table = {}
    # At most 2^22 slots for each of ten lengths reach the Spark driver, whatever the benchmark's size.
    for length, slot in known.select("length", "slot").distinct().toPandas().groupby("length")["slot"]:
        bits = np.zeros(1 << TABLE_BITS, bool)
        bits[slot.to_numpy()] = True
        table[int(length)] = np.packbits(bits)
    found = _document_windows(documents, table).select("doc_id", "n_words", F.explode_outer("windows").alias("w"))
    found = found.select("doc_id", "n_words", F.col("w.start").alias("start"), F.col("w.length").alias("length"), F.col("w.window").alias("window"))
    hits = found.join(known.select("item_id", "length", "window").distinct(), ["length", "window"], "left")
    span = F.when(F.col("item_id").isNotNull(), F.struct("start", "length"))
    per_document = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("items"), F.collect_set(span).alias("spans"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return per_document.select("doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), "items", "spans")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Only the text decides, so rows without a doc_id, or with a shared one, stay or go on their own. Null and empty texts stay. An
    empty benchmark removes nothing.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    hit = contamination(texts, benchmark).filter("n_hit > 0").select("doc_id")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("doc_id")).join(hit, "doc_id", "left_anti")
    return rows.select(*(F.col("row").getField(c).alias(c) for c in documents.columns))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its words that also stand in a benchmark item, and a digest of those items."""
    found = contamination(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
