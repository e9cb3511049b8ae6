"""Remove lines that an earlier document already holds.

The hashes of all repeated lines are split into shards. A task turns each shard into a minimal perfect hash:
a few bits per line that give every line its own place in arrays of fingerprints, counts and
first documents. Documents then look their lines up in these arrays, by hash; lines are never joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.llm.linetext import line_key, lines
from tallyframe.session import shared_dir, ship_package
from tallyframe.sources.tables import table_path

MIN_CHARS = 10
ROWS_PER_TASK = 1_000_000
_NO_ID = (1 << 63) - 1  # documents without an id come after all others


class PerfectHash:
    """Places for a fixed set of (h1, h2) keys: level after level, keys alone in their slot take it."""

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.rank = np.cumsum(taken) - taken

    @staticmethod
    def _slots(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
        return (ta.mix(h1 + np.uint64(2 * level + 1) * h2) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, h1: np.ndarray, h2: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(h1):
            size = 2 * len(h1)
            slots = cls._slots(h1, h2, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = ~alone[slots]
            h1, h2 = h1[rest], h2[rest]
        return cls(sizes, np.concatenate([*levels, np.zeros(0, bool)]))

    def find(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """The place of each key; some place or -1 for keys outside the set."""
        out, open_, base = np.full(len(h1), -1), np.arange(len(h1)), 0
        for level, size in enumerate(self.sizes):
            slots = base + self._slots(h1[open_], h2[open_], level, size)
            hit = self.taken[slots]
            out[open_[hit]] = self.rank[slots[hit]]
            open_, base = open_[~hit], base + size
        return out


def _hashed_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, copy, place, h1, h2) of every line that is long enough to count; `copy` tells texts with one doc_id apart."""
    parts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("copy"), F.posexplode(lines(F.col("text"))).alias("place", "line"))
    keys = parts.select("doc_id", "copy", "place", line_key(F.col("line")).alias("key")).filter(F.length("key") >= MIN_CHARS)
    return keys.select("doc_id", "copy", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _unsigned(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _index_shard(table: pa.Table) -> pa.Table:
    h1, h2 = _unsigned(table["h1"]), _unsigned(table["h2"])
    places = PerfectHash.build(h1, h2)
    order = np.argsort(places.find(h1, h2))
    n = table["n_lines"].to_numpy()
    return pa.table({
        "shard": table["shard"][:1], "tasks": pa.array([1 + int(n.sum()) // ROWS_PER_TASK]), "sizes": pa.array([places.sizes], pa.list_(pa.int64())),
        "taken": [np.packbits(places.taken).tobytes()], "fingerprints": [h2[order].tobytes()],
        "counts": [np.minimum(n[order], 0xFFFFFFFF).astype(np.uint32).tobytes()], "firsts": [table["first_id"].to_numpy()[order].tobytes()],
    })


def _look_up(probes: pa.Table, index: pa.Table) -> pa.Table:
    """The probed lines that an earlier document holds."""
    if not probes.num_rows or not index.num_rows:
        return probes.select(["doc_id", "copy", "place"]).slice(0, 0)
    shard = index.slice(0, 1).to_pylist()[0]
    taken = np.unpackbits(np.frombuffer(shard["taken"], np.uint8), count=sum(shard["sizes"])).astype(bool)
    h1, h2 = _unsigned(probes["h1"]), _unsigned(probes["h2"])
    at = PerfectHash(shard["sizes"], taken).find(h1, h2)
    known = (at >= 0) & (np.frombuffer(shard["fingerprints"], np.uint64)[at] == h2)
    later = np.frombuffer(shard["firsts"], np.int64)[at] < probes["doc_id"].to_numpy()
    return probes.select(["doc_id", "copy", "place"]).filter(pa.array(known & later))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, copy, places): the line numbers to drop from each text that repeats an earlier document's lines."""
    spark = documents.sparkSession
    ship_package(spark)
    shared_dir(spark)
    hashed = _hashed_lines(documents)
    held = hashed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n_lines"))
    held = held.filter("first_id < last_id").drop("last_id").checkpoint()
    all_lines = documents.select(F.sum(F.size(lines(F.col("text"))))).first()[0] or 0
    shards = 1 + max(all_lines // ROWS_PER_TASK, held.count() // (ROWS_PER_TASK // 4))
    shard = F.pmod(F.shiftright("h1", 7), F.lit(shards)).alias("shard")
    index = held.select("*", shard).groupBy("shard").applyInArrow(
        _index_shard, "shard bigint, tasks bigint, sizes array<bigint>, taken binary, fingerprints binary, counts binary, firsts binary"
    ).checkpoint()
    # A shard with a very frequent line is probed by several tasks, each with its own copy of the arrays.
    probes = hashed.select("*", shard).join(index.select("shard", "tasks"), "shard")
    probes = probes.withColumn("task", F.pmod(F.xxhash64("doc_id"), F.col("tasks"))).drop("tasks")
    copies = index.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    hits = probes.groupBy("shard", "task").cogroup(copies.groupBy("shard", "task")).applyInArrow(_look_up, "doc_id bigint, copy bigint, place int")
    return hits.groupBy("doc_id", "copy").agg(F.collect_set("place").alias("places"))


def _without(text: pd.Series, places: pd.Series) -> pd.Series:
    def keep(text: str, drop) -> str | None:
        if drop is None:
            return None
        gone = set(drop.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return text.combine(places, keep)


def _with_kept_text(documents: DataFrame) -> DataFrame:
    """(row, kept, n_dropped): each row as a struct, and its text without repeated lines."""
    drop = repeated_lines(documents).withColumnRenamed("doc_id", "drop_id")
    rows = documents.select(F.struct("*").alias("row"))
    same = (F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_NO_ID)) == F.col("drop_id")) & (F.xxhash64("row.text") == F.col("copy"))
    joined = rows.join(drop, same, "left")
    # Spark would otherwise run a function twice, by two Python workers per task, where callers filter its result.
    without = F.pandas_udf(_without, "string").asNondeterministic()
    shorter = without(F.when(F.col("places").isNotNull(), F.col("row.text")), F.col("places"))
    return joined.select("row", F.coalesce(shorter, F.col("row.text")).alias("kept"), F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def dedup_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): every document without the lines an earlier document holds.

    Lines are compared without white space at their ends and with A-Z lower-cased. Lines of fewer than ten
    characters always stay, as do all lines of the document with the smallest doc_id among those that
    hold them. A null text stays null and counts as one empty line. Rows that share a doc_id are one document for
    the comparison; documents without an id come last. doc_id must be an integer.
    """
    kept = _with_kept_text(documents)
    return kept.select("row.doc_id", F.col("kept").alias("text"), F.size(lines(F.col("row.text"))).cast("long").alias("n_lines"), "n_dropped")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts shortened as by `dedup_lines`."""
    kept = _with_kept_text(documents)
    return kept.select([F.col("kept").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line count, the lines it loses to earlier documents, and a digest of what stays."""
    found = dedup_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
