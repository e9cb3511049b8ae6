"""Five-word shingles of documents, as input for comparisons of two texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta

WORDS = 5


def shingled(words: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of all texts, and the n + 1 offsets of the texts. A text of one to four words is one shingle."""
    grams = ta.gram_hashes(words, WORDS)
    starts, sizes = bound[:-1], np.diff(bound)
    out = grams[ta.within(bound, WORDS, len(grams))]
    counts = np.maximum(sizes - WORDS + 1, 0)
    short = np.flatnonzero((sizes > 0) & (sizes < WORDS))
    if len(short):
        own = [ta.gram_hashes(words[starts[i] : starts[i] + sizes[i]], int(sizes[i]))[0] for i in short]
        out = np.insert(out, (np.cumsum(counts) - counts)[short], own)
        counts[short] = 1
    return out, np.concatenate([[0], np.cumsum(counts)])


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents whose doc_id is in `ids` (id), one row per doc_id."""
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    return rows.join(ids, "id", "left_semi").dropDuplicates(["id"])


def with_texts(pairs: DataFrame, texts: DataFrame, a_texts: DataFrame | None = None) -> DataFrame:
    """(a, b, a_text, b_text) for pairs of ids, then the other columns of `pairs`. `a_texts` holds the texts of a if not `texts`."""
    left, right = (t.select(F.col("id").alias(x), F.col("text").alias(f"{x}_text")) for x, t in (("a", a_texts or texts), ("b", texts)))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text", *(c for c in pairs.columns if c not in ("a", "b")))


def shingle_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Batches of `with_texts`, each with the shingles of both texts of every pair."""
    for batch in ta.balanced(batches, "b_text"):
        sides = [shingled(*ta.word_hashes(*ta.utf8(batch.column(i)))) for i in (2, 3)]
        yield batch, list(zip(*([flat[x:y] for x, y in zip(bound[:-1], bound[1:], strict=True)] for flat, bound in sides), strict=True))
