"""Token ids and token counts of whole texts, with vocabularies of the `tokenizers` library.

A tokenizer splits a text at certain blanks whatever stands around them. Texts are cut there into
chunks, each different chunk of a batch is encoded once, and the chunks' ids are put together again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import textarrays as ta
from tallyframe.session import ship_package
from tallyframe.sources.tables import table_path

BATCH_BYTES = 1 << 20
#: What an encoder remembers between batches, about 40 bytes for each chunk. Longer chunks are encoded each time.
REMEMBERED_BYTES, LONGEST_REMEMBERED = 12 << 20, 256

_ALNUM = np.array([b < 0x80 and chr(b).isalnum() for b in range(256)])
_STOP = np.array([chr(b) in ".,;:!?" for b in range(256)])
# First bytes of visible characters. Some of those that begin with C2, E1 and E2 are white space; of those with E3 only U+3000.
_VISIBLE = np.array([0x21 <= b <= 0x7E or 0xC3 <= b <= 0xE0 or 0xE3 <= b <= 0xF4 for b in range(256)])


def _visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a character that cannot be white space begins at each place."""
    return _VISIBLE[data[at]] & ((data[at] != 0xE3) | (data[at + 1] > 0x80))


def _last_character(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the character begins that ends before each place."""
    back = at - 1
    for _ in range(3):
        back = back - ((data[back] & 0xC0) == 0x80)
    return back


def _east_asian_stops(data: np.ndarray) -> np.ndarray:
    """Where an ideographic comma or full stop follows kana or a Chinese character: words end there."""
    at = np.flatnonzero(data == 0xE3)
    at = at[(at >= 3) & (at < len(data) - 2)]
    at = at[(data[at + 1] == 0x80) & ((data[at + 2] == 0x81) | (data[at + 2] == 0x82))]
    one, two, three = data[at - 3], data[at - 2], data[at - 1]
    kana = (two == 0x81) & (three >= 0x81) | (two == 0x82) & ((three <= 0x96) | (three >= 0xA1)) | (two == 0x83) & (three <= 0xBA)
    return at[(one == 0xE3) & kana | (one >= 0xE5) & (one <= 0xE8) & (two >= 0x80) & (two < 0xC0)]


def at_blanks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks for vocabularies that drop white space: the runs of other characters, cut at East Asian stops."""
    start, end = ta.runs(data, offsets, ta.NON_SPACE_BYTES)
    first = np.concatenate([[0], np.cumsum(end - start)])
    stops = _east_asian_stops(data)
    run = np.searchsorted(start, stops, "right") - 1
    edges = np.union1d(first, first[run] + stops - start[run])
    return data[ta.NON_SPACE_BYTES[data]], edges, np.searchsorted(edges, first[np.searchsorted(start, offsets)])


def before_blanks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks for vocabularies whose words start with their blank.

    Cut before a lone blank between visible characters, around a lone line feed between them, between
    an ASCII letter or digit and a punctuation mark, and at East Asian stops: words end there in any context.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A) | _STOP[data])
    at = at[(at >= 4) & (at < len(data) - 2)]
    here = data[at]
    before, after = _visible(data, _last_character(data, at)), _visible(data, at + 1)
    cuts = np.where(here == 0x20, before & after, np.where(here == 0x0A, before, _ALNUM[data[at - 1]]))
    edges = np.zeros(len(data) + 1, bool)
    edges[at[cuts]] = edges[_east_asian_stops(data)] = edges[offsets] = True
    edges[at[(here == 0x0A) & before & after] + 1] = True
    edges = np.flatnonzero(edges)
    # An empty text starts where the next one does.
    return data, edges, np.searchsorted(edges, offsets)


class ChunkEncoder:
    """Encodes batches of texts chunk by chunk and remembers the chunks seen last, in flat arrays.

    `sizes` has the number of ids of each chunk, and `ids` from `starts` on the ids, unless only counts are wanted.
    """

    def __init__(self, vocabulary: str, chunks: Callable, counts_only: bool):
        self.tokenizer, self.cut, self.counts_only = Tokenizer.from_str(vocabulary), chunks, counts_only
        self.chunks = pa.array([], pa.large_string())
        self.sizes, self.ids, self.used, self.batch = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int32), 0

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def _forget(self) -> None:
        """Keep the short chunks that were used last, within half the bound, if all exceed it."""
        length = pc.binary_length(self.chunks).to_numpy(zero_copy_only=False)
        cost = length + 4 * self.sizes + 24
        if cost.sum() <= REMEMBERED_BYTES:
            return
        order = np.argsort(-self.used, kind="stable")
        order = order[length[order] <= LONGEST_REMEMBERED]
        kept = np.sort(order[np.cumsum(cost[order]) <= REMEMBERED_BYTES // 2])
        if not self.counts_only:
            self.ids = gathered(self.ids, self.starts[kept], self.sizes[kept])
        self.chunks, self.sizes, self.used = self.chunks.take(pa.array(kept)), self.sizes[kept], self.used[kept]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(codes, bounds): the numbers of all texts' chunks in `sizes` and `starts`, until the next call, and where each text's codes begin."""
        self._forget()
        pa.default_memory_pool().release_unused()  # tasks share an executor with much else
        data, edges, bounds = self.cut(*ta.utf8(texts))
        chunks = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        coded = chunks.dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.chunks), -1).to_numpy(zero_copy_only=False).copy()
        new = np.flatnonzero(place < 0)
        place[new] = len(self.chunks) + np.arange(len(new))
        words, sizes, ids = coded.dictionary.take(pa.array(new)), [], array("I")
        for i in range(0, len(new), 10_000):
            for encoding in self.tokenizer.encode_batch_fast(words[i : i + 10_000].to_pylist(), add_special_tokens=False):
                sizes.append(len(encoding))
                if not self.counts_only:
                    ids.extend(encoding.ids)
        self.chunks = pa.concat_arrays([self.chunks, words])
        self.sizes, self.ids = np.append(self.sizes, np.array(sizes, np.int64)), np.append(self.ids, np.frombuffer(ids, np.uint32))
        self.used, self.batch = np.append(self.used, np.zeros(len(new), np.int32)), self.batch + 1
        self.used[place] = self.batch
        return place[coded.indices.to_numpy(zero_copy_only=False)], bounds


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of `values` with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def encoder(vocabulary: str, chunks: Callable, counts_only: bool = False) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker, so that they share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(vocabulary, chunks, counts_only)


def vocabulary_text(path: str) -> str:
    """A vocabulary file as text. It is read once, where the job is built, and travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document, for a vocabulary that drops white space.

    No begin, end or other special tokens are added; special strings inside texts count as the library
    counts them. Null and empty texts have 0 tokens. One row per input row; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    vocabulary = vocabulary_text(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = encoder(vocabulary, at_blanks, counts_only=True)
        for batch in ta.balanced(batches, max_bytes=BATCH_BYTES):
            codes, bounds = counter.encode(batch.column(1))
            sums = np.concatenate([[0], np.cumsum(counter.sizes[codes])])
            n_bytes = np.diff(ta.utf8(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(np.diff(sums[bounds]))], names=["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of `limit`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
