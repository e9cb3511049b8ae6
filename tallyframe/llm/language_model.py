"""Score texts with a Katz backoff model of word pairs that the corpus itself trains.

A word's probability after another comes from the Good-Turing discounted count of the pair. What the
discounts free is shared out, by an exactly normalised backoff weight for each history, among the words never seen there, in
proportion to their smoothed single-word probabilities.

Pair counts would be many times the corpus as rows. So documents are dealt into batches, and each batch sends the
sorted hashes of its different words and pairs, packed, to tasks that own a range of hashes. Their
corpus-wide counts come back in the same order, and the batch scores its texts with them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.session import new_output_dir, ship_package
from tallyframe.sources.tables import table_path

#: Counts above this one are not discounted.
RELIABLE = 5
#: Added to every single-word count.
SMOOTHING = 0.1

_BEGIN, _END = np.uint64(1), np.uint64(2)
_PARTS = "kind string, row bigint, doc_id {0}, held_out boolean, history bigint, n bigint, known bigint, lower bigint, words double, pairs double, few array<bigint>"


def _packed(numbers: np.ndarray) -> bytes:
    """Ascending or small numbers in a form that compresses well: the byte planes of 64-bit values."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(planes: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class _Tokens:
    """The words of a batch of texts, each followed by an end and preceded by its history, with their hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        pieces = [ta.word_hashes(*ta.utf8(b.column(0)), ta.NON_SPACE_BYTES) for b in ta.balanced(pa.table({"text": texts}).to_batches())]
        words = np.concatenate([np.zeros(0, np.uint64), *[p[0] for p in pieces]])
        sizes = np.concatenate([np.zeros(0, np.int64), *[np.diff(p[1]) for p in pieces]])
        ends = np.cumsum(sizes)
        pairs = ta.mix(np.insert(words, ends - sizes, _BEGIN) * np.uint64(0x9E3779B97F4A7C15) + np.insert(words, ends, _END))
        self.text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
        # Sorted apart and numbered in 32 bits, words and pairs take half the memory.
        own, word = np.unique(np.insert(words, ends, _END), return_inverse=True)
        other, pair = np.unique(pairs, return_inverse=True)
        keys = np.sort(np.concatenate([own, other]), kind="stable")
        self.keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        self.word, self.pair = (np.searchsorted(self.keys, keys).astype(np.int32)[at] for keys, at in ((own, word), (other, pair)))
        # A word is a history as often as it occurs, and every text has one beginning and one end.
        self.history = np.empty_like(self.word)
        self.history[1:] = self.word[:-1]
        self.history[ends - sizes + np.arange(len(sizes))] = np.searchsorted(self.keys, _END)


def _ask(ranges: int):
    """Send a batch's keys, with their counts in its training texts, to the ranges that own them."""

    def ask(table: pa.Table) -> pa.Table:
        tokens = _Tokens(table["text"])
        trained = ~table["held_out"].to_numpy()[tokens.text]
        counts = np.bincount(np.concatenate([tokens.word[trained], tokens.pair[trained]]), minlength=len(tokens.keys))
        owner = ((tokens.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(owner, np.arange(ranges + 1))
        used = np.flatnonzero(np.diff(cuts))
        rows = [(_packed(np.diff(tokens.keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b])) for a, b in zip(cuts[used], cuts[used + 1], strict=True)]
        return pa.table({"owner": pa.array(used, pa.int32()), "batch": pa.array([table["batch"][0].as_py()] * len(used), pa.int32()), "keys": pa.array([r[0] for r in rows], pa.binary()), "counts": pa.array([r[1] for r in rows], pa.binary())})

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Each batch's keys with their counts in all batches, doubled; the lowest bit marks one batch that reports the key."""
    table = table.sort_by("batch")  # so that a task run again marks the same batches
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in table["keys"]]
    counts = np.concatenate([_unpacked(c) for c in table["counts"]]).astype(np.int64)
    different, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(different), np.int64)
    np.add.at(total, at, counts)
    answers = 2 * total[at]
    trained = np.flatnonzero(counts)
    answers[trained[np.unique(at[trained], return_index=True)[1]]] += 1
    parts = np.split(answers, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"batch": table["batch"], "owner": table["owner"], "answers": pa.array([_packed(p) for p in parts], pa.binary())})


def _sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers by index."""
    out = np.zeros(n, np.int64)
    np.add.at(out, index, values)
    return out


def _score(documents: pa.Table, answers: pa.Table) -> pa.Table:
    """What a batch knows without corpus-wide totals: see _PARTS. Each row is a document, a history, a step back or the batch's words."""
    tokens = _Tokens(documents["text"])
    told = np.concatenate([_unpacked(a) for a in answers.sort_by("owner")["answers"]]).astype(np.int64)
    count, reports = told >> 1, (told & 1).astype(bool)
    n, text = documents.num_rows, tokens.text
    word, pair, history = count[tokens.word], count[tokens.pair], count[tokens.history]
    seen = pair > 0
    log_word = np.log10(word + SMOOTHING)
    few = seen & (pair <= RELIABLE)
    pairs = np.where(seen, np.where(few, 0.0, np.log10(np.maximum(pair, 1))) - np.log10(history + 1.0), log_word)
    rows = (np.int64(documents["batch"][0].as_py()) << 32) + np.arange(n)
    first = {
        "kind": ["document"] * n, "row": rows, "doc_id": documents["doc_id"], "held_out": documents["held_out"], "n": np.bincount(text, minlength=n),
        "known": np.bincount(text[word > 0], minlength=n), "lower": np.bincount(text[~seen], minlength=n),
        "words": np.bincount(text, log_word, n), "pairs": np.bincount(text, pairs, n),
        "few": np.bincount(text[few] * RELIABLE + pair[few] - 1, minlength=n * RELIABLE).reshape(n, RELIABLE).tolist(),
    }
    # Steps back from a history that has a weight, counted for each text and history.
    back = np.flatnonzero(~seen & (history > 0))
    which, times = np.unique(np.stack([text[back], tokens.history[back]]), axis=1, return_counts=True)
    values = tokens.keys.view(np.int64)
    steps = {"kind": ["step"] * len(times), "row": rows[which[0]], "history": values[which[1]], "n": times}
    # Pairs that this batch reports, added up by history.
    _, at = np.unique(np.where(reports[tokens.pair], tokens.pair, -1), return_index=True)
    at = at[reports[tokens.pair[at]]]
    owners, place = np.unique(tokens.history[at], return_inverse=True)
    own = pair[at]
    level = np.minimum(own, RELIABLE + 2) - 1
    histories = {
        "kind": ["history"] * len(owners), "history": values[owners], "n": _sums(place, own, len(owners)), "known": np.bincount(place, minlength=len(owners)),
        "lower": _sums(place, word[at], len(owners)), "few": np.bincount(place * (RELIABLE + 2) + level, minlength=len(owners) * (RELIABLE + 2)).reshape(-1, RELIABLE + 2)[:, : RELIABLE + 1].tolist(),
    }
    single = np.unique(tokens.word)
    single = single[reports[single]]
    corpus = {"kind": ["words"], "n": [int(count[single].sum())], "known": [len(single)]}
    schema = pa.schema([("kind", pa.string()), ("row", pa.int64()), ("doc_id", documents.schema.field("doc_id").type), ("held_out", pa.bool_()), *[(c, pa.int64()) for c in ("history", "n", "known", "lower")], ("words", pa.float64()), ("pairs", pa.float64()), ("few", pa.list_(pa.int64()))])
    parts = []
    for part in (first, steps, histories, corpus):
        size = len(part["kind"])
        columns = [part.get(f.name, pa.nulls(size, f.type)) for f in schema]
        parts.append(pa.table([c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema))
    return pa.concat_tables(parts)


def discounts(pairs_by_count: list[int]) -> list[float]:
    """The Good-Turing discount of the counts 1 to RELIABLE, from how many pairs occur once, twice and so on.

    Where the numbers are too irregular to give a factor between 0 and 1, half an occurrence is taken off.
    """
    n = [0, *pairs_by_count]
    rest = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    out = []
    for c in range(1, RELIABLE + 1):
        factor = ((c + 1) * n[c + 1] / (c * n[c]) - rest) / (1 - rest) if n[c] and rest < 1 else 0.0
        out.append(factor if 0 < factor < 1 else (c - 0.5) / c)
    return out


def _weights(histories: DataFrame, discount: list[float], total: float, words: int, tokens: int) -> DataFrame:
    """(history, weight): log10 of each history's backoff weight.

    One more occurrence than counted is divided among a history's words, so that every history leaves unseen words something.
    """
    sums = histories.groupBy("history").agg(*[F.sum(c).alias(c) for c in ("n", "known", "lower")], *[F.sum(F.col("few")[c]).alias(f"few{c}") for c in range(RELIABLE)])
    freed = sum(((1 - discount[c]) * (c + 1) * F.col(f"few{c}") for c in range(RELIABLE)), F.lit(1.0)) / (F.col("n") + 1)
    unseen = ((F.lit(tokens) - F.col("lower")) + SMOOTHING * (F.lit(words + 1) - F.col("known"))) / total
    return sums.select("history", F.log10(freed / unseen).alias("weight"))


def held_out_tenth(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in ten, by the hash of its id. A null id is kept out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(True))


def scores(documents: DataFrame, held_out: Column | None = None, batch_bytes: int = 6 << 20, range_bytes: int = 12 << 20) -> DataFrame:
    """Log10 probability of every document, under a model trained on those not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are words between white space, A-Z in lower
    case, and one end for each document, so null and empty texts have one token. `base_score` uses single words only. Repeated rows
    count each. `batch_bytes` of text are scored together, and the words and pairs of `range_bytes` are counted together; a task
    needs about 30 times as much memory. If no document is trained on, all probabilities are equal. An empty table gives no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, ranges = size // batch_bytes + 1, size // range_bytes + 1
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int")
    dealt = documents.select(batch.alias("batch"), "doc_id", (held_out_tenth(F.col("doc_id")) if held_out is None else held_out).alias("held_out"), "text")
    asked = dealt.groupBy("batch").applyInArrow(_ask(ranges), "owner int, batch int, keys binary, counts binary")
    answered = asked.groupBy("owner").applyInArrow(_answer, "batch int, owner int, answers binary")
    kind = documents.schema["doc_id"].dataType.simpleString()
    path = new_output_dir(spark, "language-model")
    parts = dealt.groupBy("batch").cogroup(answered.groupBy("batch")).applyInArrow(_score, _PARTS.format(kind))
    parts.write.partitionBy("kind").option("compression", "zstd").parquet(path)
    stored = spark.read.schema(_PARTS.format(kind)).parquet(path)
    histories = stored.filter("kind = 'history'")

    tokens, words = (x or 0 for x in stored.filter("kind = 'words'").agg(F.sum("n"), F.sum("known")).first())
    discount = discounts([x or 0 for x in histories.agg(*[F.sum(F.col("few")[c]) for c in range(RELIABLE + 1)]).first()])
    total = tokens + SMOOTHING * (words + 1)
    steps = stored.filter("kind = 'step'").join(_weights(histories, discount, total, words, tokens), "history")
    steps = steps.groupBy("row").agg(F.sum(F.col("n") * F.col("weight")).alias("steps"))
    discounted = sum((math.log10(discount[c] * (c + 1)) * F.col("few")[c] for c in range(RELIABLE)), F.lit(0.0))
    return stored.filter("kind = 'document'").join(steps, "row", "left").select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n") * math.log10(total)).alias("base_score"),
        (F.col("pairs") + discounted - F.col("lower") * math.log10(total) + F.coalesce("steps", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a model trained on nine tenths of them."""
    return scores(spark.read.parquet(table_path(data_dir, "documents")))
