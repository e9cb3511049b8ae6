"""Remove every byte that lies in a string of 100 bytes that stands earlier in the corpus too.

The smallest hash of twenty consecutive bytes in a 100-byte string is its anchor. Neighbouring strings with one
anchor form a stretch, and equal strings lie in stretches with equal anchors. Of equal stretches, all but the
earliest go as a whole. Different stretches that share an anchor are cut down to the strings that another one may
hold, by what they share on either side of the anchor, and then sorted by a suffix array, which puts equal strings side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.llm.passages import slide
from tallyframe.llm.suffixes import suffix_array
from tallyframe.session import ship_package
from tallyframe.sources.tables import table_path

LENGTH, GRAM = 100, 20
SPAN = LENGTH - GRAM + 1
STRETCHES_PER_ARRAY = 4000


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, stretch hash, start, number of strings, bytes before the anchor) of all stretches, starts counted over all texts."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    power, inverse = ta.powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)])])
    grams = ta.mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    # Half of each key is the place, so that the leftmost of equal grams is the smallest.
    keys = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    at = (slide(keys, SPAN, np.minimum) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = ta.within(offsets, LENGTH, len(at))
    begins = valid.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~valid[:-1]
    start = np.flatnonzero(begins)
    ends = valid.copy()
    ends[:-1] &= (at[1:] != at[:-1]) | ~valid[1:]
    n = np.flatnonzero(ends) + 1 - start
    whole = (sums[start + n + LENGTH - 1] - sums[start]) * inverse[start]
    lead = at[start] - start
    return grams[at[start]].view(np.int64), ta.mix(whole + (n * 128 + lead).astype(np.uint64)).view(np.int64), start, n, lead


def _stretch_table(documents: DataFrame) -> DataFrame:
    """(anchor, content, known, id, start, n, lead) of every stretch in documents (doc_id, text).

    A stretch that repeats an earlier one of its batch is `known` to go. It needs no comparison with others, so
    its anchor only spreads the rows: however common a passage is, few rows of it meet.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.balanced(batches):
            data, offsets = ta.utf8(batch.column(1))
            anchor, content, start, n, lead = _stretches(data, offsets)
            owner = np.searchsorted(offsets, start, "right") - 1
            ids, places = batch.column(0).to_numpy()[owner], start - offsets[owner]
            order = np.lexsort((places, ids, content))
            known = np.zeros(len(order), bool)
            known[order[1:]] = content[order[1:]] == content[order[:-1]]
            anchor, content = np.where(known, places * 31 + ids, anchor), np.where(known, 0, content)
            columns = [anchor, content, known, ids, places, n.astype(np.int32), lead.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "content", "known", "id", "start", "n", "lead"])

    return documents.mapInArrow(find, "anchor bigint, content bigint, known boolean, id bigint, start bigint, n int, lead int")


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed with each text."""
    for batch in ta.balanced(batches):
        data, offsets = ta.utf8(batch.column(1))
        raw, rows = data.tobytes(), []
        for doc_id, low, parts in zip(batch.column(0).to_pylist(), offsets.tolist(), batch.column(2).to_pylist(), strict=False):
            rows += [(p["anchor"], doc_id, p["start"], p["lead"], raw[low + p["start"] : low + p["start"] + p["n"] + LENGTH - 1]) for p in parts if not p["copied"]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["anchor", "id", "start", "lead", "bytes"])


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of some thousand stretches from batches sorted by anchor; an anchor is never split."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= STRETCHES_PER_ARRAY:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            for edge in range(0, cut, STRETCHES_PER_ARRAY):
                low, high = (int(np.searchsorted(anchors, anchors[min(e, cut)])) for e in (edge, edge + STRETCHES_PER_ARRAY))
                if low < high:
                    yield table.slice(low, high - low)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _shared_reach(anchor: np.ndarray, context: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many leading bytes of its context each stretch shares with another of its anchor, -1 if there is no other.

    `context` has one zero-filled row per stretch, of which `size` bytes count. In sorted order the neighbours share most.
    """
    context[np.arange(context.shape[1]) >= size[:, None]] = 0
    keys = np.concatenate([anchor.astype(">i8").view(np.uint8).reshape(-1, 8), context, size[:, None].astype(np.uint8) + 1], axis=1)
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel())
    a, b = order[:-1], order[1:]
    differ = np.concatenate([context[a] != context[b], np.ones((len(a), 1), bool)], axis=1)
    common = np.where(anchor[a] == anchor[b], np.minimum(differ.argmax(axis=1), np.minimum(size[a], size[b])), -1)
    reach = np.full(len(anchor), -1)
    reach[a] = common
    reach[b] = np.maximum(reach[b], common)
    return reach


def _shared_parts(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The stretches cut down to strings that another may hold: the first of each kind, and the places of its copies."""
    parts, lead = table["bytes"].to_pylist(), table["lead"].to_numpy().astype(np.int64)
    sizes = np.array([len(p) for p in parts])
    flat = np.frombuffer(bytes(SPAN) + b"".join(parts) + bytes(SPAN), np.uint8)
    anchors_at = SPAN + np.cumsum(sizes) - sizes + lead
    around = np.lib.stride_tricks.sliding_window_view(flat, SPAN - 1)
    anchor, right = table["anchor"].to_numpy(), sizes - lead - GRAM
    before = _shared_reach(anchor, around[anchors_at - SPAN + 1][:, ::-1].copy(), lead)
    after = _shared_reach(anchor, around[anchors_at + GRAM].copy(), right)
    low, high = np.maximum(lead - before, 0), np.minimum(sizes - LENGTH, after + lead - SPAN + 1)
    firsts, copies = {}, []
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy() + low
    for i in np.lexsort((starts, ids)).tolist():
        if before[i] >= 0 and low[i] <= high[i]:
            own = (int(anchor[i]), int(lead[i] - low[i]), parts[i][low[i] : high[i] + LENGTH])
            if firsts.setdefault(own, i) != i:
                copies.append(i)
    kept = list(firsts.values())
    first = pa.table({"id": ids[kept], "start": starts[kept], "bytes": pa.array([k[2] for k in firsts], pa.binary())})
    return first, pa.table({"id": ids[copies], "start": starts[copies], "n": (high - low + 1)[copies].astype(np.int32)})


def _find_later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_anchors(batches):
        first, copies = _shared_parts(table)
        yield from copies.to_batches()
        if first.num_rows:
            yield from _later_strings(first).to_batches()


def _later_strings(table: pa.Table) -> pa.Table:
    """The places of all strings in these stretches that another one equals and precedes."""
    parts = table["bytes"].to_pylist()
    sizes = np.array([len(p) + 1 for p in parts])
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8).astype(np.int64) + 2
    text[begin + sizes - 1] = 1
    order = np.array(suffix_array([*text.tolist(), 0]), np.int64)
    owner = np.repeat(np.arange(len(parts)), sizes)
    inside = np.arange(len(text)) - begin[owner]
    usable = np.append(inside + LENGTH < sizes[owner], False)
    order = order[usable[order]]
    ids, places = table["id"].to_numpy()[owner[order]], table["start"].to_numpy()[owner[order]] + inside[order]
    strings = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint16), LENGTH)
    fresh = np.ones(len(order), bool)
    for i in range(1, len(order), 50_000):
        now = order[i : i + 50_000]
        fresh[i : i + len(now)] = (strings[now] != strings[order[i - 1 : i - 1 + len(now)]]).any(axis=1)
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort((places, ids))] = np.arange(len(order))
    heads = np.flatnonzero(fresh)
    first = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(order))))
    # A string may stand in two stretches only at different places, so equal ranks are the earliest itself.
    later = rank > first
    return pa.table({"id": ids[later], "start": places[later], "n": np.ones(later.sum(), np.int32)})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.balanced(batches):
        data, offsets = ta.utf8(batch.column(1))
        rows = []
        for low, high, parts, later in zip(offsets[:-1].tolist(), offsets[1:].tolist(), *(batch.column(c).to_pylist() for c in (2, 3)), strict=True):
            own, edges = data[low:high], np.zeros(high - low + 1, np.int64)
            for p in [p for p in parts or () if p["copied"]] + (later or []):
                edges[p["start"]] += 1
                edges[p["start"] + p["n"] + LENGTH - 1] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = own[~gone].tobytes()
            rows.append((len(own), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in zip(*rows, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256): every document without its repeated bytes.

    A byte goes if it lies in 100 bytes that also start earlier: in a document of smaller doc_id, or further
    left in the same one. Repeats are judged on the texts as given. `kept` holds the remaining bytes, which may cut a character.
    Null and empty texts, and texts of under 100 bytes, lose nothing. Rows without a doc_id, and all but one of rows that share one,
    are left out. doc_id must be an integer.
    """
    ship_package(documents.sparkSession)
    rows = documents.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("text").alias("text"))
    anchors, same = Window.partitionBy("anchor", "known"), Window.partitionBy("anchor", "known", "content").orderBy("id", "start")
    marked = _stretch_table(rows).select(
        "*", (F.min("content").over(anchors) != F.max("content").over(anchors)).alias("varied"), (F.col("known") | (F.row_number().over(same) > 1)).alias("copied")
    ).filter("varied or copied")
    # Both joins read the same shuffled texts and the same shuffled stretches.
    listed = marked.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n", "lead", "copied")).alias("parts"))
    with_parts = rows.join(listed, rows["doc_id"] == listed["id"], "left").select("doc_id", "text", "parts")
    cut = with_parts.filter("parts is not null").mapInArrow(_cut_stretches, "anchor bigint, id bigint, start bigint, lead bigint, bytes binary")
    later = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_find_later, "id bigint, start bigint, n int")
    gone = later.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("later"))
    joined = with_parts.join(gone, with_parts["doc_id"] == gone["id"], "left").select("doc_id", "text", "parts", "later")
    return joined.mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes, those that repeat earlier ones, and a digest of the rest."""
    return without_repeats(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
