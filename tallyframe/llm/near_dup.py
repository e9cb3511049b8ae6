"""Group documents whose texts are nearly the same, by Order MinHash.

A sketch holds the four smallest hashes of a text's five-word shingles, in text order; a repeated
shingle counts anew each time it occurs. Texts that share one of twenty sketches are candidates, and so are short ones
of which one is the other with a shingle left out. Candidates are aligned within a band that is wide enough for every pair above the limit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import textarrays as ta
from tallyframe.llm.graphs import components
from tallyframe.llm.shingles import shingle_pairs, shingled, texts_of, with_texts
from tallyframe.session import shared_dir, ship_package
from tallyframe.sources.tables import table_path

# Texts of similarity 0.8 share a sketch of four with probability 0.41, and none of twenty once in 40,000 cases.
SKETCHES, PICKED = 20, 4
SIMILARITY = 0.8
# Of up to nine shingles, two texts above the limit may leave one unpaired. Such texts would miss all sketches in up to one of 90 cases.
SHORT = 9
REFERENCES = 7
# Words of 64 bits that mark which shingles a text holds an odd number of times. They tell texts of up to a thousand words or so apart.
MARKS = 8
_LAST = np.uint64((1 << 64) - 1)


def _labelled(flat: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Shingle hashes that also depend on how often the shingle has occurred in its text."""
    keys = ta.mix(flat + ta.mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    run = np.flatnonzero(first)
    nth = np.empty(len(flat), np.uint64)
    nth[order] = np.arange(len(flat)) - np.repeat(run, np.diff(np.append(run, len(flat))))
    return flat + nth * np.uint64(0x9E3779B97F4A7C15)


def order_sketches(flat: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """One row of SKETCHES hashes per text; texts without shingles get zeros."""
    sizes = np.diff(bound)
    out = np.zeros((len(sizes), SKETCHES), np.uint64)
    full = sizes > 0
    if not full.any():
        return out
    starts, sizes = bound[:-1][full], sizes[full]
    labelled = _labelled(flat, np.repeat(np.arange(len(sizes)), sizes))
    for i in range(SKETCHES):
        h = (labelled ^ (labelled >> np.uint64(31))) * np.uint64(2 * int(ta.mix(np.array([i + 1], np.uint64))[0] >> np.uint64(2)) + 1)
        h ^= h >> np.uint64(32)
        places, hashes = np.empty((PICKED, len(starts)), np.int64), np.empty((PICKED, len(starts)), np.uint64)
        for j in range(PICKED):
            hashes[j] = np.minimum.reduceat(h, starts)
            at = np.flatnonzero(h == np.repeat(hashes[j], sizes))
            places[j] = at[np.searchsorted(at, starts)]
            h[places[j]] = _LAST
        in_order = np.take_along_axis(hashes, np.argsort(places, axis=0, kind="stable"), axis=0)
        joined = np.full(len(starts), i + 1, np.uint64)
        for hashed in in_order:
            joined = ta.mix(joined * np.uint64(3) + hashed)
        out[full, i] = joined
    return out


def short_edits(flat: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every text of up to SHORT shingles, as it is and with each shingle left out: one hash for equal sequences."""
    sizes, found = np.diff(bound), []
    for n in range(1, SHORT + 1):
        texts = np.flatnonzero(sizes == n)
        own = flat[bound[texts][:, None] + np.arange(n)]
        for kept in (own, *(np.delete(own, i, axis=1) for i in range(n if n > 1 else 0))):
            h = np.zeros(len(texts), np.uint64)
            for column in kept.T:
                h = ta.mix(h * np.uint64(3) + column)
            found.append(np.stack([texts.astype(np.uint64), h]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def parities(flat: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """One row of MARKS words per text, in which every shingle flips one bit.

    What two texts share flips the same bits in both, so they differ in at most as many bits as shingles are not shared.
    """
    out, full = np.zeros((len(bound) - 1, MARKS), np.uint64), np.diff(bound) > 0
    if full.any():
        places = ta.mix(flat) % np.uint64(64 * MARKS)
        bits = np.uint64(1) << (places % np.uint64(64))
        for i in range(MARKS):
            out[full, i] = np.bitwise_xor.reduceat(np.where(places // np.uint64(64) == i, bits, np.uint64(0)), bound[:-1][full])
    return out


def sketch_documents(documents: DataFrame) -> DataFrame:
    """(id, words, size, sketches, marks): a hash of all words, the number of shingles, the sketches of each document, a short one's edits behind them, and its parities."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.balanced(batches):
            words, bound = ta.word_hashes(*ta.utf8(batch.column(1)))
            flat, edges = shingled(words, bound)
            place = np.arange(len(words)) - np.repeat(bound[:-1], np.diff(bound))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(words + ta.mix(place.astype(np.uint64))))])
            whole = (sums[bound[1:]] - sums[bound[:-1]]).view(np.int64)
            sketches = order_sketches(flat, edges)
            text, edits = short_edits(flat, edges)
            ends = np.searchsorted(text, np.arange(len(sketches) + 1))
            values = np.insert(sketches.ravel(), (text.astype(np.int64) + 1) * SKETCHES, edits)
            lists = ta.lists(pa.array(values.view(np.int64)), np.arange(len(sketches) + 1) * SKETCHES + ends)
            marks = ta.lists(pa.array(parities(flat, edges).view(np.int64).ravel()), np.arange(len(sketches) + 1) * MARKS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole), pa.array(np.diff(edges)), lists, marks], names=["id", "words", "size", "sketches", "marks"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketch, "id bigint, words bigint, size bigint, sketches array<bigint>, marks array<bigint>")


def aligned(a: np.ndarray, b: np.ndarray, limit: float = SIMILARITY) -> float:
    """The similarity m / (len(a) + len(b) - m) for the m shingles that a best alignment pairs, or 0 if below the limit.

    A pair at the limit leaves at most `band` shingles unpaired, so no paired shingles lie further apart. The
    alignment keeps one bit per shingle of b in a whole number, of which only the band is in use.
    """
    total = len(a) + len(b)
    band = int(total * (1 - limit) / (1 + limit)) + 1
    if not total:
        return 1.0
    values, counts = np.unique(np.concatenate([np.unique(a), np.unique(b)]), return_counts=True)
    shared = values[counts == 2]
    if min(np.isin(a, shared).sum(), np.isin(b, shared).sum()) * (1 + limit) < limit * total * (1 - 1e-12):
        return 0.0
    places = defaultdict(list)
    for j, x in enumerate(b.tolist()):
        places[x].append(j)
    low, open_, matched = 0, (1 << (2 * band + 1)) - 1, 0  # `open_` holds b's places low .. low + 2 * band
    for i, x in enumerate(a.tolist()):
        if i - band > low:
            matched += not open_ & 1
            open_ = (open_ >> 1) | (1 << (2 * band))
            low += 1
        hits = 0
        for j in places.get(x, ()):
            if 0 <= j - low <= 2 * band:
                hits |= 1 << (j - low)
        if hits:
            hits &= open_
            open_ = ((open_ + hits) | (open_ - hits)) & ((1 << (2 * band + 1)) - 1)
    matched += (2 * band + 1) - open_.bit_count()
    similarity = matched / (total - matched)
    return similarity if similarity >= limit - 1e-12 else 0.0


def _verify(pairs: DataFrame) -> DataFrame:
    """(a, b, alike) for pairs with their texts."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles in shingle_pairs(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([aligned(*x) > 0 for x in shingles], pa.bool_())], names=["a", "b", "alike"])

    return pairs.mapInArrow(check, "a bigint, b bigint, alike boolean")


def leading(text: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The first fifth of a text's shingles, in an order that puts those that `reference` holds least often first.

    Two texts ordered by one reference that are alike share a shingle among their first ones: if m must be shared,
    then among the first size - m + 1 of each.
    """
    own = _labelled(text, np.zeros(len(text)))
    values, counts = np.unique(reference, return_counts=True)
    near = np.minimum(np.searchsorted(values, text), len(values) - 1)
    held = np.where(values[near] == text, counts[near], 0)
    return own[np.lexsort((own, held))][: int(len(own) * (1 - SIMILARITY) + 1e-9) + 1]


def _references(wanted: DataFrame, labels: DataFrame, alike: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, text) per wanted group: the texts of the few members that most others are like, joined.

    What most of a group's texts share stands in most of these too, even if each has changes of its own.
    """
    degrees = alike.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    ranked = labels.join(wanted, "label", "left_semi").join(degrees, "id")
    best = ranked.withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy(F.desc("degree"), "id"))).filter(F.col("nth") <= REFERENCES).select("label", "id")
    alone = wanted.join(labels, "label", "left_anti").select("label", F.col("label").alias("id"))
    return best.union(alone).join(texts, "id").groupBy(F.col("label").alias("id")).agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))


def _leading_shingles(pairs: DataFrame) -> DataFrame:
    """(hub, id, label, apart, size, place, shingle) for pairs of a hub's group and a text, with the group's reference and the text."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles in shingle_pairs(batches):
            first = [leading(text, reference) for reference, text in shingles]
            counts = np.array([len(x) for x in first])
            row = np.repeat(np.arange(len(first)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            size = np.array([len(text) for _, text in shingles])[row]
            kept = [batch.column(c).take(pa.array(row)) for c in (0, 1, 4, 5)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(size), pa.array(place), pa.array(np.concatenate(first).view(np.int64))], names=["hub", "id", "label", "apart", "size", "place", "shingle"])

    return pairs.mapInArrow(order, "hub bigint, id bigint, label bigint, apart boolean, size bigint, place bigint, shingle bigint")


def _possible_links(leads: DataFrame, marks: DataFrame) -> DataFrame:
    """(a, b): texts of different groups with one reference that share a leading shingle, as all that are alike do.

    One of the two is always outside the hub's own group. Texts that only share what most of that group has do not meet,
    nor do those whose `marks` (id, marks) differ in more bits than two texts above the limit have shingles unpaired.
    """
    groups = leads.groupBy("hub", "shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("apart").alias("any_apart"))
    leads = leads.join(groups.filter("low < high and any_apart"), ["hub", "shingle"], "left_semi").join(marks, "id")
    x, y = leads.alias("x"), leads.alias("y")
    both = F.col("x.size") + F.col("y.size")
    shared = F.ceil(both * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    reach = (F.col("x.place") <= F.col("x.size") - shared) & (F.col("y.place") <= F.col("y.size") - shared)
    same = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle"))
    other = (F.col("x.id") < F.col("y.id")) & (F.col("x.label") != F.col("y.label")) & (F.col("x.apart") | F.col("y.apart"))
    differ = sum(F.bit_count(F.col("x.marks")[i].bitwiseXOR(F.col("y.marks")[i])) for i in range(MARKS))
    met = x.join(y, same & other & reach & (differ <= both - 2 * shared))
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links): every document with the smallest doc_id of its group of near duplicates.

    Two texts are linked if an alignment pairs at least 0.8 of their five-word shingles (paired, of all
    different places); a group holds everything that links connect. Texts with equal words are one text and always in
    one group, null, empty and wordless texts included. In each set of candidates all texts are compared with
    the first and with the one that most others are like; texts of groups still apart are then compared if they share
    a shingle that every link between them would need, so no two groups that a link between candidates would join stay apart.
    `n_links` counts the links that were needed, 0 for a text alone. Rows that share a doc_id are reported once; rows without one have
    no group and are left out. doc_id must be an integer.
    """
    ship_package(documents.sparkSession)
    shared_dir(documents.sparkSession)
    documents = documents.filter("doc_id is not null")
    sketched = sketch_documents(documents).checkpoint()
    texts = sketched.groupBy("words", "size").agg(F.min(F.struct("id", "sketches")).alias("first"))
    members = texts.filter("size > 0").select("first.id", "size", F.posexplode("first.sketches").alias("nth", "sketch")).withColumn("nth", F.least("nth", F.lit(SKETCHES)))
    sets = members.groupBy("nth", "sketch").agg(F.min(F.struct("id", "size")).alias("centre"), F.count("*").alias("n")).filter("n > 1")
    members = members.join(sets, ["nth", "sketch"]).select("nth", "sketch", "id", "size", F.col("centre.id").alias("centre"), F.col("centre.size").alias("centre_size")).checkpoint()
    close = lambda a, b: F.least(a, b) >= SIMILARITY * F.greatest(a, b)
    spokes = members.filter(F.col("id") > F.col("centre"))
    pairs = spokes.filter(close(F.col("size"), F.col("centre_size"))).select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    held = texts_of(documents, members.select("id").distinct()).checkpoint()
    tested = _verify(with_texts(pairs, held)).checkpoint()
    alike = tested.filter("alike").select(F.col("a").alias("centre"), F.col("b").alias("id"))
    # Texts unlike the first are tried on the member of the set that most others are like.
    degrees = alike.select(F.explode(F.array("centre", "id")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    best = F.max(F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), (-F.col("id")).alias("minus_id"), "size"))
    hubs = members.join(degrees, "id", "left").groupBy("nth", "sketch").agg(best.alias("hub")).select("nth", "sketch", (-F.col("hub.minus_id")).alias("hub"), F.col("hub.size").alias("hub_size")).checkpoint()
    second = spokes.join(alike, ["centre", "id"], "left_anti").select("nth", "sketch", "id", "size").join(hubs, ["nth", "sketch"])
    second = second.filter((F.col("id") != F.col("hub")) & close(F.col("size"), F.col("hub_size"))).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    tested = tested.union(_verify(with_texts(second.join(tested, ["a", "b"], "left_anti"), held)).checkpoint())
    # Sets that still hold several groups are searched for links between them.
    labels = components(tested.filter("alike"))
    grouped = members.join(labels, "id", "left").select("nth", "sketch", "id", F.coalesce("label", "id").alias("label"))
    mixed = grouped.groupBy("nth", "sketch").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").join(hubs, ["nth", "sketch"])
    hub_labels = labels.select(F.col("id").alias("hub"), F.col("label").alias("hub_label"))
    mixed = mixed.join(hub_labels, "hub", "left").select("nth", "sketch", F.coalesce("hub_label", "hub").alias("a")).checkpoint()
    around = grouped.join(mixed, ["nth", "sketch"]).select("a", F.col("id").alias("b"), "label").distinct().withColumn("apart", F.col("label") != F.col("a"))
    references = _references(mixed.select(F.col("a").alias("label")).distinct(), labels, tested.filter("alike"), held)
    marks = sketched.select("id", "marks").dropDuplicates(["id"])
    rest = _possible_links(_leading_shingles(with_texts(around, held, references)).checkpoint(), marks).join(tested, ["a", "b"], "left_anti")
    links = tested.union(_verify(with_texts(rest, held))).filter("alike").select("a", "b").checkpoint()
    labels = components(links).select(F.col("id").alias("first_id"), "label")
    counts = links.select(F.explode(F.array("a", "b")).alias("first_id")).groupBy("first_id").agg(F.count("*").alias("n_links"))
    groups = texts.select("words", "size", F.col("first.id").alias("first_id")).join(labels, "first_id", "left").join(counts, "first_id", "left")
    found = sketched.select("id", "words", "size").join(groups, ["words", "size"])
    per_row = found.select(F.col("id").alias("doc_id"), F.coalesce("label", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return per_row.dropDuplicates(["doc_id"])


def first_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller doc_id, unchanged; rows without a doc_id stay."""
    later = near_duplicates(documents).filter("class_id < doc_id").select(F.col("doc_id").alias("later_id"))
    return documents.join(later, documents["doc_id"] == later["later_id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
