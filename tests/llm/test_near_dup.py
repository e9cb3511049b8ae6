"""Near-duplicate groups against comparisons of all pairs, on texts made up for the tests."""

import numpy as np
import pytest

from tallyframe.llm.graphs import components
from tallyframe.llm.near_dup import _possible_links, aligned, first_of_each_group, leading, near_duplicates, parities, short_edits


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("seed", range(40))
def test_banded_alignment_equals_the_full_one(seed):
    random = np.random.default_rng(seed)
    a = random.integers(0, 1000 if seed % 2 else 4, random.integers(1, 120)).astype(np.uint64)
    b = np.delete(a, random.integers(0, len(a), seed % 9))
    b = np.insert(b, random.integers(0, len(b) + 1, seed % 7), 7)
    m = longest_common(a.tolist(), b.tolist())
    want = m / (len(a) + len(b) - m) if len(a) + len(b) else 1.0
    assert aligned(a, b) == pytest.approx(want if want >= 0.8 else 0)


@pytest.mark.parametrize("size", range(1, 10))
def test_short_texts_above_the_limit_always_meet(size):
    random = np.random.default_rng(size)
    for _ in range(50):
        a = random.integers(0, 6, size).astype(np.uint64)
        b = np.delete(a, random.integers(0, size)) if random.random() < 0.7 else random.integers(0, 6, size).astype(np.uint64)
        text, edits = short_edits(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        if aligned(a, b) and len(b):
            assert set(edits[text == 0].tolist()) & set(edits[text == 1].tolist())


def test_short_near_duplicates_are_grouped(spark):
    """Texts of eight words, each once more with a ninth: four of five shingles are shared."""
    random = np.random.default_rng(8)
    rows = []
    for i in range(2000):
        text = ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(9)]
        rows += [(2 * i, " ".join(text[:8])), (2 * i + 1, " ".join(text))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.filter("class_id = doc_id - doc_id % 2").count() == 4000


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 41), (50, 51)]
    got = {r["id"]: r["label"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 40: 30, 41: 30, 50: 50, 51: 50}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_varied_copies_equal_those_of_all_pairs(spark):
    """Copies with one to twelve changed stretches, some of them made from other copies, and texts that only share a passage."""
    random = np.random.default_rng(5)
    word = lambda: "".join(random.choice(list("abcdefgh"), 6))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    made = [base]
    for _ in range(150):
        text = list(made[random.integers(0, len(made))] if random.random() < 0.3 else base)
        for at in random.integers(0, len(text), random.integers(1, 12)):
            text[at : at + random.integers(0, 3)] = [word()]
        made.append(text)
    made += [[word() for _ in range(40)] + passage + [word() for _ in range(30)] for _ in range(40)]
    order = random.permutation(len(made)).tolist()
    shingles = [np.array([hash(tuple(made[i][j : j + 5])) & 0xFFFFFFFF for j in range(len(made[i]) - 4)], np.uint64) for i in order]
    group = list(range(len(order)))
    for i in range(len(order)):
        for j in range(i):
            if group[i] != group[j] and aligned(shingles[i], shingles[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, " ".join(made[k])) for i, k in enumerate(order)], "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table).collect()}
    assert len(set(group)) > 45
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("seed", range(60))
def test_texts_that_are_alike_share_a_leading_shingle(seed):
    random = np.random.default_rng(seed)
    hub = random.integers(0, 500 if seed % 2 else 20, 80).astype(np.uint64)
    a = np.insert(np.delete(hub, random.integers(0, 80, seed % 30)), random.integers(0, 40, seed % 20), 1000 + seed)
    b = np.insert(np.delete(a, random.integers(0, len(a), seed % 8)), random.integers(0, 40, seed % 5), 7)
    if aligned(a, b):
        needed = int(np.ceil((len(a) + len(b)) * 0.8 / 1.8 - 1e-9))
        assert np.isin(leading(a, hub)[: len(a) - needed + 1], leading(b, hub)[: len(b) - needed + 1]).any()


@pytest.mark.parametrize("seed", range(20))
def test_parities_differ_in_no_more_bits_than_shingles_are_unpaired(seed):
    random = np.random.default_rng(seed)
    a = random.integers(0, 30 if seed % 2 else 5000, 200).astype(np.uint64)
    b = np.insert(np.delete(a, random.integers(0, 200, seed)), random.integers(0, 150, seed % 7), 9000)
    marks = parities(np.concatenate([a, b]), np.array([0, 0, len(a), len(a) + len(b), len(a) + len(b)]))
    assert not marks[0].any() and not marks[3].any()
    differ = sum(int(x).bit_count() for x in marks[1] ^ marks[2])
    assert differ <= len(a) + len(b) - 2 * longest_common(a.tolist(), b.tolist())


def test_texts_that_share_only_a_leading_shingle_are_not_paired(spark):
    texts = np.random.default_rng(2).integers(1, 1 << 60, (300, 100)).astype(np.uint64)
    texts[:, 0] = 7
    texts[8, :95] = texts[5, :95]
    marks = parities(texts.ravel(), np.arange(301) * 100).view(np.int64).tolist()
    leads = spark.createDataFrame([(0, i, i, True, 100, 0, 7) for i in range(300)], "hub long, id long, label long, apart boolean, size long, place long, shingle long")
    assert [tuple(r) for r in _possible_links(leads, spark.createDataFrame(list(enumerate(marks)), "id long, marks array<long>")).collect()] == [(5, 8)]


def test_groups(spark):
    random = np.random.default_rng(1)
    word = lambda: "".join(random.choice(list("abcdefgh"), 5))
    base = [word() for _ in range(300)]
    changed = lambda words, *at: " ".join("changed" if i in at else w for i, w in enumerate(words))
    other = [word() for _ in range(300)]
    texts = {
        1: changed(base, 10, 20), 2: " ".join(base), 3: changed(base, 200, 250), 4: " ".join(base).upper() + "!",
        5: " ".join(other), 6: " ".join(other[150:] + other[:150]), 7: changed(base, *range(0, 300, 9)), 8: None, 9: "", 10: "...", 11: "two words", 12: "Two, words",
        13: "other words", 14: " ".join(base + other),
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "two words", "x"), (2, texts[2], "x")]
    table = spark.createDataFrame(rows, "doc_id int, text string, size string").repartition(3)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table).collect()}
    # 6 holds the halves of 5 in the other order: all but a few shingles, but no alignment.
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 8, 11: 11, 12: 11, 13: 13, 14: 14}
    kept = first_of_each_group(table)
    assert kept.columns == table.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, [None, 1, 5, 6, 7, 8, 11, 13, 14]))
    assert near_duplicates(table.filter("false")).count() == 0
