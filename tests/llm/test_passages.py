"""Repeated passages in texts made up for the tests, and compact windows against their definition."""

import numpy as np
import pytest

from tallyframe.llm.passages import compact_windows, equal_runs, repeated_passages, shared_passages


@pytest.mark.parametrize("seed", range(10))
def test_compact_windows_are_the_places_that_are_smallest_of_a_stretch(seed):
    random = np.random.default_rng(seed)
    sizes = random.integers(0, 40, 5)
    bound, size = np.concatenate([[0], np.cumsum(sizes)]), 7
    hashes = random.permutation(1000)[: bound[-1]].astype(np.uint64) + np.uint64(1)
    want = []
    for a, b in zip(bound[:-1], bound[1:]):
        for i in range(a, b):
            low, high = i, i
            while low > a and hashes[low - 1] > hashes[i]:
                low -= 1
            while high < b - 1 and hashes[high + 1] > hashes[i]:
                high += 1
            if high - low + 1 >= size:
                want.append((i, low, high))
    assert [tuple(map(int, x)) for x in zip(*compact_windows(hashes, bound, size))] == want


@pytest.mark.parametrize("seed", range(10))
def test_equal_runs_are_all_that_two_sequences_share(seed):
    a, b = (np.random.default_rng([seed, k]).integers(0, 4, 30).astype(np.uint64) for k in (0, 1))
    same = lambda i, j: 0 <= i < len(a) and 0 <= j < len(b) and a[i] == b[j]
    want = set()
    for i in range(len(a)):
        for j in range(len(b)):
            if same(i, j) and not same(i - 1, j - 1):
                want.add((i, j, next(n for n in range(31) if not same(i + n, j + n))))
    assert set(zip(*(x.tolist() for x in equal_runs(a, b)))) == want


def test_a_phrase_that_the_first_text_also_holds_elsewhere_does_not_break_a_passage():
    a, b = np.arange(1000, 1200, dtype=np.uint64), np.arange(5000, 5100, dtype=np.uint64)
    passage = np.arange(51, dtype=np.uint64)
    a = np.concatenate([a[:50], passage[22:28], a[50:], passage, passage[22:28]])
    assert shared_passages(a, np.concatenate([b, passage])) == [(206, 51, 100, 51, 1.0)]
    edited = np.concatenate([passage[:24], b[:5], passage[29:]])
    assert [x[:4] for x in shared_passages(a, np.concatenate([b[5:], edited]))] == [(206, 51, 95, 51)]
    line = np.tile(passage[:10], 3000)
    assert [x[2:4] for x in shared_passages(line, np.concatenate([b, line]))] == [(100, 30000)]


def test_passages(spark):
    random = np.random.default_rng(3)
    words = lambda n: ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(n)]
    shared, long = words(60), words(300)
    edited = long[:150] + ["new"] + long[151:]
    texts = {
        1: words(100) + shared + words(30), 2: words(10) + shared, 3: words(200), 4: shared[:40] + words(100), 5: long, 6: words(20) + edited, 7: shared + words(70), 8: [], 9: words(50) + shared[:30] + ["x"] + shared[30:],
    }
    rows = [(i, " ".join(t), 1) for i, t in texts.items()] + [(10, None, 1), (None, " ".join(long), 1), (2, " ".join(texts[2]), 1)]
    table = spark.createDataFrame(rows, "doc_id int, text string, start int").repartition(3)
    got = {(r["doc_id"], r["first_id"]): (r["start"], r["n_words"], r["first_start"], r["first_n_words"]) for r in repeated_passages(table).collect()}
    assert got == {(2, 1): (10, 60, 100, 60), (6, 5): (20, 300, 0, 300), (7, 1): (0, 60, 100, 60), (9, 1): (50, 61, 100, 60)}
    assert repeated_passages(table.filter("false")).count() == 0


@pytest.mark.parametrize("edited", [False, True])
def test_an_earlier_document_with_part_of_a_passage_does_not_hide_who_shares_all_of_it(spark, edited):
    random = np.random.default_rng(5)
    words = lambda n: ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(n)]  # made up for the test
    rows, want = [], set()
    for i in range(0, 120, 3):
        passage, cut = words(60), random.integers(16)
        copy = passage[:30] + ["new"] + passage[31:] if edited else passage
        texts = words(30) + passage[cut : cut + 45] + words(40), words(20) + passage + words(30), words(40) + copy + words(10)
        rows += [(i + k, " ".join(text)) for k, text in enumerate(texts)]
        want.add((i + 2, i + 1, 40, 60, 20, 60))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.select("doc_id", "first_id", "start", "n_words", "first_start", "first_n_words").collect()} >= want
