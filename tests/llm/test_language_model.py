"""Katz backoff scores against a plain model with dictionaries."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.llm import language_model

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall((text or "").encode().lower()), "end"]


class Plain:
    def __init__(self, texts):
        self.words, self.after = Counter(), defaultdict(Counter)
        for text in texts:
            last = "begin"
            for t in tokens(text):
                self.words[t] += 1
                self.after[last][t] += 1
                last = t
        self.total = self.words.total() + 0.1 * (len(self.words) + 1)
        by_count = Counter(c for a in self.after.values() for c in a.values())
        self.discount = language_model.discounts([by_count[c] for c in range(1, 7)])

    def single(self, word):
        return (self.words[word] + 0.1) / self.total

    def pair(self, last, word):
        after = self.after.get(last)
        if not after:
            return self.single(word)
        taken = {w: c * (self.discount[c - 1] if c <= 5 else 1) / (after.total() + 1) for w, c in after.items()}
        if word in taken:
            return taken[word]
        return (1 - sum(taken.values())) / (1 - sum(map(self.single, taken))) * self.single(word)


# Invented words, some of them frequent; the odd rows test blanks, repeats and missing ids.
_random = np.random.default_rng(3)
ROWS = [(i, " ".join(f"{'Aé' if i % 2 else 'b'}{int(x)}" for x in _random.zipf(1.4, _random.integers(80)) % 50)) for i in range(250)]
ROWS += [(None, None), (None, "b1 b2"), (400, ""), (401, " \n\t "), (402, "b1\x0bB1  b1\n" * 50), (402, "b1 b2"), *[(403, "b1 b2 b3")] * 4, (404, "new" * 100 + " b1")]


@pytest.mark.parametrize("batch_bytes", [1 << 24, 1500])
def test_scores_equal_plain_model(spark, batch_bytes):
    held_out = [i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in ROWS]
    model = Plain([t for (_, t), h in zip(ROWS, held_out, strict=True) if not h])
    want = []
    for (i, text), held in zip(ROWS, held_out, strict=True):
        found = tokens(text)
        score = sum(math.log10(model.pair(a, b)) for a, b in zip(["begin", *found], found, strict=False))
        want.append((str(i), held, len(found), sum(t in model.words for t in found), model.words.total(), round(sum(math.log10(model.single(t)) for t in found), 6), round(score, 6)))
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, batch int, kind string").repartition(3)
    got = [(str(r[0]), *r[1:5], round(r[5], 6), round(r[6], 6)) for r in language_model.scores(docs, batch_bytes=batch_bytes, range_bytes=2 * batch_bytes).collect()]
    assert Counter(got) == Counter(want)


def test_probabilities_after_each_history_sum_to_one():
    model = Plain([t for _, t in ROWS])
    for history in [*list(model.after)[:30], "never seen"]:
        assert math.isclose(sum(model.pair(history, w) for w in [*model.words, "unknown"]), 1, abs_tol=1e-9)


def test_word_order_helps_on_held_out_documents(spark, sf_small):
    rows = language_model.document_scores(spark, sf_small).filter("held_out").collect()
    assert rows
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_nothing_to_score_or_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.scores(none).count() == 0
    row = language_model.scores(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).first()
    assert row["train_tokens"] == 0 and row["score"] == row["base_score"] == 0


def test_discounts_of_irregular_counts():
    assert all(0 < d < 1 for counts in ([0] * 6, [5, 9, 1, 0, 3, 8], [100, 40, 20, 12, 8, 6]) for d in language_model.discounts(counts))
