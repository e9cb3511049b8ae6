"""Importance resampling against a plain computation of every step."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(rows, target, percent, min_words, longest, n_buckets, seed):
    def features(text):
        words = WORD.findall((text or "").encode().lower())
        return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % n_buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    docs = [(doc_id, *features(text)) for doc_id, text in rows]
    s, t = Counter(f for d in docs for f in d[2]), Counter(f for text in target for f in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + n_buckets) / ((s[b] + 1) * (t.total() + n_buckets)))) for b in range(n_buckets)]
    out = []
    for doc_id, words, found in docs:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in found)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words])
    able = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0], r[1]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return Counter((*r[:4], ranks.get(id(r))) for r in out)


# Invented words; the second half of the documents use more of the target's.
_random = np.random.default_rng(5)
ROWS = [(i * 7 % 301, " ".join(f"{'W' if i > 150 else 'v'}{_random.integers(40)}é" for _ in range(_random.integers(60)))) for i in range(300)]
ODD = [(None, None), (900, None), (901, ""), (902, "-- !! "), (None, "w1 " * 40), *[(903, "w1é w2é " * 20)] * 5, (-4, "x" * 5000 + " w1é" * 30)]
TARGET = [" ".join(f"w{i}é" for i in range(30)), None, "one, two"]


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (35, 2), (100, 1), (0, 1), (97, 1)])
def test_sample_equals_plain_computation(spark, percent, longest):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS + ODD], "doc_id long, text string, score string, rank int").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, percent, 20, longest, 500, 9)
    assert Counter(map(tuple, got.collect())) == plain(ROWS + ODD, TARGET, percent, 20, longest, 500, 9)


def test_equal_scores_go_to_smaller_ids(spark):
    scored = spark.createDataFrame([(i, 5 if i % 3 else 9) for i in range(100)] + [(None, 5)], "doc_id long, score long")
    taken = scored.filter(resampling.highest(scored, 50)).collect()
    assert sorted(r.doc_id for r in taken) == sorted([*range(0, 100, 3), *[i for i in range(100) if i % 3][:16]])
    assert scored.filter(resampling.highest(scored, 101)).count() == 101


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).collect()] == [1]
