"""Suffix arrays against sorted suffixes, and repeated bytes against a search of all 100-byte strings."""

import hashlib
import random

import pytest

from tallyframe.llm.repeats import without_repeats
from tallyframe.llm.suffixes import suffix_array


@pytest.mark.parametrize("seed", range(200))
def test_suffix_array(seed):
    random.seed(seed)
    text = [random.randint(1, random.choice([1, 2, 3, 9])) for _ in range(random.randint(0, 60))] + [0]
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(texts):
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            if part in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_bytes(spark):
    random.seed(1)
    word = lambda: "".join(random.choice("abcdeéß ") for _ in range(7))
    text = lambda n: "".join(word() for _ in range(n))
    a, b, c = text(60), text(15), text(100)
    texts = {
        0: a, 1: None, 2: "", 3: a, 4: text(20) + a[50:300] + text(10), 5: b + "x" + b + b, 6: a[:200] + "!" + a[201:], 7: "z" * 500, 8: "z" * 99, 9: "z" * 100 + "y" * 300,
        10: c[:300] + a[:99] + c[300:], 11: c, 12: c[100:250], 13: "ab" * 200, 14: "xy" + "ab" * 60, 15: b[:-1] + "q" + b, 16: c[200:] + c[:320],
    }
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, a, 1), (3, a, 1)], "doc_id int, text string, start int").repartition(3)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in without_repeats(table).collect()}
    assert got == expected(texts)
    assert without_repeats(table.filter("false")).count() == 0
