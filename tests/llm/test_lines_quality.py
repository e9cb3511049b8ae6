"""Line deduplication and quality rules against plain Python, on small and odd texts made up for the tests."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.line_dedup import PerfectHash, dedup_lines, line_deduplication, without_repeated_lines
from tallyframe.llm.quality import boilerplate, judge, passing_documents, text_statistics

SPACE = " \t\n\x0b\x0c\r"
TEXTS = [
    None, "", "\n", "A shared line here\nown line of one", "\ta SHARED line here \r\nshort\nshort", "short\nshort\n\n", "Ärger über alles\nown",
    "ärger über alles", "Ärger über alles\nÄrger über alles\nx", "a shared line here\n" * 40 + "end", "a b c a b c a b c", "x # $ % & | < > * y",
    "w " * 60, " ".join(f"w{i}" for i in range(60)), "a b a b", "a a a a a", " lead and trail \n\n lead and trail", "a b c", "a\x0bb\x0cc d",
]


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def documents(spark, texts):
    rows = [(i, t, "s", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id int, text string, source string, n_dropped string").repartition(3)


def expected_lines(texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def test_line_dedup(spark):
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in dedup_lines(documents(spark, TEXTS)).collect()}
    assert got == expected_lines(TEXTS)


def test_line_dedup_keeps_other_columns_and_odd_rows(spark):
    rows = [(None, "the same long line", 1), (3, "the same long line", 2), (3, "the same long line", 2), (None, None, None), (None, "another line", 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, places int")
    out = without_repeated_lines(table)
    assert out.columns == table.columns
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(map(repr, [(None, "", 1), *rows[1:]]))
    assert without_repeated_lines(table.filter("false")).count() == 0


def test_line_digests(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["kept_sha256"] for r in line_deduplication(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(x[2].encode()).hexdigest() for i, x in expected_lines(TEXTS).items()}


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_gives_every_key_its_own_place(n):
    h1, h2 = np.random.default_rng(n).integers(0, 1 << 63, (2, n)).astype(np.uint64)
    assert sorted(PerfectHash.build(h1, h2).find(h1, h2)) == list(range(n))


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    at = defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i : i + 3])].append(i)
    covered = {i + j for places in at.values() if len(places) > 1 for i in places for j in range(3)}
    filled = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(covered), failed


def test_text_statistics(spark):
    random = np.random.default_rng(5)
    texts = TEXTS + [" ".join(random.choice(list("abcd"), random.integers(0, 80))) for _ in range(60)]
    got = {r["doc_id"]: tuple(r)[3:] for r in text_statistics(documents(spark, texts)).collect()}
    assert got == {i: expected_statistics(t) for i, t in enumerate(texts)}


def test_documents_of_boilerplate_are_rejected_and_copies_are_not(spark):
    body = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    menu = " ".join(f"menu{j}" for j in range(200))
    texts = [f"{menu}\n{body(i)}" for i in range(25)] + [body(i) for i in range(100, 300)] + [body(99)] * 100 + [None, ""]
    table = documents(spark, texts)
    kept = {r["doc_id"] for r in judge(table).filter("kept").collect()}
    assert kept == set(range(25, 325))
    assert {r["doc_id"] for r in passing_documents(table).collect()} == kept
    assert judge(table.filter("false")).count() == 0
    assert judge(table.withColumn("source", F.lit(None).cast("string"))).filter("kept").count() == 300


def test_boilerplate_lines_are_taken_out_of_kept_documents(spark):
    body = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    texts = [f"Menu\n\n{body(i)}\n menu " for i in range(25)] + [f"{body(i)}\nown {i}" for i in range(100, 120)]
    table = documents(spark, texts)
    out = passing_documents(table)
    assert out.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {i: f"\n{body(i)}" if i < 25 else t for i, t in enumerate(texts)}


def test_rows_without_id_and_repeated_rows_are_judged_by_their_text(spark):
    body = lambda i, n=60: " ".join(f"w{i}x{j}" for j in range(n))
    menu = " ".join(f"menu{j}" for j in range(50))
    rows = [(None, "too short"), (None, body(0)), (7, body(1)), (7, "short"), (None, None)]
    rows += [(i, f"{menu}\n{body(i)}") for i in range(100, 130)] + [(100, f"{menu}\n{body(100)}")] * 3
    # Column names that the rules use themselves.
    table = spark.createDataFrame([(*r, "s", 1, 2, 3) for r in rows], "doc_id int, text string, source string, host int, lines int, copy int")
    out = passing_documents(table).collect()
    assert out[0].asDict().keys() == dict.fromkeys(table.columns).keys()
    assert sorted((str(r["doc_id"]), r["text"]) for r in out) == sorted([("None", body(0)), ("7", body(1)), *[(str(i), body(i)) for i in range(100, 130)], *[("100", body(100))] * 3])
    assert passing_documents(table.filter("false")).count() == 0


def test_boilerplate_equals_plain_counts(spark):
    random = np.random.default_rng(8)
    texts = ["\n".join(f"Line {int(x)} " * int(x % 3 + 1) for x in random.zipf(1.5, random.integers(1, 9)) % 90) for _ in range(400)]
    table = documents(spark, texts)
    holders = {}
    for text in set(texts):
        for line in text.split("\n"):
            holders.setdefault(line.strip().lower(), set()).add(text)
    frequent = {line for line, held in holders.items() if line and len(held) >= 20 and len(held) > 0.05 * len(set(texts))}
    lost = lambda text: sum(len(x.strip()) for x in text.split("\n") if x.strip().lower() in frequent)
    assert frequent
    assert sorted((r["lost"], r["total"]) for r in boilerplate(table).collect()) == sorted((lost(t), len(t)) for t in set(texts) if lost(t))


def test_a_filter_on_shortened_texts_does_not_shorten_them_twice(spark):
    table = spark.createDataFrame([(1, "a line of text\nanother line"), (2, "a line of text")], "doc_id int, text string")
    kept = without_repeated_lines(table).filter("text is null or text != ''")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["doc_id"] for r in kept.collect()] == [1]
