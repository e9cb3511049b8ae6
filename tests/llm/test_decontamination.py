"""Benchmark overlap against a direct comparison of all word windows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import benchmark_overlap, clean_documents, contamination


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(documents, items):
    out = {}
    for doc_id, text in documents:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            parts = words(item)
            n = min(10, len(parts))
            windows = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        out[doc_id] = (len(own), len(hit), found)
    return out


def check(spark, documents, items):
    d = spark.createDataFrame(documents, "doc_id int, text string").withColumn("n_words", F.lit("kept")).repartition(3)
    b = spark.createDataFrame(items, "item_id int, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in contamination(d, b).collect()}
    want = expected(documents, items)
    assert got == want
    clean = clean_documents(d, b)
    assert clean.columns == d.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, x in want.items() if not x[1]}


def test_odd_texts(spark):
    item = "One two three four five six seven eight nine ten eleven twelve"
    items = [(1, item), (2, "short Ärger item"), (3, None), (4, "..."), (5, item), (6, "x")]
    documents = [
        (0, None), (1, ""), (2, "- -"), (3, f"before {item.upper()} after"), (4, "one two three four five six seven eight nine"),
        (5, "a short, Ärger; ITEM here short ärger item"), (6, "SHORT ÄRGER ITEM"), (7, "x"), (8, (item + " ") * 500),
        (9, "two three four five six seven eight nine ten eleven"), (10, "x y " * 3),
    ]
    check(spark, documents, items)
    check(spark, documents, [])
    check(spark, [], items)


@pytest.mark.parametrize("seed", range(2))
def test_random_texts(spark, seed):
    random = np.random.default_rng(seed)
    text = lambda n: " ".join(random.choice(["a", "b", "C"], n, p=[0.6, 0.3, 0.1]))
    check(spark, [(i, text(random.integers(0, 60))) for i in range(60)], [(i, text(random.integers(0, 25))) for i in range(12)])


def test_digest_of_items(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d")], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "b c"), (9, "d")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = benchmark_overlap(spark, str(tmp_path)).first()
    assert (row["n_hit"], row["n_items"], row["contaminated"]) == (3, 2, True)
    assert row["items_sha256"] == hashlib.sha256(b"10,9").hexdigest()


def test_clean_rows_without_id_stay(spark):
    item = " ".join(f"item{i}" for i in range(12))
    rows = [(None, f"x {item}"), (None, "clean"), (None, None), (3, item), (3, "clean too"), (4, "")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, row int")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert sorted(str(tuple(r)) for r in clean_documents(table, items).collect()) == sorted(str((*r, 1)) for r in rows if r[1] is None or "item" not in r[1])
    assert clean_documents(table, items.filter("false")).count() == len(rows)
    assert clean_documents(table.filter("false"), items).count() == 0
