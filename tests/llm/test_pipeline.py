"""The corpus pipeline on a small corpus made up for the test."""

import numpy as np

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    random = np.random.default_rng(4)
    text = lambda n: " ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(n))
    good, benchmark = [text(200) for _ in range(6)], text(30)
    edited = good[0].split()
    edited[100] = "edited"
    texts = [*good, " ".join(edited), good[1], f"{text(100)} {benchmark} {text(100)}", "too short", None, f"{good[2]}\n{text(150)}"]
    rows = [(i, t, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id int, text string, n_chars int").selectExpr("*", "'s' source").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "n_chars", "source"]
        left[name] = sorted(r["doc_id"] for r in docs.collect())
    assert left == {
        "quality rules": [0, 1, 2, 3, 4, 5, 6, 7, 8, 11], "line dedup": [0, 1, 2, 3, 4, 5, 6, 8, 11],
        "near dedup": [0, 1, 2, 3, 4, 5, 8, 11], "decontamination": [0, 1, 2, 3, 4, 5, 11],
    }
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r["doc_id"] for r in packed.collect()}) == left["decontamination"]
