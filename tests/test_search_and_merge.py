"""The search index reads little for one word, and merge plans keep their laws."""

from collections import defaultdict

import numpy as np

from tallyframe.operators import search
from tallyframe.plans import files, words
from tests.oracle import assert_same


def test_index_equals_sql(spark, data_root):
    for name in ("sf0.01", "odd"):
        assert_same(words.text_search_index(spark, f"{data_root}/{name}"), f"{data_root}/{name}", words.TEXT_SEARCH_INDEX_SQL)


def test_lookup_opens_one_shelf(spark, tmp_path):
    lines = spark.createDataFrame([(f"/f{i % 20}", i, f"w{i} common word{i % 7}") for i in range(2000)], "file_path string, line_offset long, line string")
    search.write_search_index(search.search_index(lines), str(tmp_path / "index"))
    found = search.look_up(spark, str(tmp_path / "index"), "common")
    assert sorted(r["file_path"] for r in found.collect()) == sorted(f"/f{i}" for i in range(20))
    assert {r["n_files"] for r in found.collect()} == {20} and {r["tf_idf"] for r in found.collect()} == {0.0}
    (scan,) = [line for line in found._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [isnotnull(shelf" in line][-1:]
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,common)]" in scan


def test_words_are_counted_by_more_tasks_than_read_the_lines(spark):
    lines = spark.createDataFrame([("/a", 0, "x y")], "file_path string, line_offset long, line string").repartition(3)
    assert "hashpartitioning(file_path" in (text := search.search_index(lines)._jdf.queryExecution().executedPlan().toString())
    assert ", 24), REPARTITION_BY_NUM" in text


def test_merge_groups_keep_their_laws(spark):
    random = np.random.default_rng(2)
    rows = [(f"/{d}/{i}", f"/{d}", int(n)) for d in range(6) for i, n in enumerate(random.integers(1, [20, 50, 100, 51, 100, 100][d], [3000, 40, 300, 7, 1, 2][d]))]
    rows += [(f"/even/{i}", "/even", 50) for i in range(9)]
    table = spark.createDataFrame(rows, "path string, folder string, length long").repartition(16)
    out = files.merge_groups(table, 100).collect()
    assert sorted((r["path"], r["length"]) for r in out) == sorted((p, n) for p, _, n in rows)
    groups = defaultdict(lambda: defaultdict(int))
    for r in out:
        groups[r["folder"]][r["merge_group"]] += r["length"]
    for sizes in groups.values():
        assert max(sizes.values()) <= 100
        assert len(sizes) <= 1 + sum(sizes.values()) // 50
        assert sorted(sizes) == list(range(len(sizes)))
