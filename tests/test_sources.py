"""Source helpers: sorted files, text round trips, table globs."""

import os
import tempfile

from tallyframe.sources import text as X
from tallyframe.streaming.common import table_glob


def test_single_file_is_sorted_whatever_the_partitions(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tallyframe-src-"), "kv")
    df = spark.range(5000).selectExpr("cast(id * 7919 % 5000 as string) word", "id cnt").repartition(13)
    X.write_sorted_key_values(df, "word", "cnt", out)
    (part,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, part), encoding="utf-8") as file:
        words = [line.split("\t")[0] for line in file]
    assert words == sorted(map(str, range(5000)))


def test_the_task_that_writes_a_single_file_sorts_nothing(spark):
    rows = X.in_one_partition(spark.range(5000).repartition(7).orderBy("id"))
    assert rows.rdd.getNumPartitions() == 1
    assert [r.id for r in rows.collect()] == list(range(5000))
    assert "Sort" not in rows._jdf.queryExecution().executedPlan().toString()


def test_keys_with_tabs_and_carriage_returns_round_trip(spark):
    # Made-up words: one holds a tab, one ends in a carriage return.
    out = os.path.join(tempfile.mkdtemp(prefix="tallyframe-src-"), "kv")
    df = spark.createDataFrame([("a\tb", 1), ("c\r", 2), ("", 3)], "word string, cnt long")
    X.write_sorted_key_values(df, "word", "cnt", out)
    back = sorted((r.key, r.value) for r in X.read_key_values(spark, out).collect())
    assert back == [("", 3), ("a\tb", 1), ("c\r", 2)]


def test_lines_keep_stray_carriage_returns(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tallyframe-src-"), "lines")
    df = spark.createDataFrame([("x\r",), ("y",), ("",)], "line string")
    X.write_lines(df, out)
    assert sorted(r.line for r in X.read_lines(spark, out).collect()) == sorted(["x\r", "y", ""])


def test_table_glob_matches_the_table(spark, sf_small):
    glob = table_glob(sf_small, "znode_events")
    assert spark.read.parquet(glob).count() == spark.read.parquet(f"{sf_small}/znode_events.parquet").count()
