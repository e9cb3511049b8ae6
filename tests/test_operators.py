"""Operators on small inputs the tests build, including edge cases."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.text import register_value_length, split_words, utf16_length
from tallyframe.operators import aggregate as A
from tallyframe.operators import combine as J
from tallyframe.operators import ordering as O
from tallyframe.operators import rows as R
from tallyframe.operators.mapreduce import map_reduce
from tallyframe.operators.words import first_letter_bucket, heavy_hitters, word_counts
from tallyframe.plans.words import run_word_count_job, sum_reducer, word_mapper
from tallyframe.sources import text as X
from tallyframe.sources.files import from_collection, list_files, usage_by_directory

TEXT_TXT = "the barge left at dawn\nno barge came back\nthe river rose"
WORD_TXT = "moss fern\nfern\nreed moss fern willow\n4 willow trees, 1 fern"
GOLDEN = b"at\t1\nback\t1\nbarge\t2\ncame\t1\ndawn\t1\nleft\t1\nno\t1\nriver\t1\nrose\t1\nthe\t2\n"


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="tallyframe-op-")


@pytest.fixture
def tree(tmp):
    root = os.path.join(tmp, "root")
    os.makedirs(os.path.join(root, "sub"))
    with open(os.path.join(root, "a.txt"), "w") as f:
        f.write(TEXT_TXT)
    with open(os.path.join(root, "sub", "b.txt"), "w") as f:
        f.write(WORD_TXT)
    return root


def ints(spark, values, name="value"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.LongType())]))


def col_values(df, name="value"):
    return [r[name] for r in df.collect()]


# --- text --------------------------------------------------------------------

def test_split_follows_java_rules(spark):
    lines = ["a  b ", " a", "", "  ", "a\tb", "x \r", "é 😀 y"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r[0] for r in df.select(split_words("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], ["x", "\r"], ["é", "😀", "y"]]


def test_word_count_job_writes_golden_bytes(spark, tmp):
    lines = spark.createDataFrame(
        [("/f", i, l) for i, l in enumerate(TEXT_TXT.split("\n"))], "file_path string, line_offset long, line string"
    )
    src = f"{tmp}/lines"
    lines.write.parquet(src)
    out = f"{tmp}/counts"
    run_word_count_job(spark, src, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), "rb") as f:
        assert f.read() == GOLDEN
    with pytest.raises(Exception):
        run_word_count_job(spark, src, out)
    with pytest.raises(ValueError):
        run_word_count_job(spark, src, "")


def test_word_counts_of_word_txt(spark):
    lines = spark.createDataFrame([(l,) for l in WORD_TXT.split("\n")], "line string")
    got = {r.word: r.cnt for r in word_counts(lines).collect()}
    assert got == {"fern": 4, "moss": 2, "willow": 2, "reed": 1, "4": 1, "trees,": 1, "1": 1}


def test_map_reduce_matches_word_count(spark):
    lines = spark.createDataFrame(
        [(i, l) for i, l in enumerate(WORD_TXT.split("\n") + ["", "  ", " lead", "trail  "])], "line_offset long, line string"
    )
    got = {r.key: r.value for r in map_reduce(lines, word_mapper, sum_reducer, ["line_offset", "line"]).collect()}
    want = {r.word: r.cnt for r in word_counts(lines).collect()}
    assert got == want
    plain = map_reduce(lines, word_mapper, sum_reducer, ["line_offset", "line"], combiner=sum_reducer)
    assert {r.key: r.value for r in plain.collect()} == want
    count = map_reduce(lines, word_mapper, lambda key, values: sum(1 for _ in values), ["line_offset", "line"])
    assert {r.key: r.value for r in count.collect()} == want


def test_offsets_and_whole_files(spark, tree, tmp):
    got = X.read_lines_with_offsets(spark, f"{tree}/a.txt").orderBy("byte_offset").collect()
    assert [r.byte_offset for r in got] == [0, 23, 42]
    odd = os.path.join(tmp, "odd.txt")
    with open(odd, "wb") as f:
        f.write("é y\r\nz\n".encode("utf-8"))
    got = X.read_lines_with_offsets(spark, odd).orderBy("byte_offset").collect()
    assert [(r.byte_offset, r.line) for r in got] == [(0, "é y"), (6, "z")]
    whole = X.read_whole_files(spark, tree).collect()
    assert len(whole) == 1 and whole[0].content == TEXT_TXT


def test_file_listing_and_usage(spark, tree):
    files = list_files(spark, tree)
    sizes = {r.name: r.length for r in files.collect()}
    assert sizes == {"a.txt": 56, "b.txt": 59}
    usage = {r.dir: (r.n_files, r.bytes) for r in usage_by_directory(files, tree).collect()}
    top = list_files(spark, tree).first().path.rsplit("/", 1)[0]
    assert usage[top.rsplit("/sub", 1)[0]] == (2, 115) or usage[top] == (2, 115)
    sub = [d for d in usage if d.endswith("/root/sub")][0]
    assert usage[sub] == (1, 59)


def test_copy_then_append(spark, tree, tmp):
    from tallyframe.plans.files import copy_dataset

    target = f"{tmp}/copy"
    copy_dataset(X.read_lines(spark, f"{tree}/a.txt"), target, fmt="parquet")
    assert spark.read.parquet(target).count() == 3
    copy_dataset(X.read_lines(spark, f"{tree}/sub/b.txt"), target, mode="append", fmt="parquet")
    assert spark.read.parquet(target).count() == 7


def test_text_sink_does_not_quote(spark, tmp):
    # Made-up keys: an empty word and one holding a quote.
    df = spark.createDataFrame([("", 1), ('a"b', 2)], "word string, cnt long")
    out = f"{tmp}/kv"
    X.write_sorted_key_values(df, "word", "cnt", out)
    part = [p for p in os.listdir(out) if p.startswith("part-")][0]
    with open(os.path.join(out, part), "rb") as f:
        assert f.read() == b'\t1\na"b\t2\n'
    back = X.read_key_values(spark, out).collect()
    assert sorted((r.key, r.value) for r in back) == [("", 1), ('a"b', 2)]


def test_utf16_length(spark):
    df = spark.createDataFrame([(None,), ("",), ("abc",), ("大数据",), ("a😀",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [0, 0, 3, 3, 3]
    nums = spark.createDataFrame([(12345, True)], "n int, b boolean")
    assert nums.select(utf16_length("n"), utf16_length("b")).first() == (5, 4)
    from tallyframe.functions.text import value_length

    arrays = spark.createDataFrame([([1, 2],)], "a array<int>")
    with pytest.raises(TypeError):
        value_length(arrays, "a")
    assert nums.select(value_length(nums, "n")).first()[0] == 5
    register_value_length(spark)
    assert spark.sql("SELECT value_length('a😀'), value_length(NULL), value_length(12345)").first() == (3, 0, 5)


# --- rows, aggregates, joins, sets -------------------------------------------------------

def test_row_operators(spark):
    df = ints(spark, [1, 2, 3, 4])
    doubled = R.map_rows(df, {"value": F.when(F.col("value") % 2 != 0, F.col("value")).otherwise(F.col("value") * 2)})
    assert sorted(col_values(doubled)) == [1, 3, 4, 8]
    assert sorted(col_values(R.filter_rows(ints(spark, [1, 2, 4, 5, 7, 10]), F.col("value") % 2 == 0))) == [2, 4, 10]
    lines = spark.createDataFrame([("a b c",), ("a a d",), ("b c d",)], "line string")
    assert sorted(col_values(R.flat_map(lines, split_words("line")))) == sorted("abcaadbcd")

    def plus_one(batches):
        for b in batches:
            yield b.assign(value=b["value"] + 1)

    kv = spark.createDataFrame([(k, 1) for k in ["ash", "kelp", "ivy", "larch", "thyme", "sorrel"]], "key string, value long")
    assert set(col_values(R.map_partitions(kv.repartition(3), plus_one, "key string, value long"))) == {2}


def test_keyed_aggregates(spark):
    kv = spark.createDataFrame([("a", 1), ("a", 3), ("c", 2), ("b", 1), ("c", 1)], "key string, value long")
    assert {r.key: r.value for r in A.reduce_by_key(kv, "key", "value").collect()} == {"a": 4, "b": 1, "c": 3}
    assert {r.key: r.n for r in A.count_by_key(kv, "key").collect()} == {"a": 2, "b": 1, "c": 2}
    per = A.aggregate_by_key(kv, "key", F.col("value") % 2, F.max("value"), "sum")
    assert {r.key: r.value for r in per.collect()} == {"a": 3, "b": 1, "c": 3}
    mean = A.combine_by_key(
        kv, "key", {"s": F.col("value"), "n": F.lit(1)}, {"s": F.sum("s"), "n": F.sum("n")}, {"mean": F.col("s") / F.col("n")}
    )
    assert {r.key: r.mean for r in mean.collect()} == {"a": 2.0, "b": 1.0, "c": 1.5}
    pairs = spark.createDataFrame([("a", 1), ("a", 4), ("b", 2), ("a", 3), ("b", 5), ("b", 6)], "key string, value long")
    grouped = {r.key: r.values for r in A.group_values(pairs, "key", "value", ["value"]).collect()}
    assert grouped == {"a": [1, 3, 4], "b": [2, 5, 6]}
    with_null = spark.createDataFrame([("k", 1), ("k", None)], "key string, value long")
    assert [len(r.values) for r in A.group_values(with_null, "key", "value", ["value"]).collect()] == [2]


def test_whole_dataset_aggregates(spark):
    nine = ints(spark, list(range(1, 10)))
    assert A.reduce_all(ints(spark, [1, 2, 3, 4, 5]), "value").first()[0] == 15
    assert A.fold_sum(nine, "value", 10, 3).first()[0] == 85
    assert A.fold_sum(ints(spark, []), "value", 10, 3).first()[0] == 40
    assert A.count_rows(nine).first()[0] == 9
    assert sorted(col_values(A.distinct_rows(ints(spark, [1, 2, 3, 2, 5, 2])))) == [1, 2, 3, 5]
    assert A.reduce_all(ints(spark, [2147483647, 1]), "value").first()[0] == 2147483648
    assert A.reduce_all(ints(spark, []), "value").first()[0] is None


def test_joins_match_nulls(spark):
    info = spark.createDataFrame([(101, "saber"), (102, "arh"), (103, "lan")], "key int, info string")
    servlet = spark.createDataFrame([(101, "daimao"), (102, "byq"), (104, "gongling")], "key int, servlet string")
    inner = sorted(tuple(r) for r in J.join_inner(servlet, info, ["key"]).collect())
    assert inner == [(101, "daimao", "saber"), (102, "byq", "arh")]
    left = sorted(tuple(r) for r in J.join_left(info, servlet, ["key"]).collect())
    assert left == [(101, "saber", "daimao"), (102, "arh", "byq"), (103, "lan", None)]
    right = sorted(tuple(r) for r in J.join_right(info, servlet, ["key"]).collect())
    assert right == [(101, "saber", "daimao"), (102, "arh", "byq"), (104, None, "gongling")]
    a = spark.createDataFrame([(None, 1)], "key int, x int")
    b = spark.createDataFrame([(None, 2)], "key int, y int")
    assert J.join_inner(a, b, ["key"]).count() == 1
    assert J.join_inner(a, b, ["key"], null_safe=False).count() == 0


def test_set_operations(spark):
    a, b = ints(spark, [1, 2, 3, 4]), ints(spark, [3, 4, 7, 8])
    assert sorted(col_values(J.union_all(a, b))) == [1, 2, 3, 3, 4, 4, 7, 8]
    assert sorted(col_values(J.intersect_rows(a, b))) == [3, 4]
    assert sorted(col_values(J.subtract_rows(a, b))) == [1, 2]
    left = ints(spark, [1, 1, 2, 3, 3, None])
    right = ints(spark, [3, None])
    assert sorted(col_values(J.subtract_rows(left, right))) == [1, 1, 2]


# --- order, slices, placement, sampling ---------------------------------------------------

def test_sorts_and_top_k(spark):
    kv = spark.createDataFrame(
        [("w", 2), ("h", 5), ("k", 9), ("m", 3), ("a", 7), ("p", 4), ("q", 1), ("n", 8), ("y", 6)], "key string, value long"
    )
    by_value = O.sort_with_positions(kv, [F.col("value").asc(), F.col("key").asc()]).orderBy("pos")
    assert [r.key for r in by_value.collect()] == list("qwmphyank")
    by_key = O.sort_into(kv, [F.col("key").desc()], 4)
    parts = by_key.withColumn("p", F.spark_partition_id()).collect()
    assert [r.key for r in sorted(parts, key=lambda r: (r.p,))] == list("ywqpnmkha")
    nine = ints(spark, list(range(1, 10)))
    assert [r.value for r in O.top_n(nine, [F.col("value").desc()], 3).orderBy("rank").collect()] == [9, 8, 7]
    assert [r.value for r in O.take_ordered(nine, [F.col("value").asc()], 3).orderBy("pos").collect()] == [1, 2, 3]
    assert O.first_row(nine, [F.col("value").asc()]).first().value == 1
    assert O.first_row(ints(spark, []), [F.col("value").asc()]).count() == 0


def test_slices_and_glom(spark):
    df = spark.createDataFrame([(p, v) for p, v in enumerate([1, 3, 4, 2, 6, 5])], "p long, value long")
    sliced = O.with_slices(df, [F.col("p").asc()], 3)
    got = O.glom(sliced, "slice", 3, "value", "pos").orderBy("slice").collect()
    assert [r["values"] for r in got] == [[1, 3], [4, 2], [6, 5]]
    five = O.with_slices(ints(spark, [1, 2, 3, 4, 5]), [F.col("value").asc()], 2)
    assert [r.slice for r in five.orderBy("pos").collect()] == [0, 0, 1, 1, 1]
    empty = O.glom(O.with_slices(ints(spark, [7]), [F.col("value").asc()], 3), "slice", 3, "value", "pos")
    assert [r.n_rows for r in empty.orderBy("slice").collect()] == [0, 0, 1]
    coll = from_collection(spark, [1, 2, 3, 4], 4).collect()
    assert [r.slice for r in coll] == [0, 1, 2, 3]


def test_partition_by_rule(spark):
    words = spark.createDataFrame([(w,) for w in ["ash", "kelp", "ivy", "larch", "thyme", "sorrel", "Zed", "", None]], "w string")
    placed = O.partition_by_rule(words.withColumn("part", first_letter_bucket("w")), F.col("part"), 3)
    rows = placed.withColumn("pid", F.spark_partition_id()).collect()
    assert all(r.pid == r.part for r in rows)
    by_part = {}
    for r in rows:
        by_part.setdefault(r.part, set()).add(r.w)
    assert by_part == {0: {"ash", "ivy"}, 1: {"kelp", "larch"}, 2: {"thyme", "sorrel", "Zed", "", None}}


def test_sampling(spark):
    seven = ints(spark, list(range(1, 8)))
    sample = col_values(O.sample_fraction(seven, "value", 0.5))
    assert len(sample) == len(set(sample)) and set(sample) <= set(range(1, 8))
    assert col_values(O.sample_fraction(seven.repartition(3), "value", 0.5)) == sorted(sample) or sorted(
        col_values(O.sample_fraction(seven.repartition(3), "value", 0.5))
    ) == sorted(sample)
    nine = ints(spark, list(range(1, 10)))
    drawn = O.take_sample_with_replacement(spark, nine, [F.col("value").asc()], 4)
    assert drawn.count() == 4 and set(col_values(drawn)) <= set(range(1, 10))
    assert O.take_sample_with_replacement(spark, nine, [F.col("value").asc()], 20).count() == 20
    assert O.take_sample(nine, "value", 20).count() == 9


def test_heavy_hitters_bounds(spark):
    # Made-up token stream with a known frequency profile.
    words = [f"w{i}" for i in range(20) for _ in range(200 - 9 * i)] + [f"rare{i}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    n = len(words)
    got = {r.word: r.est_cnt for r in heavy_hitters(df, support=0.01, error=0.002).collect()}
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.008 * n - 1e-9
        assert exact[w] - 0.002 * n <= est <= exact[w]


def test_word_count_command_needs_both_locations():
    from tallyframe.plans.words import main

    assert main([]) == 2
    assert main(["only-input"]) == 2


def test_python_workers_import_the_package_from_any_folder(tmp):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from tallyframe.session import local_session
from tallyframe.operators.mapreduce import map_reduce
from tallyframe.plans.words import word_mapper, sum_reducer
spark = local_session(cores="2", shuffle_partitions=2)
lines = spark.createDataFrame([(0, "a b a"), (6, "b")], "line_offset long, line string")
got = dict((r.key, r.value) for r in map_reduce(lines, word_mapper, sum_reducer, ["line_offset", "line"]).collect())
assert got == {{"a": 2, "b": 2}}, got
print("ok")
"""
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("ok"), done.stderr[-2000:]


@pytest.mark.parametrize("include_current,parts", [(False, 6), (True, 6), (False, None)])
def test_running_scan_matches_windows_with_a_hot_key(spark, include_current, parts):
    import random

    from pyspark.sql import Window

    from tallyframe.operators.scans import running

    rng = random.Random(1)
    rows = [
        ("hot" if rng.random() < 0.4 else None if i % 5 == 0 else f"k{rng.randint(0, 30)}", i, rng.choice([None, rng.randint(0, 1000)]))
        for i in range(5000)
    ]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    specs = {
        "mx": ("max", F.col("v")),
        "mn": ("min", F.col("v")),
        "sm": ("sum", F.col("v")),
        "ls": ("last", F.col("v")),
    }
    got = running(df, ["k"], [F.col("t")], specs, include_current=include_current, num_partitions=parts)
    hot_parts = got.where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    want = df.select(
        "k", "t", "v",
        F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"),
        F.sum("v").over(w).alias("sm"), F.last("v", True).over(w).alias("ls"),
    )
    cols = ["k", "t", "v", "mx", "mn", "sm", "ls"]
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.collect()))
    assert parts is None or hot_parts > 1
    glob = running(df, [], [F.col("t")], {"mx": ("max", F.col("v"))}, num_partitions=parts)
    w2 = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    if not include_current:
        expect = sorted(tuple(r) for r in df.select("t", F.max("v").over(w2).alias("mx")).collect())
        assert sorted(tuple(r) for r in glob.select("t", "mx").collect()) == expect


@pytest.mark.parametrize("parts", [6, None])
def test_running_scan_finds_values_of_finer_keys_in_the_same_pass(spark, parts):
    from pyspark.sql import Window

    from tallyframe.operators.scans import running

    rows = [("hot" if i % 3 else None if i % 2 else f"k{i % 40}", None if i % 7 == 0 else i % 5, i, None if i % 4 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, part_of_k long, t long, v long")
    specs = {"of_key": ("last", F.col("v")), "of_part": ("last", F.col("v"), ["part_of_k"]), "sum_of_part": ("sum", F.col("v"), ["part_of_k"])}
    got = running(df, ["k"], [F.col("t")], specs, num_partitions=parts)
    key, part = (Window.partitionBy(*c).orderBy("t").rowsBetween(Window.unboundedPreceding, -1) for c in (["k"], ["k", "part_of_k"]))
    want = df.select("*", F.last("v", True).over(key).alias("of_key"), F.last("v", True).over(part).alias("of_part"), F.sum("v").over(part).alias("sum_of_part"))
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_positions_are_dense_and_ordered(spark):
    from tallyframe.operators.positions import with_positions

    df = spark.createDataFrame([(i % 7, i) for i in range(3000)], "g long, id long").repartition(5)
    got = with_positions(df, [F.col("g").desc(), F.col("id").asc()]).collect()
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(3000))
    assert [(r.g, r.id) for r in by_pos] == sorted(((r.g, r.id) for r in got), key=lambda x: (-x[0], x[1]))
