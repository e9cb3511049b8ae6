"""Operators against PySpark's RDD methods and a model of Java's split, on
generated inputs with duplicates and NULLs."""

import itertools
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.text import split_words
from tallyframe.operators import aggregate as A
from tallyframe.operators import combine as J
from tallyframe.operators import ordering as O

SETTINGS = settings(max_examples=12, deadline=None)
small_ints = st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=12)
pairs = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(-5, 5)), max_size=12)


def java_split(s: str) -> list[str]:
    """String.split(" "): split on every space, then drop trailing empties;
    an empty input gives one empty token."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_java_on_all_short_strings(spark):
    strings = ["".join(p) for n in range(6) for p in itertools.product("a \t", repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = {r.line: r.t for r in df.select("line", split_words("line").alias("t")).collect()}
    assert len(got) == 364
    assert all(got[s] == java_split(s) for s in strings)


def _ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value int")


@SETTINGS
@given(small_ints, small_ints)
def test_subtract_and_intersect_match_rdd(spark, left, right):
    sc = spark.sparkContext
    got = Counter(r.value for r in J.subtract_rows(_ints(spark, left), _ints(spark, right)).collect())
    assert got == Counter(sc.parallelize(left, 3).subtract(sc.parallelize(right, 2)).collect())
    got = Counter(r.value for r in J.intersect_rows(_ints(spark, left), _ints(spark, right)).collect())
    assert got == Counter(sc.parallelize(left, 3).intersection(sc.parallelize(right, 2)).collect())
    got = Counter(r.value for r in A.distinct_rows(_ints(spark, left)).collect())
    assert got == Counter(sc.parallelize(left, 3).distinct().collect())


@SETTINGS
@given(pairs, pairs)
def test_joins_match_rdd(spark, left, right):
    sc = spark.sparkContext
    l_df = spark.createDataFrame(left, "key int, a int")
    r_df = spark.createDataFrame(right, "key int, b int")
    l_rdd, r_rdd = sc.parallelize(left, 2), sc.parallelize(right, 2)
    inner = Counter(tuple(r) for r in J.join_inner(l_df, r_df, ["key"]).collect())
    assert inner == Counter((k, v[0], v[1]) for k, v in l_rdd.join(r_rdd).collect())
    outer = Counter(tuple(r) for r in J.join_left(l_df, r_df, ["key"]).collect())
    assert outer == Counter((k, v[0], v[1]) for k, v in l_rdd.leftOuterJoin(r_rdd).collect())
    right_outer = Counter(tuple(r) for r in J.join_right(l_df, r_df, ["key"]).collect())
    assert right_outer == Counter((k, v[0], v[1]) for k, v in l_rdd.rightOuterJoin(r_rdd).collect())


@SETTINGS
@given(pairs)
def test_keyed_aggregates_match_rdd(spark, data):
    sc = spark.sparkContext
    df = spark.createDataFrame(data, "key int, value int")
    rdd = sc.parallelize(data, 3)
    assert {r.key: r.value for r in A.reduce_by_key(df, "key", "value").collect()} == dict(
        rdd.reduceByKey(lambda a, b: a + b).collect()
    )
    assert {r.key: r.n for r in A.count_by_key(df, "key").collect()} == dict(rdd.countByKey())
    grouped = {r.key: sorted(r.values) for r in A.group_values(df, "key", "value", ["value"]).collect()}
    assert grouped == {k: sorted(v) for k, v in rdd.groupByKey().mapValues(list).collect()}


@SETTINGS
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=15), st.integers(1, 5))
def test_top_and_take_ordered_match_rdd(spark, values, n):
    sc = spark.sparkContext
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value int")
    top = [r.value for r in O.top_n(df, [F.col("value").desc(), F.col("id").asc()], n).orderBy("rank").collect()]
    assert top == sc.parallelize(values, 3).top(n)
    low = [r.value for r in O.take_ordered(df, [F.col("value").asc(), F.col("id").asc()], n).orderBy("pos").collect()]
    assert low == sc.parallelize(values, 3).takeOrdered(n)


@SETTINGS
@given(st.lists(st.integers(0, 100), max_size=12), st.integers(1, 4), st.integers(-5, 10))
def test_fold_matches_rdd(spark, values, slices, zero):
    sc = spark.sparkContext
    df = spark.createDataFrame([(v,) for v in values], "value long")
    assert A.fold_sum(df, "value", zero, slices).first()[0] == sc.parallelize(values, slices).fold(zero, lambda a, b: a + b)
