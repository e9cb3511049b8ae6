"""Phrases, monthly words, setting changes, lock waits, regions and readings against SQL, and their rules on small rows."""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import regions
from tallyframe.operators.settings import json_settings, setting_changes, unreadable_payloads
from tallyframe.plans import audit, layout, nodes, phrases
from tallyframe.plans.cells import cell_state
from tallyframe.sources.word_months import MonthlyWordCounts
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (phrases.word_pairs, phrases.WORD_PAIRS_SQL),
    (phrases.word_trends_monthly, phrases.WORD_TRENDS_MONTHLY_SQL),
    (audit.config_change_audit, audit.CONFIG_CHANGE_AUDIT_SQL),
    (layout.device_readings_in_context, layout.DEVICE_READINGS_IN_CONTEXT_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, which, query, sql):
    data_dir = f"{data_root}/{which}"
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lock_wait_quantiles_are_waits_of_the_right_rank(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    waits = {}
    for resource, wait in duckdb_rows(data_dir, f"SELECT resource, (epoch_us(acquired_at) - epoch_us(created_at)) // 1000 FROM ({nodes.LOCK_HOLDERS_SQL}) WHERE acquired_at IS NOT NULL"):
        waits.setdefault(resource, []).append(wait)
    rows = audit.lock_wait_quantiles(spark, data_dir).collect()
    assert sorted((r.resource, r.q) for r in rows) == sorted((resource, q) for resource in waits for q in (0.5, 0.9, 0.99))
    for r in rows:
        own = sorted(waits[r.resource])
        ranks = [i + 1 for i, w in enumerate(own) if w == r.wait_ms]
        assert r.n_waits == len(own) and min(abs(i - r.q * len(own)) for i in ranks) <= max(1, 0.01 * len(own))


def test_pairs_overlap_and_skip_empty_tokens(spark):
    lines = spark.createDataFrame([("/x", 0, "a a  a"), ("/x", 0, "a a  a"), ("/y", 0, "a b"), ("/y", 4, "b"), ("/y", 6, "")], "file_path string, line_offset long, line string")
    rows = {(r.first_word, r.second_word): (r.cnt, r.n_files, r.lift) for r in phrases.phrases.word_pairs(lines).collect()}
    assert rows == {("a", "a"): (2, 1, 2 * 3 / (3 * 2)), ("a", "b"): (1, 1, 1 * 3 / (3 * 1))}


def test_months_are_added_alone_and_compared_without_a_shuffle(spark, tmp_path):
    schema = "file_path string, line_offset long, line string"
    counts = MonthlyWordCounts(spark, str(tmp_path / "months"), buckets=3)
    counts.put(spark.createDataFrame([("/c/2026-01/f", 0, "a a b"), ("/c/2026-03/2026-01/f", 0, "old"), ("/c/none/f", 0, "a")], schema))
    january = {p: p.stat().st_mtime_ns for p in (tmp_path / "months" / "month=2026-01").iterdir()}
    for _ in range(2):  # a month that comes again replaces itself
        counts.put(spark.createDataFrame([("/c/2026-03/f", 0, "a b b b")], schema))
    assert january == {p: p.stat().st_mtime_ns for p in (tmp_path / "months" / "month=2026-01").iterdir()}
    counts.put(spark.createDataFrame([("/c/2026-02/f", 0, "b")], schema))
    trends = counts.trends()
    rows = {(r.word, r.month): (r.cnt, r.share, r.growth) for r in trends.collect()}
    assert rows == {
        ("a", "2026-01"): (2, 2 / 3, None), ("a", "2026-02"): (0, 0.0, 0.0), ("a", "2026-03"): (1, 0.25, None),
        ("b", "2026-01"): (1, 1 / 3, None), ("b", "2026-02"): (1, 1.0, 1.0 / (1 / 3)), ("b", "2026-03"): (3, 0.75, 0.75),
    }
    assert "hashpartitioning(word" not in trends._jdf.queryExecution().executedPlan().toString()


def test_json_settings():
    assert json_settings('{"a": 1.50, "b": "x", "c": true, "d": null, "e": [1], "a": 1e2}') == {"a": "1e2", "b": "x", "c": "true"}
    assert json_settings('{"a": 1, "a": {}}') == {}
    for bad in (None, "", "[1]", "1", '{"a": NaN}', '{"a": 1} x', '{"a": ' + "[" * 100_000):
        with pytest.raises(ValueError):
            json_settings(bad)


def test_setting_changes(spark, tmp_path):
    # Payloads made up for the test.
    rows = [
        (1, "/config/a", "create", '{"x": 1, "y": "u"}'), (1, "/config/a", "create", '{"x": 1, "y": "u"}'), (2, "/config/a", "set", "not json"),
        (3, "/config/a", "set", '{"x": 1.0}'), (4, "/config/a", "delete", None), (5, "/config/a", "set", '{"x": 2}'), (6, "/config/a", "set", "{}"),
        (7, "/config/b", "set", '{"x": 1}'), (8, "/config/b", "set", '{"x": 2}'), (9, "/config/c", "delete", None), (10, "/config/c", "create", '{"z": false}'),
    ]
    events = spark.createDataFrame(rows, "zxid long, path string, op string, data string").withColumn("event_at", F.current_date().cast("timestamp")).withColumn("session_id", F.lit(1))
    changes = setting_changes(events, str(tmp_path / "payloads"))
    assert sorted((r.zxid, r.setting, r.change, r.old_value, r.new_value) for r in changes.collect()) == [
        (1, "x", "added", None, "1"), (1, "y", "added", None, "u"), (3, "x", "changed", "1", "1.0"), (3, "y", "removed", "u", None),
        (4, "x", "removed", "1.0", None), (5, "x", "added", None, "2"), (6, "x", "removed", "2", None), (8, "x", "changed", "1", "2"), (10, "z", "added", None, "false"),
    ]
    assert [(r.zxid, r.path) for r in unreadable_payloads(spark, str(tmp_path / "payloads")).collect()] == [(2, "/config/a")]


def _check_regions(rows, most):
    tables = {}
    for r in rows:
        tables.setdefault(r.table_name, []).append((r.row_key.encode(), r.row_bytes, r.region))
    for own in tables.values():
        own.sort()
        numbers = [region for _, _, region in own]
        assert numbers == sorted(numbers) and set(numbers) == set(range(numbers[-1] + 1))
        assert len(set(numbers)) <= 1 + sum(size for _, size, _ in own) // (most // 2)
        for region in set(numbers):
            sizes = [size for _, size, n in own if n == region]
            assert len(sizes) == 1 or sum(sizes) <= most


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_regions_keep_their_laws(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    rows = layout.cell_region_layout(spark, data_dir).collect()
    sizes = cell_state(spark, data_dir).groupBy("table_name", "row_key").agg(F.expr("sum(octet_length(concat(row_key, family, qualifier, value)))").alias("n"))
    assert {(r.table_name, r.row_key, r.row_bytes) for r in rows} == {(r.table_name, r.row_key, r.n) for r in sizes.collect()}
    _check_regions(rows, regions.REGION_BYTES)


def test_regions_with_rows_of_all_sizes(spark):
    sizes = [1, 40, 9, 200, 3, 49, 50, 51, 100, 101, 1, 1, 150, 30] * 12
    cells = spark.createDataFrame([("t", f"{i:04d}", "f", "q", "v" * max(n - 6, 0)) for i, n in enumerate(sizes)], "table_name string, row_key string, family string, qualifier string, value string")
    rows = regions.row_regions(cells, 100).collect()
    assert len(rows) == len(sizes)
    _check_regions(rows, 100)


def test_one_stored_row_is_found_in_few_files(spark, tmp_path):
    cells = spark.range(4000).select(F.lit("t").alias("table_name"), F.format_string("%05d", "id").alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    # Adaptive execution would merge so small a table into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        regions.write_regions(cells, regions.row_regions(cells, 10_000), str(tmp_path / "cells"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.value for r in regions.read_row(spark, str(tmp_path / "cells"), "t", "01234").collect()] == [cells.where("row_key = '01234'").first().value]
    import pyarrow.parquet as pq

    keys = [pq.ParquetFile(p).metadata.row_group(0) for p in (tmp_path / "cells" / "table_name=t").glob("*.parquet")]
    spans = [next(g.column(c).statistics for c in range(g.num_columns) if g.column(c).path_in_schema == "row_key") for g in keys]
    assert len(spans) > 4 and sum(s.min <= "01234" <= s.max for s in spans) == 1
