"""Physical plans: pushdown, pruning, partial aggregation, top-k without a
full sort, partial window limits, and no Python where none is needed."""

import contextlib
import io

import pytest

from tallyframe.operators import cells as C
from tallyframe.operators.words import dealt_lines
from tallyframe.plans import cells, files, nodes, words
from tallyframe.sources.cell_store import CellStore
from tallyframe.sources.tables import CELL_MUTATIONS

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_key_range_reaches_the_scan(spark, sf_small):
    text = plan(cells.cell_range_scan(spark, sf_small))
    pushed = [l for l in text.splitlines() if l.startswith("PushedFilters") and "row_key" in l]
    assert pushed and all("GreaterThanOrEqual(row_key,u0000000040)" in l for l in pushed)
    assert all("LessThan(row_key,u0000001030)" in l for l in pushed)


def test_version_limit_is_a_partial_top_k(spark, sf_small):
    text = plan(cells.cell_state(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_cell_state_reads_the_mutations_twice(spark, sf_small):
    text = plan(cells.cell_state(spark, sf_small))
    assert len([l for l in text.splitlines() if l.startswith("ReadSchema") and "row_key" in l]) == 2


def test_word_count_combines_map_side(spark, sf_small):
    text = plan(words.word_count(spark, sf_small))
    assert "partial_count" in text


@pytest.mark.parametrize("query", [words.top_words, files.largest_files, nodes.oldest_open_sessions, words.file_sample])
def test_top_k_without_full_sort(spark, sf_small, query):
    assert "TakeOrderedAndProject" in plan(query(spark, sf_small))


def test_projection_is_pruned(spark, sf_small):
    text = plan(files.file_size_mib(spark, sf_small))
    schemas = [l for l in text.splitlines() if l.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<path:string,is_dir:boolean,length:bigint>"]


@pytest.mark.parametrize(
    "query",
    [
        words.word_count, words.tokens_by_position, words.word_document_frequency, words.whole_file_content,
        cells.cell_state, cells.cell_filter_rows, cells.cell_wide_rows, cells.cell_mutation_rejects,
        nodes.znode_tree_snapshot, nodes.member_history, nodes.lock_holders, nodes.session_event_lists,
        files.directory_usage, files.file_inventory,
    ],
)
def test_no_python_in_jvm_plans(spark, sf_small, query):
    text = plan(query(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


FAMILIES = "table_name string, family string, max_versions int"


def test_checking_mutations_does_not_deal_them_by_family(spark):
    rows = spark.createDataFrame([(1, "t", "r", "f", "q", 1, "Put", "v")], CELL_MUTATIONS)
    text = plan(C.with_reject_reason(rows, spark.createDataFrame([("t", "f", 1)], FAMILIES)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_reading_stored_cells_does_not_deal_them_by_family(spark):
    rows = spark.createDataFrame([(1, "t", "r", "f", "q", 1, "v")], "mutation_id long, table_name string, row_key string, family string, qualifier string, ts long, value string")
    text = plan(C.keep_newest(rows, spark.createDataFrame([("t", "f", 1)], FAMILIES)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_new_limits_do_not_deal_cells_by_family(spark):
    rows = spark.createDataFrame([("t", "r", "f", 1)], "table_name string, row_key string, family string, version int")
    text = plan(C.enforce_limits(rows, spark.createDataFrame([("t", "f", 1)], FAMILIES)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_lines_that_grow_in_memory_are_dealt_over_more_tasks(spark):
    lines = spark.createDataFrame([("/a", i % 500, f"x {i % 500}") for i in range(1000)], "file_path string, line_offset long, line string").repartition(3)
    dealt = dealt_lines(lines)
    assert dealt.rdd.getNumPartitions() == 24
    assert dealt.count() == 500


def test_a_row_with_very_many_mutations_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id mutation_id", "'t' table_name", "'hot' row_key", "'f' family", "'q' qualifier", "id ts", "'Put' kind", "'v' value")
    store = CellStore(spark, str(tmp_path / "store"))
    store.create_tables(spark.createDataFrame([("t", "f", 1)], FAMILIES))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        store.merge(rows, 0)
    finally:
        spark.conf.unset(merging)
    assert len(store.read_mutations().inputFiles()) > 4
    assert [r["ts"] for r in store.current_cells().collect()] == [3999]
