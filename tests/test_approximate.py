"""Approximate and callback queries against exact results."""

import pytest

from tallyframe.plans import cells, files, words
from tests.oracle import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_estimates_are_close(spark, data_dir):
    (exact,) = duckdb_rows(data_dir, f"SELECT count(DISTINCT word) FROM ({words.WORD_COUNT_SQL}) WHERE word <> ''")[0]
    assert words.distinct_words_approx(spark, data_dir).first()["n_words"] == pytest.approx(exact, rel=0.02)
    keys = dict(duckdb_rows(data_dir, "SELECT table_name, count(DISTINCT row_key) FROM cell_mutations GROUP BY 1"))
    assert {r["table_name"]: r["n_keys"] for r in cells.distinct_row_keys_approx(spark, data_dir).collect()} == pytest.approx(keys, rel=0.02)


def test_quantiles_have_nearly_the_right_rank(spark, data_dir):
    lengths = sorted(r[0] for r in duckdb_rows(data_dir, "SELECT any_value(length) FROM file_status WHERE NOT is_dir GROUP BY path"))
    rows = files.file_length_quantiles_approx(spark, data_dir).collect()
    assert sorted(r["q"] for r in rows) == [0.25, 0.5, 0.75, 0.99]
    for r in rows:
        below, upto = sum(x < r["length_q"] for x in lengths), sum(x <= r["length_q"] for x in lengths)
        assert below < upto
        assert below - 0.01 * len(lengths) - 1 <= r["q"] * len(lengths) <= upto + 0.01 * len(lengths) + 1


def test_row_callback_tallies_every_row(spark, data_dir):
    want = dict(duckdb_rows(data_dir, "SELECT kind, count(*) FROM cell_mutations GROUP BY 1"))
    assert {r["kind"]: r["n_rows"] for r in cells.foreach_row_callback(spark, data_dir).collect()} == want


def test_partition_callback_writes_every_row(spark, data_dir):
    got = cells.foreach_partition_callback(spark, data_dir)
    want = duckdb_rows(data_dir, "SELECT mutation_id, table_name, row_key, kind FROM cell_mutations")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
