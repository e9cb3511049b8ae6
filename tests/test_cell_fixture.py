"""Cell-table operators on a small log the test builds."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import cells as C
from tallyframe.sources.cell_store import CellStore
from tallyframe.sources.tables import CELL_MUTATIONS, COLUMN_FAMILIES, FAMILY_CHANGES

T = "core:user_profile"
WRITES = [
    ("1001", "info", "name", 1, "v1"), ("1001", "info", "name", 2, "v2"), ("1001", "info", "name", 3, "v3"),
    ("1001", "info", "name", 4, "match"), ("1001", "options", "disabled", 1, "0"),
    ("1002", "options", "disabled", 1, "1"), ("1003", "info", "name", 1, "match"),
    ("1003", "info", "name", 2, "other"), ("1010", "info", "name", 1, "match"),
]


@pytest.fixture
def families(spark):
    return spark.createDataFrame([(T, "info", 3), (T, "options", 3)], COLUMN_FAMILIES)


@pytest.fixture
def cells(spark, families):
    rows = [(i + 1, T, r, f, q, ts, "Put", v) for i, (r, f, q, ts, v) in enumerate(WRITES)]
    return C.load_puts(spark.createDataFrame(rows, CELL_MUTATIONS), families)


def keyset(df, cols=("row_key", "family", "qualifier", "ts")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_load_trims_to_three_versions(cells):
    assert cells.count() == 8
    assert cells.where("value = 'v1'").count() == 0


def test_get_all_versions(cells):
    got = C.get_versions(cells, T, F.col("row_key") == "1001", [("info", "name")]).orderBy("version")
    assert [r.value for r in got.collect()] == ["match", "v3", "v2"]


def test_range_scan_excludes_stop(cells):
    got = C.range_scan(cells, T, "1001", "1010")
    assert sorted({r.row_key for r in got.collect()}) == ["1001", "1002", "1003"]
    assert got.count() == 4
    assert C.range_scan(cells, T, "1001", "1010", include_stop=True).count() == 5


def test_filter_rows_and_cells(cells):
    rows = C.filter_rows(cells, T, "info", "name", "=", "match")
    assert keyset(rows, ("row_key", "family", "qualifier")) == [
        ("1001", "info", "name"), ("1001", "options", "disabled"), ("1002", "options", "disabled"),
        ("1010", "info", "name"),
    ]
    only = C.filter_rows(cells, T, "info", "name", "=", "match", filter_if_missing=True)
    assert sorted({r.row_key for r in only.collect()}) == ["1001", "1010"]
    hit = C.filter_cells(cells, T, "info", "name", "=", "match")
    assert sorted(r.row_key for r in hit.collect()) == ["1001", "1010"]


def test_deletes(cells):
    latest = C.delete_latest(cells, T, F.col("row_key") == "1001", "info", "name")
    names = latest.where("row_key = '1001' AND qualifier = 'name'").orderBy("version")
    assert [(r.value, r.version) for r in names.collect()] == [("v3", 1), ("v2", 2)]
    gone = C.delete_column(cells, T, F.col("row_key") == "1003", "info", "name")
    assert gone.where("row_key = '1003'").count() == 0
    fam = C.delete_family(cells, T, F.col("row_key") == "1001", "info")
    assert keyset(fam.where("row_key = '1001'"), ("family", "qualifier")) == [("options", "disabled")]


def test_family_changes(spark, cells, families):
    import datetime as dt

    at = dt.datetime(2026, 3, 1)
    changes = spark.createDataFrame(
        [(1, T, "info", "modify", 5, at), (2, T, "test2", "add", 3, at)], FAMILY_CHANGES
    )
    new = C.final_families(families, changes)
    assert sorted((r.family, r.max_versions) for r in new.collect()) == [("info", 5), ("options", 3), ("test2", 3)]
    assert C.enforce_limits(cells, new).count() == 8
    lowered = C.final_families(families, spark.createDataFrame([(1, T, "info", "modify", 1, at)], FAMILY_CHANGES))
    assert C.enforce_limits(cells, lowered).count() == 5
    readded = spark.createDataFrame(
        [(1, T, "options", "delete", None, at), (2, T, "options", "add", 3, at)], FAMILY_CHANGES
    )
    again, fams = C.alter_families(cells, families, readded)
    assert again.where("family = 'options'").count() == 0
    assert sorted(r.family for r in fams.collect()) == ["info", "options"]
    dropped_cells, dropped_families = C.drop_family(cells, families, T, "options")
    assert dropped_cells.count() == 6 and dropped_families.count() == 1


def test_deletes_in_the_log(spark, families):
    # Made-up log: delete kinds, an exact-ts tie, a re-send and invalid rows.
    rows = [
        (1, T, "r1", "info", "a", 10, "Put", "x10"),
        (2, T, "r1", "info", "a", 20, "Put", "x20"),
        (3, T, "r1", "info", "a", 30, "Put", "x30"),
        (4, T, "r1", "info", "a", 40, "Put", "x40"),
        (5, T, "r1", "info", "a", 40, "Put", "y40"),
        (6, T, "r1", "info", "a", 40, "Delete", None),
        (7, T, "r1", "info", "a", 15, "DeleteColumn", None),
        (8, T, "r2", "info", "b", 5, "Put", "b5"),
        (9, T, "r2", "info", None, 5, "DeleteFamily", None),
        (10, T, "r2", "info", "b", 6, "Put", "b6"),
        (10, T, "r2", "info", "b", 6, "Put", "b6"),
        (11, T, "r3", "Info", "a", 1, "Put", "bad"),
        (12, T, "r3", "info", None, 1, "Put", "bad"),
        (13, T, "r3", "info", "a", 1, "Put", None),
        (14, T, "r3", "info", "a", 1, "Increment", "1"),
    ]
    log = spark.createDataFrame(rows, CELL_MUTATIONS)
    state = C.apply_mutations(log, families)
    assert sorted((r.row_key, r.ts, r.value, r.version) for r in state.collect()) == [
        ("r1", 20, "x20", 2), ("r1", 30, "x30", 1), ("r2", 6, "b6", 1),
    ]
    rejects = {r.mutation_id: r.reason for r in C.rejected_mutations(log, families).collect()}
    assert rejects == {11: "undeclared_family", 12: "missing_qualifier", 13: "missing_value", 14: "unknown_kind"}
    store = CellStore(spark, tempfile.mkdtemp(prefix="tallyframe-cells-"))
    store.create_tables(families)
    store.merge(log.where("mutation_id <= 7"), 0)
    store.merge(log.where("mutation_id > 7"), 1)
    store.merge(log.where("mutation_id > 7"), 1)
    assert sorted(tuple(r) for r in store.current_cells().collect()) == sorted(tuple(r) for r in state.collect())
    assert store.read_quarantine().count() == 4


def test_deletes_without_a_row_key_or_time_remove_nothing(spark, families):
    rows = [
        (1, T, None, "info", "a", 1, "Put", "no key"),
        (2, T, None, "info", "a", 1, "Delete", None),
        (3, T, None, "info", "a", 9, "DeleteColumn", None),
        (4, T, "r1", "info", "a", None, "Put", "no time"),
        (5, T, "r1", "info", "a", None, "Delete", None),
        (6, T, "r1", "info", "a", None, "DeleteColumn", None),
        (7, T, "r2", "info", "a", None, "Put", "no time, older than any delete"),
        (8, T, "r2", "info", "a", 1, "DeleteColumn", None),
    ]
    state = C.apply_mutations(spark.createDataFrame(rows, CELL_MUTATIONS), families)
    assert sorted(r.value for r in state.collect()) == ["no key", "no time"]


def test_column_deletes_take_no_place_among_the_kept_versions(spark, families):
    puts = [(ts, T, "r1", "info", "a", ts, "Put", f"v{ts}") for ts in range(1, 8)]
    deletes = [(10 + ts, T, "r1", "info", "a", ts, "DeleteColumn", None) for ts in (1, 2, 3, 4)]
    state = C.apply_mutations(spark.createDataFrame(puts + deletes, CELL_MUTATIONS), families)
    assert sorted((r.value, r.version) for r in state.collect()) == [("v5", 3), ("v6", 2), ("v7", 1)]


def test_store_refuses_existing_table(spark, cells, families):
    store = CellStore(spark, tempfile.mkdtemp(prefix="tallyframe-cells-"))
    store.create_tables(families)
    store.load(cells)
    assert store.read_mutations().count() == 8
    with pytest.raises(FileExistsError):
        store.create_tables(families)
