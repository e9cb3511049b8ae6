"""Cell-table queries against reference SQL in DuckDB."""

import pytest

from tallyframe.plans import cells
from tests.oracle import assert_same

CASES = [
    (cells.cell_state, cells.CELL_STATE_SQL),
    (cells.cell_mutation_apply, cells.CELL_MUTATION_APPLY_SQL),
    (cells.cell_table_load, cells.CELL_TABLE_LOAD_SQL),
    (cells.cell_table_incremental_load, cells.CELL_TABLE_INCREMENTAL_LOAD_SQL),
    (cells.cell_value_history, cells.CELL_VALUE_HISTORY_SQL),
    (cells.cell_mutation_rejects, cells.CELL_MUTATION_REJECTS_SQL),
    (cells.cell_get, cells.CELL_GET_SQL),
    (cells.cell_range_scan, cells.CELL_RANGE_SCAN_SQL),
    (cells.cell_filter_rows, cells.CELL_FILTER_ROWS_SQL),
    (cells.cell_filter_cells, cells.CELL_FILTER_CELLS_SQL),
    (cells.cell_wide_rows, cells.CELL_WIDE_ROWS_SQL),
    (cells.cell_delete_latest, cells.CELL_DELETE_LATEST_SQL),
    (cells.cell_delete_column, cells.CELL_DELETE_COLUMN_SQL),
    (cells.cell_delete_family, cells.CELL_DELETE_FAMILY_SQL),
    (cells.cell_drop_family, cells.CELL_DROP_FAMILY_SQL),
    (cells.cell_alter_family, cells.CELL_ALTER_FAMILY_SQL),
    (cells.cell_column_names, cells.CELL_COLUMN_NAMES_SQL),
    (cells.mutations_per_row_key, cells.MUTATIONS_PER_ROW_KEY_SQL),
    (cells.mutation_sample, cells.MUTATION_SAMPLE_SQL),
    (cells.mutations_sorted_by_row_key, cells.MUTATIONS_SORTED_BY_ROW_KEY_SQL),
    (cells.name_history, cells.NAME_HISTORY_SQL),
    (cells.observed_families, cells.OBSERVED_FAMILIES_SQL),
    (cells.family_mutation_counts, cells.FAMILY_MUTATION_COUNTS_SQL),
    (cells.collection_slices, cells.COLLECTION_SLICES_SQL),
    (cells.cell_version_depth, cells.CELL_VERSION_DEPTH_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_cell_query_matches_sql(spark, data_root, which, query, sql):
    data_dir = f"{data_root}/{which}"
    assert_same(query(spark, data_dir), data_dir, sql)
