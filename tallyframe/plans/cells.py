"""Queries over the wide-column mutation log (`cell_mutations`) and its family
catalog (`column_families`, `family_changes`).

Most queries start from the cell state the whole log defines
(`tallyframe.operators.cells.apply_mutations`) and read or change one table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import cells as C
from tallyframe.operators.aggregate import count_by_key, distinct_rows, group_values
from tallyframe.operators.combine import join_right
from tallyframe.operators.ordering import sample_fraction, with_slices
from tallyframe.operators.positions import with_positions
from tallyframe.session import new_output_dir, shared_dir
from tallyframe.sources.cell_store import CellStore
from tallyframe.sources.tables import load

VERSION_COLS = ["table_name", "row_key", "family", "qualifier", "ts", "value"]
TABLE_COLS = ["row_key", "family", "qualifier", "ts", "value"]


def _mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cell_mutations")


def _families(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "column_families").dropDuplicates(["table_name", "family"])


def cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept version after the whole log, with its version number."""
    return C.apply_mutations(_mutations(spark, data_dir), _families(spark, data_dir))


# --- writing tables ------------------------------------------------------------

def _new_store(spark: SparkSession, data_dir: str) -> CellStore:
    """New, empty tables with the declared families."""
    store = CellStore(spark, new_output_dir(spark, "cell_store"))
    shared_dir(spark)
    store.create_tables(_families(spark, data_dir))
    return store


def cell_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the valid Puts into new tables with the declared families and
    limits (refusing existing tables), then read the stored cells back."""
    store = _new_store(spark, data_dir)
    store.load(C.load_puts(_mutations(spark, data_dir), _families(spark, data_dir)))
    return store.read_mutations().select(*VERSION_COLS)


def cell_mutation_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole log into stored tables: rejects are quarantined, valid
    mutations stored (a rerun applies nothing twice), and the visible cells read back."""
    store = _new_store(spark, data_dir)
    store.merge(_mutations(spark, data_dir), 0)
    return store.current_cells().select(*VERSION_COLS)


def cell_mutation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rejected mutation with the first reason that rejects it."""
    return C.rejected_mutations(_mutations(spark, data_dir), _families(spark, data_dir))


def cell_table_incremental_load(spark: SparkSession, data_dir: str, split_ts: int = 1773619200000) -> DataFrame:
    """Load the mutations before `split_ts` (16 March 2026) into new tables, merge the others, and report
    each cell whose current value changed: what a nightly load did to the tables."""
    store, log = _new_store(spark, data_dir), _mutations(spark, data_dir)
    store.merge(log.where(F.col("ts") < split_ts), 0)
    before = C.newest(store.current_cells()).checkpoint()  # as it was; a later read would see the merge
    store.merge(log.where(F.col("ts") >= split_ts), 1)
    return C.changed_cells(before, C.newest(store.current_cells()))


def cell_alter_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the family changes to the stored tables and their cells; raised
    limits bring nothing back."""
    store = _new_store(spark, data_dir)
    store.merge(_mutations(spark, data_dir), 0)
    store.alter_families(load(spark, data_dir, "family_changes"))
    return store.current_cells().select(*VERSION_COLS)


def cell_drop_family(spark: SparkSession, data_dir: str, table: str = "web:page_meta", family: str = "raw") -> DataFrame:
    """Drop a family's declaration and all its cells; the other families of
    the table are unchanged."""
    store = _new_store(spark, data_dir)
    store.merge(_mutations(spark, data_dir), 0)
    store.drop_family(table, family)
    return C.table_cells(store.current_cells(), table).select(*TABLE_COLS)


# --- reads ---------------------------------------------------------------------

def cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each cell ever had, with the period in which it was current."""
    return C.value_periods(_mutations(spark, data_dir), _families(spark, data_dir))


def cell_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """All retained versions of info:name and options:disabled for row
    u0000000042 and every row key ending in '1', numbered 1 = newest."""
    rows = (F.col("row_key") == "u0000000042") | F.col("row_key").endswith("1")
    got = C.get_versions(
        cell_state(spark, data_dir), "core:user_profile", rows, [("info", "name"), ("options", "disabled")]
    )
    return got.select(*TABLE_COLS, F.col("version").cast("int"))


def cell_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells of rows in [u0000000040, u0000001030) by byte order."""
    scanned = C.range_scan(cell_state(spark, data_dir), "core:user_profile", "u0000000040", "u0000001030")
    return scanned.select(*TABLE_COLS)


def cell_filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells of rows whose newest options:disabled is '1', or that have
    no options:disabled cell."""
    rows = C.filter_rows(cell_state(spark, data_dir), "core:user_profile", "options", "disabled", "=", "1")
    return rows.select(*TABLE_COLS)


def cell_filter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The options:disabled cells whose newest value is '1'."""
    hits = C.filter_cells(cell_state(spark, data_dir), "core:user_profile", "options", "disabled", "=", "1")
    return hits.select("row_key", "ts", "value")


def cell_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each iot:device_state row as a map of 'family:qualifier' to its newest value."""
    return C.wide_rows(cell_state(spark, data_dir), "iot:device_state")


def cell_delete_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the newest version of every state:fw cell of iot:device_state."""
    table = "iot:device_state"
    cells = C.delete_latest(cell_state(spark, data_dir), table, F.lit(True), "state", "fw")
    return C.table_cells(cells, table).select(*TABLE_COLS)


def cell_delete_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove info:email from core:user_profile rows whose key ends in an even digit."""
    table = "core:user_profile"
    rows = F.col("row_key").rlike("[02468]$")
    cells = C.delete_column(cell_state(spark, data_dir), table, rows, "info", "email")
    return C.table_cells(cells, table).select(*TABLE_COLS)


def cell_delete_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the options family from row u0000000042 and rows ending in '0'."""
    table = "core:user_profile"
    rows = F.col("row_key").endswith("0") | (F.col("row_key") == "u0000000042")
    cells = C.delete_family(cell_state(spark, data_dir), table, rows, "options")
    return C.table_cells(cells, table).select(*TABLE_COLS)


def cell_version_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared family: cells holding data, retained versions, and cells
    that are full (at the family's version limit), to show whether limits are
    tight."""
    per_cell = cell_state(spark, data_dir).groupBy(*C.CELL).agg(F.count(F.lit(1)).alias("_n"))
    families = _families(spark, data_dir)
    joined = join_right(per_cell, families, ["table_name", "family"], null_safe=False)
    return joined.groupBy("table_name", "family", "max_versions").agg(
        F.count("_n").cast("long").alias("n_cells"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_versions"),
        F.count(F.when(F.col("_n") >= F.col("max_versions"), 1)).cast("long").alias("n_full_cells"),
    )


# --- the mutation log as data ------------------------------------------------------

def cell_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored mutation as (mutation_id, row_key, 'family:qualifier');
    'family:' when the qualifier is NULL."""
    m = _mutations(spark, data_dir)
    column = F.concat(F.col("family"), F.lit(":"), F.coalesce(F.col("qualifier"), F.lit("")))
    return m.select("mutation_id", "row_key", column.alias("column"))


def mutations_per_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mutations per (table_name, row_key), of any kind."""
    m = _mutations(spark, data_dir).select("mutation_id", "table_name", "row_key").distinct()
    return count_by_key(m, ["table_name", "row_key"], alias="n_mutations")


def mutation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% of distinct mutations, chosen by a seeded hash of the id."""
    m = _mutations(spark, data_dir).select("mutation_id", "table_name", "row_key", "kind")
    return sample_fraction(m, "mutation_id", 0.01, seed=42).distinct().select("mutation_id", "table_name", "row_key", "kind")


def mutations_sorted_by_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mutations by row key descending, then mutation_id; pos is 0-based."""
    m = _mutations(spark, data_dir).select("mutation_id", "table_name", "row_key").distinct()
    ranked = with_positions(m, [F.col("row_key").desc(), F.col("mutation_id").asc()])
    return ranked.select("pos", "mutation_id", "table_name", "row_key")


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values Put to core:user_profile info:name, per row, in (ts, mutation_id)
    order, repeats kept."""
    m = (
        _mutations(spark, data_dir)
        .where(
            (F.col("kind") == "Put")
            & (F.col("table_name") == "core:user_profile")
            & (F.col("family") == "info")
            & (F.col("qualifier") == "name")
        )
        .select("mutation_id", "row_key", "ts", "value")
        .distinct()
    )
    grouped = group_values(m, "row_key", "value", ["ts", "mutation_id"], alias="names")
    return grouped.select("row_key", "names", F.size("names").cast("long").alias("n"))


def observed_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (table_name, family) pairs named by the log, as exact strings."""
    return distinct_rows(_mutations(spark, data_dir), ["table_name", "family"])


def family_mutation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared family with the number of distinct mutations naming it
    (NULL when none): per-family counts right-joined to the catalog."""
    counts = (
        _mutations(spark, data_dir)
        .select("mutation_id", "table_name", "family")
        .distinct()
        .groupBy("table_name", "family")
        .agg(F.count(F.lit(1)).alias("n_mutations"))
    )
    catalog = load(spark, data_dir, "column_families")
    return join_right(counts, catalog, ["table_name", "family"], null_safe=False).select(
        "table_name", "family", "max_versions", F.col("n_mutations").cast("long")
    )


def distinct_row_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct row keys per table: a mergeable HyperLogLog sketch
    per table and task (2^16 buckets, about 0.4% relative standard error)."""
    m = _mutations(spark, data_dir)
    sketch = F.hll_sketch_agg("row_key", 16)
    return m.groupBy("table_name").agg(F.hll_sketch_estimate(sketch).cast("long").alias("n_keys"))


def collection_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog rows, ordered by (table_name, family), as a collection cut
    into 3 contiguous slices."""
    catalog = load(spark, data_dir, "column_families")
    sliced = with_slices(catalog, [F.col("table_name").asc(), F.col("family").asc()], 3)
    return sliced.select("pos", "slice", "table_name", "family", "max_versions")


# --- callbacks -----------------------------------------------------------------

def foreach_row_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a callback on the executors for every mutation row; it tallies rows
    per kind into an accumulator, which Spark applies once per successful
    task. Returns the tallies."""
    from tallyframe.operators.rows import foreach_row

    acc = spark.sparkContext.accumulator({}, _DictSum())

    def tally(row) -> None:
        acc.add({row["kind"]: 1})

    foreach_row(_mutations(spark, data_dir).select("kind"), tally)
    tallies = sorted(acc.value.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))
    return spark.createDataFrame(tallies, "kind string, n_rows bigint")


def foreach_partition_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a callback once per partition that bulk-writes the partition's rows
    as one Parquet file named by the partition index (a retried task rewrites
    the same file), then read the written files back."""
    from tallyframe.operators.rows import foreach_partition

    target = new_output_dir(spark, "bulk_write")
    columns = ["mutation_id", "table_name", "row_key", "kind"]

    def write_partition(rows: Iterator) -> None:
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        schema = pa.schema([("mutation_id", pa.int64()), ("table_name", pa.string()), ("row_key", pa.string()), ("kind", pa.string())])
        fs, base = pafs.FileSystem.from_uri(target)
        fs.create_dir(base, recursive=True)
        # Written in batches, so a partition need not fit in memory.
        with pq.ParquetWriter(f"{base}/part-{TaskContext.get().partitionId():05d}.parquet", schema, filesystem=fs) as writer:
            while batch := list(itertools.islice(rows, 10_000)):
                writer.write_batch(pa.record_batch([pa.array(values, f.type) for values, f in zip(zip(*batch, strict=True), schema, strict=True)], schema=schema))

    foreach_partition(_mutations(spark, data_dir).select(*columns), write_partition)
    return spark.read.parquet(target)


class _DictSum:
    """Accumulator merging {key: count} dictionaries."""

    def zero(self, value):
        return {}

    def addInPlace(self, a, b):
        for k, v in b.items():
            a[k] = a.get(k, 0) + v
        return a


# Reference SQL over the same tables, used by the tests. The cell state applies
# every delete first and the version limit last, straight from the definition.

_VALID = """
m AS (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations),
f AS (SELECT table_name, family, max(max_versions) AS max_versions FROM column_families GROUP BY ALL),
v AS (SELECT m.*, f.max_versions FROM m JOIN f USING (table_name, family)
      WHERE m.kind IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily')
        AND (m.qualifier IS NOT NULL OR m.kind = 'DeleteFamily')
        AND (m.value IS NOT NULL OR m.kind <> 'Put'))
"""

CELL_STATE_SQL = f"""
WITH {_VALID},
p AS (SELECT table_name, row_key, family, qualifier, ts,
             arg_max(value, mutation_id) AS value, max(max_versions) AS mv
      FROM v WHERE kind = 'Put' GROUP BY ALL),
s AS (SELECT p.* FROM p
      WHERE NOT EXISTS (SELECT 1 FROM v d WHERE d.kind = 'Delete' AND d.table_name = p.table_name
                          AND d.row_key = p.row_key AND d.family = p.family
                          AND d.qualifier = p.qualifier AND d.ts = p.ts)
        AND NOT EXISTS (SELECT 1 FROM v d WHERE d.kind = 'DeleteColumn' AND d.table_name = p.table_name
                          AND d.row_key = p.row_key AND d.family = p.family
                          AND d.qualifier = p.qualifier AND d.ts >= p.ts)
        AND NOT EXISTS (SELECT 1 FROM v d WHERE d.kind = 'DeleteFamily' AND d.table_name = p.table_name
                          AND d.row_key = p.row_key AND d.family = p.family AND d.ts >= p.ts)),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                   ORDER BY ts DESC) AS version FROM s)
SELECT table_name, row_key, family, qualifier, ts, value, version::INT AS version
FROM r WHERE version <= mv
"""

CELL_MUTATION_APPLY_SQL = f"""
SELECT table_name, row_key, family, qualifier, ts, value FROM ({CELL_STATE_SQL})
"""

def _newest_before(end: str) -> str:
    """The newest version of each cell after the mutations with ts before `end`."""
    state = CELL_STATE_SQL.replace("FROM cell_mutations)", f"FROM cell_mutations WHERE ts < {end})")
    return f"SELECT * FROM ({state}) WHERE version = 1"


CELL_TABLE_INCREMENTAL_LOAD_SQL = f"""
SELECT coalesce(b.table_name, a.table_name) AS table_name, coalesce(b.row_key, a.row_key) AS row_key,
       coalesce(b.family, a.family) AS family, coalesce(b.qualifier, a.qualifier) AS qualifier,
       CASE WHEN b.ts IS NULL THEN 'added' WHEN a.ts IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.ts AS old_ts, b.value AS old_value, a.ts AS new_ts, a.value AS new_value
FROM ({_newest_before("1773619200000")}) b FULL JOIN ({_newest_before("9223372036854775807")}) a
  ON a.table_name = b.table_name AND a.row_key = b.row_key AND a.family = b.family AND a.qualifier = b.qualifier
WHERE a.ts IS DISTINCT FROM b.ts OR a.value IS DISTINCT FROM b.value
"""

CELL_VALUE_HISTORY_SQL = f"""
WITH {_VALID},
p AS (SELECT table_name, row_key, family, qualifier, ts, arg_max(value, mutation_id) AS value FROM v WHERE kind = 'Put' GROUP BY ALL),
s AS (SELECT * FROM p ANTI JOIN (SELECT * FROM v WHERE kind = 'Delete') USING (table_name, row_key, family, qualifier, ts)),
n AS (SELECT *, lead(ts) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts) AS next_ts FROM s),
c AS (SELECT n.*, d.ts AS col_ts FROM n ASOF LEFT JOIN (SELECT * FROM v WHERE kind = 'DeleteColumn') d
      ON n.table_name = d.table_name AND n.row_key = d.row_key AND n.family = d.family AND n.qualifier = d.qualifier AND n.ts <= d.ts),
e AS (SELECT c.*, d.ts AS fam_ts FROM c ASOF LEFT JOIN (SELECT * FROM v WHERE kind = 'DeleteFamily') d
      ON c.table_name = d.table_name AND c.row_key = d.row_key AND c.family = d.family AND c.ts <= d.ts)
SELECT table_name, row_key, family, qualifier, value, ts AS valid_from, least(next_ts, col_ts, fam_ts) AS valid_to
FROM e WHERE least(next_ts, col_ts, fam_ts) IS NULL OR least(next_ts, col_ts, fam_ts) > ts
"""

CELL_TABLE_LOAD_SQL = f"""
WITH {_VALID},
p AS (SELECT table_name, row_key, family, qualifier, ts,
             arg_max(value, mutation_id) AS value, max(max_versions) AS mv
      FROM v WHERE kind = 'Put' GROUP BY ALL)
SELECT table_name, row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS rn
  FROM p) WHERE rn <= mv
"""

CELL_MUTATION_REJECTS_SQL = """
WITH m AS (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations),
f AS (SELECT DISTINCT table_name, family FROM column_families)
SELECT mutation_id, table_name, row_key, family, kind,
       CASE WHEN kind IS NULL OR kind NOT IN ('Put', 'Delete', 'DeleteColumn', 'DeleteFamily') THEN 'unknown_kind'
            WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.table_name = m.table_name AND f.family = m.family)
                 THEN 'undeclared_family'
            WHEN qualifier IS NULL AND kind <> 'DeleteFamily' THEN 'missing_qualifier'
            WHEN kind = 'Put' AND value IS NULL THEN 'missing_value' END AS reason
FROM m WHERE reason IS NOT NULL
"""

CELL_GET_SQL = f"""
SELECT row_key, family, qualifier, ts, value, version FROM ({CELL_STATE_SQL})
WHERE table_name = 'core:user_profile'
  AND (row_key = 'u0000000042' OR ends_with(row_key, '1'))
  AND ((family = 'info' AND qualifier = 'name') OR (family = 'options' AND qualifier = 'disabled'))
"""

CELL_RANGE_SCAN_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM ({CELL_STATE_SQL})
WHERE table_name = 'core:user_profile' AND version = 1
  AND row_key >= 'u0000000040' AND row_key < 'u0000001030'
"""

CELL_FILTER_ROWS_SQL = f"""
WITH c AS (SELECT * FROM ({CELL_STATE_SQL}) WHERE table_name = 'core:user_profile' AND version = 1)
SELECT row_key, family, qualifier, ts, value FROM c
WHERE row_key NOT IN (SELECT row_key FROM c WHERE family = 'options' AND qualifier = 'disabled'
                      AND value <> '1')
"""

CELL_FILTER_CELLS_SQL = f"""
SELECT row_key, ts, value FROM ({CELL_STATE_SQL})
WHERE table_name = 'core:user_profile' AND version = 1
  AND family = 'options' AND qualifier = 'disabled' AND value = '1'
"""

CELL_WIDE_ROWS_SQL = f"""
SELECT row_key, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value))) AS cols,
       count(*)::INT AS n_cells
FROM ({CELL_STATE_SQL}) WHERE table_name = 'iot:device_state' AND version = 1
GROUP BY row_key
"""

CELL_DELETE_LATEST_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM ({CELL_STATE_SQL})
WHERE table_name = 'iot:device_state' AND NOT (family = 'state' AND qualifier = 'fw' AND version = 1)
"""

CELL_DELETE_COLUMN_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM ({CELL_STATE_SQL})
WHERE table_name = 'core:user_profile'
  AND NOT (family = 'info' AND qualifier = 'email' AND regexp_matches(row_key, '[02468]$'))
"""

CELL_DELETE_FAMILY_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM ({CELL_STATE_SQL})
WHERE table_name = 'core:user_profile'
  AND NOT (family = 'options' AND (ends_with(row_key, '0') OR row_key = 'u0000000042'))
"""

CELL_DROP_FAMILY_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM ({CELL_STATE_SQL})
WHERE table_name = 'web:page_meta' AND family <> 'raw'
"""

CELL_ALTER_FAMILY_SQL = f"""
WITH RECURSIVE steps AS (SELECT *, row_number() OVER (PARTITION BY table_name, family ORDER BY change_id) AS k FROM family_changes),
walk AS (SELECT table_name, family, 0::BIGINT AS k, max(max_versions) AS mv
         FROM (SELECT table_name, family, max_versions FROM column_families
               UNION ALL SELECT table_name, family, NULL FROM family_changes) GROUP BY ALL
         UNION ALL
         SELECT w.table_name, w.family, s.k, CASE WHEN s.action = 'add' OR (s.action = 'modify' AND w.mv IS NOT NULL) THEN s.max_versions END
         FROM walk w JOIN steps s ON w.table_name = s.table_name AND w.family = s.family AND s.k = w.k + 1),
fam AS (SELECT table_name, family, arg_max_null(mv, k) AS max_versions FROM walk GROUP BY ALL)
SELECT c.table_name, c.row_key, c.family, c.qualifier, c.ts, c.value
FROM ({CELL_STATE_SQL}) c JOIN fam ON c.table_name = fam.table_name AND c.family = fam.family
WHERE fam.max_versions IS NOT NULL AND c.version <= fam.max_versions
  AND NOT EXISTS (SELECT 1 FROM family_changes d WHERE d.action = 'delete'
                  AND d.table_name = c.table_name AND d.family = c.family)
"""

CELL_VERSION_DEPTH_SQL = f"""
WITH c AS (SELECT table_name, family, row_key, qualifier, count(*) AS n FROM ({CELL_STATE_SQL}) GROUP BY ALL),
f AS (SELECT table_name, family, max(max_versions) AS max_versions FROM column_families GROUP BY ALL)
SELECT f.table_name, f.family, f.max_versions, count(c.n)::BIGINT AS n_cells,
       coalesce(sum(c.n), 0)::BIGINT AS n_versions,
       count(*) FILTER (WHERE c.n >= f.max_versions)::BIGINT AS n_full_cells
FROM f LEFT JOIN c ON c.table_name = f.table_name AND c.family = f.family
GROUP BY ALL
"""

CELL_COLUMN_NAMES_SQL = """
SELECT mutation_id, row_key, family || ':' || coalesce(qualifier, '') AS column FROM cell_mutations
"""

MUTATIONS_PER_ROW_KEY_SQL = """
SELECT table_name, row_key, count(*)::BIGINT AS n_mutations
FROM (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations) GROUP BY ALL
"""

MUTATION_SAMPLE_SQL = """
SELECT mutation_id, table_name, row_key, kind
FROM (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations)
WHERE ('0x' || substr(md5('42:' || mutation_id::VARCHAR), 1, 8))::BIGINT < 0.01 * 4294967296
"""

MUTATIONS_SORTED_BY_ROW_KEY_SQL = """
SELECT (row_number() OVER (ORDER BY row_key DESC, mutation_id) - 1)::BIGINT AS pos, mutation_id, table_name, row_key
FROM (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations)
"""

NAME_HISTORY_SQL = """
SELECT row_key, list(value ORDER BY ts, mutation_id) AS names, count(*)::BIGINT AS n
FROM (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations)
WHERE kind = 'Put' AND table_name = 'core:user_profile' AND family = 'info' AND qualifier = 'name'
GROUP BY row_key
"""

OBSERVED_FAMILIES_SQL = """
SELECT DISTINCT table_name, family FROM cell_mutations
"""

FAMILY_MUTATION_COUNTS_SQL = """
SELECT f.table_name, f.family, f.max_versions, c.n::BIGINT AS n_mutations
FROM (SELECT table_name, family, count(*) AS n FROM (SELECT DISTINCT ON (mutation_id) * FROM cell_mutations)
      GROUP BY ALL) c
RIGHT JOIN column_families f ON c.table_name = f.table_name AND c.family = f.family
"""

COLLECTION_SLICES_SQL = """
SELECT pos, ((pos + 1) * 3 - 1) // n AS slice, table_name, family, max_versions FROM (
  SELECT (row_number() OVER (ORDER BY table_name, family) - 1)::BIGINT AS pos, count(*) OVER () AS n, *
  FROM column_families)
"""
