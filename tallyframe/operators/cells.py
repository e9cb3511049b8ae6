"""Versioned wide-column cell tables, after the Bigtable data model.

A cell is (table_name, row_key, family, qualifier); each of its versions has a
time `ts`. A table declares its families and how many versions each keeps
(`column_families`: table_name, family, max_versions). Changes arrive as a
mutation log (`cell_mutations`): Put writes a version; Delete removes the
version at exactly `ts`; DeleteColumn removes a cell's versions at or before
`ts`; DeleteFamily removes, for one row, all of a family's versions at or
before `ts`. Re-sent mutations repeat their mutation_id and count once. The
result does not depend on the order of the log.

Scaling. Exact deletes meet their version by (cell, ts), a key that spreads a
hot cell over many tasks. The version limit is a `dense_rank() <= K` window
with a literal K, which Spark turns into a partial per-task top-K before the
shuffle, so a cell with billions of versions ships at most K ranks per task;
Puts tied on ts are resolved among those survivors. DeleteColumn and
DeleteFamily only ever remove a cell's oldest versions, so they are applied
after that top-K: for sorted versions S and threshold t,
topK(S with ts > t) = topK(S) with ts > t. This also holds when t itself is
ranked among the versions, as DeleteColumn is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.scans import running

CELL = ["table_name", "row_key", "family", "qualifier"]
VERSION = CELL + ["ts"]
KINDS = ("Put", "Delete", "DeleteColumn", "DeleteFamily")


def unique_mutations(mutations: DataFrame) -> DataFrame:
    """One row per mutation_id. Re-sends are exact copies of the original row,
    so whole-row distinct (a hash aggregate, combined map-side) suffices."""
    return mutations.distinct()


def _reason(declared: Column, no_qualifier: Column, no_value: Column) -> Column:
    kind = F.col("kind")
    return (
        F.when(~kind.isin(*KINDS) | kind.isNull(), F.lit("unknown_kind"))
        .when(declared.isNull(), F.lit("undeclared_family"))
        .when(no_qualifier & (kind != "DeleteFamily"), F.lit("missing_qualifier"))
        .when((kind == "Put") & no_value, F.lit("missing_value"))
    )


def _declared(families: DataFrame) -> DataFrame:
    """The catalog has a few rows per table. It goes to every task, since mutations dealt by family would meet in very few."""
    return F.broadcast(families.select("table_name", "family").distinct().withColumn("_declared", F.lit(True)))


def with_reject_reason(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """Add `reason`: the first rule the mutation breaks, or NULL if valid.

    'unknown_kind', 'undeclared_family' (exact, case-sensitive match against
    the catalog; the empty family included), 'missing_qualifier' (NULL
    qualifier on anything but DeleteFamily), 'missing_value' (Put without a
    value).
    """
    joined = mutations.join(_declared(families), ["table_name", "family"], "left")
    reason = _reason(F.col("_declared"), F.col("qualifier").isNull(), F.col("value").isNull())
    return joined.withColumn("reason", reason).drop("_declared")


def rejected_mutations(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """Mutations that cannot be applied, one per mutation_id, with the reason.
    Values are reduced to NULL flags before de-duplication, so long values
    are never shuffled."""
    slim = mutations.select(
        "mutation_id", "table_name", "row_key", "family", "kind",
        F.col("qualifier").isNull().alias("_no_q"), F.col("value").isNull().alias("_no_v"),
    ).distinct()
    joined = slim.join(_declared(families), ["table_name", "family"], "left")
    reason = _reason(F.col("_declared"), F.col("_no_q"), F.col("_no_v"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "mutation_id", "table_name", "row_key", "family", "kind", "reason"
    )


def valid_mutations(mutations: DataFrame, families: DataFrame, dedupe: bool = True) -> DataFrame:
    """The mutations that can be applied. With `dedupe` False, re-sent copies
    are kept: the cell state needs no de-duplication, since every step that
    builds it (max_by per version, distinct deletes, max delete times) gives
    the same result when a row appears twice."""
    source = unique_mutations(mutations) if dedupe else mutations
    tagged = with_reject_reason(source, families)
    return tagged.where(F.col("reason").isNull()).drop("reason")


def _limits(families: DataFrame) -> tuple[DataFrame, int]:
    limits = families.groupBy("table_name", "family").agg(F.max("max_versions").alias("max_versions"))
    top = limits.agg(F.max("max_versions")).first()[0]
    return F.broadcast(limits), int(top or 0)


def keep_newest(versions: DataFrame, families: DataFrame, version: str = "version") -> DataFrame:
    """Keep each cell's `max_versions` newest versions, numbered 1 (newest)
    up. `versions` may hold several Puts at one ts: the one with the largest
    mutation_id wins. Cells of families missing from `families` are dropped.

    Versions are ranked with dense_rank over ts, so Puts tied on ts share a
    rank; the literal bound lets Spark keep only the top ranks per task
    before the shuffle, and ties are resolved afterwards among the few rows
    left, inside the same partitioning (no further shuffle).
    """
    limits, top = _limits(families)
    newest_first = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    ranked = versions.join(limits, ["table_name", "family"]).withColumn(version, F.dense_rank().over(newest_first))
    kept = ranked.where((F.col(version) <= F.lit(top)) & (F.col(version) <= F.col("max_versions")))
    latest_write = Window.partitionBy(*CELL, "ts").orderBy(F.col("mutation_id").desc())
    return (
        kept.withColumn("_w", F.row_number().over(latest_write))
        .where(F.col("_w") == 1)
        .drop("_w", "max_versions")
    )


def _puts(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("kind") == "Put").select("mutation_id", *VERSION, "value")


def load_puts(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """The cell table a bulk load of the valid Puts gives (deletes ignored)."""
    valid = valid_mutations(mutations, families, dedupe=False)
    kept = keep_newest(_puts(valid), families)
    return kept.select(*VERSION, "value", F.col("version").cast("int"))


def apply_mutations(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """The cell table after the whole log: (table_name, row_key, family,
    qualifier, ts, value, version), one row per kept version."""
    valid = valid_mutations(mutations, families, dedupe=False)
    return cells_from_valid(valid, families)


def cells_from_valid(valid: DataFrame, families: DataFrame) -> DataFrame:
    """Cell state from validated mutations (re-sent copies may remain).

    Puts travel with the deletes of single versions and columns, so the mutations are read once for these and once, in few columns,
    for the DeleteFamily rows."""
    # A delete without a row key or a time removes nothing.
    of_cell = F.col("kind").isin("Delete", "DeleteColumn") & F.col("row_key").isNotNull() & F.col("ts").isNotNull()
    removal = F.when(F.col("kind") == "DeleteColumn", 2).when(F.col("kind") == "Delete", 1).otherwise(0)
    marked = (
        valid.where((F.col("kind") == "Put") | of_cell)
        .select("mutation_id", *VERSION, "value", removal.alias("_removal"))
        .withColumn("_removal", F.max("_removal").over(Window.partitionBy(*VERSION)))
    )
    # A DeleteColumn takes a place among the newest versions, but only places behind it are lost, and it empties those anyway.
    top = keep_newest(marked.where(F.col("_removal") != 1), families)
    column_cut = F.max(F.when(F.col("_removal") == 2, F.col("ts"))).over(Window.partitionBy(*CELL))
    family_cut = (
        valid.where(F.col("kind") == "DeleteFamily")
        .groupBy("table_name", "row_key", "family")
        .agg(F.max("ts").alias("_fam_cut"))
    )
    survived = (
        top.withColumn("_col_cut", column_cut)
        .where(F.col("_col_cut").isNull() | (F.col("ts") > F.col("_col_cut")))
        .join(family_cut, ["table_name", "row_key", "family"], "left")
        .where(F.col("_fam_cut").isNull() | (F.col("ts") > F.col("_fam_cut")))
    )
    # Removing a suffix of a cell's versions keeps the numbering of the rest.
    return survived.select(*VERSION, "value", F.col("version").cast("int"))


def value_periods(mutations: DataFrame, families: DataFrame) -> DataFrame:
    """(table_name, row_key, family, qualifier, value, valid_from, valid_to): each value a cell ever had, and from when until
    when (excluded) it was current; valid_to is NULL for current ones. Version limits do not apply.

    A value ends with the cell's next one, or with the first DeleteColumn or DeleteFamily at or after its own time. One running scan
    of each row's family, from new to old, finds both, and splits a hot row or cell over many tasks."""
    valid = valid_mutations(mutations, families, dedupe=False)
    exact = valid.where(F.col("kind") == "Delete").select(*VERSION).distinct()
    written = _puts(valid).groupBy(*VERSION).agg(F.max_by("value", "mutation_id").alias("value")).join(exact, VERSION, "left_anti")
    # A DeleteFamily has no qualifier here, also where the log gives one.
    of_column = F.when(F.col("kind") == "DeleteColumn", F.col("qualifier")).alias("qualifier")
    deletes = valid.where(F.col("kind").isin("DeleteColumn", "DeleteFamily")).select("table_name", "row_key", "family", of_column, "ts").distinct()
    log = written.withColumn("put", F.lit(1)).unionByName(deletes.withColumn("put", F.lit(0)), allowMissingColumns=True)
    # A delete comes before a value of the same time, which it ends at once.
    newest_first = [F.col("ts").desc(), F.col("put").asc(), F.col("qualifier").asc()]
    ended = running(log, ["table_name", "row_key", "family"], newest_first, {
        "cell_end": ("last", F.col("ts"), ["qualifier"]),
        "row_end": ("last", F.when(F.col("qualifier").isNull(), F.col("ts"))),
    })
    periods = ended.where("put = 1").select(*CELL, "value", F.col("ts").alias("valid_from"), F.least("cell_end", "row_end").alias("valid_to"))
    return periods.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cells whose newest version differs in ts or value: 'added', 'removed' or 'changed', with both versions.

    Both sides have one row per cell."""
    sides = [side.select(*CELL, F.col("ts").alias(f"{name}_ts"), F.col("value").alias(f"{name}_value")) for side, name in ((before, "old"), (after, "new"))]
    joined = sides[0].join(sides[1], CELL, "full")
    change = F.when(F.col("old_ts").isNull(), "added").when(F.col("new_ts").isNull(), "removed").otherwise("changed")
    same = F.col("old_ts").eqNullSafe(F.col("new_ts")) & F.col("old_value").eqNullSafe(F.col("new_value"))
    return joined.where(~same).select(*CELL, change.alias("change"), "old_ts", "old_value", "new_ts", "new_value")


def table_cells(cells: DataFrame, table: str) -> DataFrame:
    return cells.where(F.col("table_name") == table)


def newest(cells: DataFrame) -> DataFrame:
    """The newest version of each cell."""
    return cells.where(F.col("version") == 1)


def get_versions(cells: DataFrame, table: str, rows: Column, columns: list[tuple[str, str]]) -> DataFrame:
    """Every retained version of the given columns of the rows `rows` selects."""
    wanted = F.lit(False)
    for fam, qual in columns:
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return table_cells(cells, table).where(rows & wanted)


def range_scan(cells: DataFrame, table: str, start: str | None, stop: str | None, include_stop: bool = False) -> DataFrame:
    """Newest cells of rows with start <= row_key < stop (byte order); an absent
    bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & ((F.col("row_key") <= stop) if include_stop else (F.col("row_key") < stop))
    return newest(table_cells(cells, table).where(cond))


_COMPARE = {
    "=": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def filter_rows(
    cells: DataFrame, table: str, family: str, qualifier: str, op: str, value: str, filter_if_missing: bool = False
) -> DataFrame:
    """Newest cells of the rows whose tested column's newest value passes.
    Rows without the column pass unless `filter_if_missing`."""
    current = newest(table_cells(cells, table))
    tested = current.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    failing = tested.where(~_COMPARE[op](F.col("value"), F.lit(value))).select("row_key")
    passing = current.join(failing, "row_key", "left_anti")
    if filter_if_missing:
        passing = passing.join(tested.select("row_key"), "row_key", "left_semi")
    return passing


def filter_cells(cells: DataFrame, table: str, family: str, qualifier: str, op: str, value: str) -> DataFrame:
    """Only the tested cells whose newest value passes."""
    current = newest(table_cells(cells, table))
    return current.where(
        (F.col("family") == family) & (F.col("qualifier") == qualifier) & _COMPARE[op](F.col("value"), F.lit(value))
    )


def wide_rows(cells: DataFrame, table: str) -> DataFrame:
    """Each row as a map 'family:qualifier' -> newest value, with its size."""
    current = newest(table_cells(cells, table))
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    grouped = current.groupBy("row_key").agg(F.map_from_entries(F.collect_list(entry)).alias("cols"))
    return grouped.select("row_key", "cols", F.size("cols").cast("int").alias("n_cells"))


def delete_latest(cells: DataFrame, table: str, rows: Column, family: str, qualifier: str) -> DataFrame:
    """Remove the newest retained version of the chosen cells, exposing the
    previous one. Trimmed versions are gone for good and never return."""
    target = (
        (F.col("table_name") == table) & rows & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    hit = target & (F.col("version") == 1)
    remaining = cells.where(~hit)
    shifted = F.when(target, F.col("version") - 1).otherwise(F.col("version"))
    return remaining.withColumn("version", shifted.cast("int"))


def delete_column(cells: DataFrame, table: str, rows: Column, family: str, qualifier: str) -> DataFrame:
    """Remove every version of one column from the chosen rows."""
    target = (F.col("table_name") == table) & rows & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return cells.where(~target)


def delete_family(cells: DataFrame, table: str, rows: Column, family: str) -> DataFrame:
    """Remove every cell of one family from the chosen rows."""
    target = (F.col("table_name") == table) & rows & (F.col("family") == family)
    return cells.where(~target)


def final_families(families: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after applying `changes` in change_id order: 'modify' sets a
    limit, 'add' declares a family, 'delete' removes it. The last add or delete
    decides whether a family is declared, the last change its limit; changing an undeclared
    family does nothing."""
    declares = F.col("action").isin("add", "delete")
    last = changes.groupBy("table_name", "family").agg(
        F.max_by("max_versions", "change_id").alias("_limit"),
        F.max_by("action", F.when(declares, F.col("change_id"))).alias("_declares"),
        F.lit(True).alias("_changed"),
    )
    merged = families.join(last, ["table_name", "family"], "full")
    keep = F.when(F.col("_declares").isNull(), F.col("max_versions").isNotNull()).otherwise(F.col("_declares") == "add")
    limit = F.when(F.col("_changed"), F.col("_limit")).otherwise(F.col("max_versions"))
    return merged.where(keep).select("table_name", "family", limit.cast("int").alias("max_versions"))


def deleted_families(changes: DataFrame) -> DataFrame:
    """(table_name, family) pairs that some change deletes. Their cells are
    gone even if a later change declares the family again."""
    return changes.where(F.col("action") == "delete").select("table_name", "family").distinct()


def alter_families(cells: DataFrame, families: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply `changes` to the catalog and the cells: cells of deleted
    families go, then every cell is trimmed to its family's final limit."""
    new_families = final_families(families, changes)
    kept = cells.join(deleted_families(changes), ["table_name", "family"], "left_anti")
    return enforce_limits(kept, new_families), new_families


def enforce_limits(cells: DataFrame, families: DataFrame) -> DataFrame:
    """Drop cells of undeclared families and versions beyond each family's
    limit. Limits only trim: versions trimmed earlier are not in `cells`."""
    limits = F.broadcast(families.select("table_name", "family", "max_versions"))
    kept = cells.join(limits, ["table_name", "family"]).where(F.col("version") <= F.col("max_versions"))
    return kept.drop("max_versions")


def drop_family(cells: DataFrame, families: DataFrame, table: str, family: str) -> tuple[DataFrame, DataFrame]:
    """Remove a family's declaration and all its cells from one table."""
    gone = (F.col("table_name") == table) & (F.col("family") == family)
    return cells.where(~gone), families.where(~gone)
