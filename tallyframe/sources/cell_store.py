"""Stored cell tables: one Spark catalog table for each, in the namespace that its name gives.

The cell table `core:user_profile` is the catalog table `user_profile` in the namespace `core` (with the store's prefix).
It holds the valid mutations, partitioned by family and batch and sorted by row key; its properties hold the families' version
limits. The visible cells are derived on read, because a late delete may bring back a version that a limit
had hidden. A merge writes the partitions of its batch only, and writes them anew if the batch comes again.

With a persistent catalog the tables outlive the application. Without one, `create_tables` finds stored
partitions again.
"""

from __future__ import annotations

import re
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import cells as C

_ROWS = "mutation_id bigint, row_key string, qualifier string, ts bigint, kind string, value string, family string, batch bigint"
_COLUMNS = ["mutation_id", "row_key", "qualifier", "ts", "kind", "value", "family", "batch"]
_NAME, _LIMIT = "cells.table", "cells.versions."


def _identifier(name: str) -> str:
    """The name as the catalog takes it: if it has other characters, they are replaced and a checksum keeps it unique."""
    plain = re.sub("[^a-z0-9_]", "_", name.lower())
    return plain if plain == name else f"{plain}_{zlib.crc32(name.encode()):08x}"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CellStore:
    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        """A store in the folder `root`. Its namespaces begin with `prefix`, by default one made from `root`."""
        self.spark, self.root = spark, root.rstrip("/")
        self.prefix = prefix if prefix is not None else f"cells_{zlib.crc32(self.root.encode()):08x}_"

    def _place(self, table: str) -> tuple[str, str]:
        namespace, _, name = table.rpartition(":")
        return self.prefix + _identifier(namespace or "default"), _identifier(name)

    def _catalog_name(self, table: str) -> str:
        return ".".join(f"`{part}`" for part in self._place(table))

    def _limits(self) -> dict[str, dict[str, int]]:
        """The stored tables with their families' version limits."""
        found = {}
        for (namespace,) in self.spark.sql(f"SHOW NAMESPACES LIKE {_quoted(self.prefix + '*')}").collect():
            for table in self.spark.sql(f"SHOW TABLES IN `{namespace}`").where("not isTemporary").collect():
                properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{table['tableName']}`").collect()}
                found[properties[_NAME]] = {k.removeprefix(_LIMIT): int(v) for k, v in properties.items() if k.startswith(_LIMIT)}
        return found

    def stored_tables(self) -> set[str]:
        return set(self._limits())

    def read_families(self) -> DataFrame:
        """(table_name, family, max_versions) of all stored tables."""
        rows = [(t, f, n) for t, families in self._limits().items() for f, n in families.items()]
        return self.spark.createDataFrame(rows, "table_name string, family string, max_versions int")

    def create_tables(self, families: DataFrame, exist_ok: bool = False) -> None:
        """Create the missing namespaces, and the declared tables with their families and limits.

        Refuses if one of the tables exists, unless `exist_ok` says to leave it as it is.
        """
        wanted: dict[str, dict[str, int]] = {}
        for r in families.select("table_name", "family", "max_versions").collect():  # a few rows per table
            wanted.setdefault(r["table_name"], {})[r["family"]] = r["max_versions"]
        known = self.stored_tables()
        if known & wanted.keys() and not exist_ok:
            raise FileExistsError(f"cell tables already exist: {sorted(known & wanted.keys())}")
        for table in wanted.keys() - known:
            namespace, name = self._place(table)
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_quoted(f'{self.root}/{namespace}')}")
            properties = ", ".join(f"{_quoted(k)} = {_quoted(str(v))}" for k, v in [(_NAME, table), *((_LIMIT + f, n) for f, n in wanted[table].items())])
            self.spark.sql(
                f"CREATE TABLE `{namespace}`.`{name}` ({_ROWS}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY (family, batch) LOCATION {_quoted(f'{self.root}/{namespace}/{name}')} TBLPROPERTIES ({properties})"
            )
            self.spark.createDataFrame([], _ROWS).write.insertInto(f"`{namespace}`.`{name}`")  # makes the folder, if it is new
            self.spark.sql(f"MSCK REPAIR TABLE `{namespace}`.`{name}`")

    def _write(self, table: str, rows: DataFrame, batch: int) -> None:
        order = ["family", "batch", "row_key", "qualifier", "ts"]
        placed = rows.withColumn("batch", F.lit(batch).cast("long")).select(_COLUMNS)
        # By all of the order, so that a row with very many mutations is written by several tasks.
        placed.repartitionByRange("family", "row_key", "qualifier", "ts").sortWithinPartitions(*order).write.insertInto(self._catalog_name(table), overwrite=True)

    def load(self, cells: DataFrame) -> None:
        """Fill new tables with cell versions, which count as Puts older than any mutation."""
        puts = cells.withColumn("mutation_id", F.lit(-1).cast("long")).withColumn("kind", F.lit("Put"))
        for table in self.stored_tables():
            self._write(table, puts.where(F.col("table_name") == table), -1)

    def merge(self, mutations: DataFrame, batch: int) -> None:
        """Add one batch of mutations to the tables. Those that cannot be applied go to the quarantine, with the reason.

        The batch is read once. If it comes again under the same number, it changes nothing.
        """
        tagged = C.with_reject_reason(mutations, self.read_families()).persist()
        try:
            rejects = tagged.where("reason is not null").select("mutation_id", "table_name", "row_key", "family", "kind", "reason").distinct()
            rejects.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch}")
            valid = tagged.where("reason is null")
            for (table,) in valid.select("table_name").distinct().collect():
                self._write(table, valid.where(F.col("table_name") == table), batch)
        finally:
            tagged.unpersist()

    def read_mutations(self) -> DataFrame:
        """All stored mutations, with their `table_name`."""
        tables = [self.spark.table(self._catalog_name(t)).withColumn("table_name", F.lit(t)) for t in sorted(self.stored_tables())]
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], f"{_ROWS}, table_name string")

    def current_cells(self) -> DataFrame:
        """The visible cells: what was loaded and merged, after deletes and limits."""
        return C.cells_from_valid(self.read_mutations(), self.read_families())

    def _batches(self, table: str, family: str) -> list[int]:
        """The batches with mutations of a family, from the catalog alone."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._catalog_name(table)} PARTITION (family = {_quoted(family)})").collect()
        return [int(partition.rpartition("=")[2]) for (partition,) in partitions]

    def _drop(self, table: str, family: str, before: int | None = None) -> None:
        """Take a family's partitions out of the table. Their files are left for whoever owns the folder."""
        name = self._catalog_name(table)
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            if re.fullmatch(f"family={re.escape(family)}/batch=(-?[0-9]+)", partition) and (before is None or int(partition.rpartition("=")[2]) < before):
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (family = {_quoted(family)}, batch = {partition.rpartition('=')[2]})")

    def drop_family(self, table: str, family: str) -> None:
        """Remove a family's declaration and all its cells from one table; nothing else is read or written."""
        self._drop(table, family)
        self.spark.sql(f"ALTER TABLE {self._catalog_name(table)} UNSET TBLPROPERTIES IF EXISTS ({_quoted(_LIMIT + family)})")

    def alter_families(self, changes: DataFrame) -> None:
        """Apply schema changes. Only the cells of changed families are rewritten, so that what a limit trims stays away."""
        before = self._limits()
        after: dict[str, dict[str, int]] = {t: {} for t in before}
        for r in C.final_families(self.read_families(), changes).collect():
            after.setdefault(r["table_name"], {})[r["family"]] = r["max_versions"]
        gone = {tuple(r) for r in C.deleted_families(changes).collect()}
        changed = [(t, f) for t, families in before.items() for f, n in families.items() if after[t].get(f) != n or (t, f) in gone]
        kept = [pair for pair in changed if pair not in gone]
        if kept:
            wanted = reduce(lambda a, b: a | b, [(F.col("table_name") == t) & (F.col("family") == f) for t, f in kept])
            limits = self.spark.createDataFrame([(t, f, after[t][f]) for t, f in kept], "table_name string, family string, max_versions int")
            stored = self.read_mutations().where(wanted)
            last = max((batch for pair in kept for batch in self._batches(*pair)), default=0)
            cells = C.enforce_limits(C.cells_from_valid(stored, self.read_families()), limits).withColumn("mutation_id", F.lit(-1).cast("long")).withColumn("kind", F.lit("Put")).checkpoint()
            for table in {t for t, _ in kept}:
                self._write(table, cells.where(F.col("table_name") == table), last + 1)
            for table, family in kept:
                self._drop(table, family, last + 1)
        for table, family in gone & set(changed):
            self.drop_family(table, family)
        created = [(t, f, n) for t, families in after.items() if t not in before for f, n in families.items()]
        if created:
            self.create_tables(self.spark.createDataFrame(created, "table_name string, family string, max_versions int"))
        for table in before:
            if after[table]:
                properties = ", ".join(f"{_quoted(_LIMIT + f)} = {_quoted(str(n))}" for f, n in after[table].items())
                self.spark.sql(f"ALTER TABLE {self._catalog_name(table)} SET TBLPROPERTIES ({properties})")

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")
