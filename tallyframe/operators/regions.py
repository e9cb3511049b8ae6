"""Divide cell tables into regions of neighbouring rows of similar size, and find what was current beside a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.scans import running

REGION_BYTES = 1 << 20


def row_regions(cells: DataFrame, region_bytes: int = REGION_BYTES) -> DataFrame:
    """(table_name, row_key, row_bytes, region): regions are numbered in key order from 0, and no row is split.

    A region with more than one row holds at most `region_bytes`, and a table has at most one region for each half of that, and one.
    Rows are laid end to end and belong to the half in which they start. A row that covers all of the next half, where no
    other can start, is that half's region. So only running sums are needed, over many tasks even for one table.
    """
    half = region_bytes // 2
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("row_key", "family", "qualifier", "value")), F.lit(0).cast("long"))
    rows = cells.groupBy("table_name", "row_key").agg(F.sum(size).alias("row_bytes"))
    placed = running(rows, ["table_name"], [F.col("row_key").asc()], {"end": ("sum", F.col("row_bytes"))}, include_current=True)
    slot = F.floor((F.col("end") - F.col("row_bytes")) / half)
    slots = placed.withColumn("slot", slot + (F.col("end") > (slot + 2) * half).cast("long")).drop("end")
    used = slots.select("table_name", "slot").distinct()
    numbers = running(used, ["table_name"], [F.col("slot").asc()], {"region": ("sum", F.lit(1).cast("long"))})
    numbered = numbers.withColumn("region", F.coalesce("region", F.lit(0).cast("long")))
    return slots.join(numbered, ["table_name", "slot"]).select("table_name", "row_key", "row_bytes", "region")


def write_regions(cells: DataFrame, regions: DataFrame, path: str) -> None:
    """Store cells in the order of their tables, regions and keys. Parquet keeps each row group's least and greatest key."""
    placed = cells.join(regions.select("table_name", "row_key", "region"), ["table_name", "row_key"])
    order = ["table_name", "region", "row_key", "family", "qualifier"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.write.option("parquet.block.size", 16 * REGION_BYTES).partitionBy("table_name").parquet(path)


def read_row(spark: SparkSession, path: str, table: str, row_key: str) -> DataFrame:
    """One row's stored cells: its table's folder is the only one listed, and only row groups that may hold the key are read."""
    return spark.read.parquet(path).where((F.col("table_name") == table) & (F.col("row_key") == row_key))


def readings_in_context(periods: DataFrame, reading: tuple[str, str], context: dict[str, tuple[str, str]]) -> DataFrame:
    """(row_key, read_at, reading, and each name of `context`): what the row's other columns held at each new value of `reading`.

    `periods` are the value periods of one table. Columns are (family, qualifier). A value counts from its start, included, to its
    end, excluded; later ones never show. One scan along each row finds all columns, and splits a row with very many readings over tasks.
    """

    def column(pair: tuple[str, str]):
        return (F.col("family") == pair[0]) & (F.col("qualifier") == pair[1])

    name = F.coalesce(*[F.when(column(pair), F.lit(n)) for n, pair in context.items()])
    tagged = periods.select("row_key", "value", "valid_from", "valid_to", name.alias("name"), column(reading).alias("is_reading")).where("name is not null or is_reading")
    # At one instant values end first, then others begin, then readings look at them.
    begins = tagged.where("name is not null").select("row_key", F.col("valid_from").alias("at"), F.lit(1).alias("step"), "name", "value")
    ends = tagged.where("name is not null and valid_to is not null").select("row_key", F.col("valid_to").alias("at"), F.lit(0).alias("step"), "name", F.lit(None).cast("string").alias("value"))
    reads = tagged.where("is_reading").select("row_key", F.col("valid_from").alias("at"), F.lit(2).alias("step"), F.lit("").alias("name"), "value")
    current = {f"_{n}": ("last", F.when(F.col("name") == n, F.struct("value"))) for n in context}
    seen = running(begins.union(ends).union(reads), ["row_key"], [F.col(c).asc() for c in ("at", "step", "name")], current)
    return seen.where("step = 2").select("row_key", F.col("at").alias("read_at"), F.col("value").alias("reading"), *[F.col(f"_{n}.value").alias(n) for n in context])
