"""Order, slices, rule-based placement and sampling.

A DataFrame has no inherent order, so every order-dependent operator takes
explicit ordering columns, ended by a unique tie-break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.hashing import seeded_hash32
from tallyframe.operators.positions import slice_of, with_positions


def sort_into(df: DataFrame, order: list[Column], num_partitions: int) -> DataFrame:
    """Global sort into `num_partitions` ordered partitions (range-partitioned,
    each sorted); partition i holds keys before those of partition i + 1."""
    return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(*order)


def sort_with_positions(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """All rows with their 0-based place in the global order."""
    return with_positions(df, order, pos)


def top_n(df: DataFrame, order: list[Column], n: int, rank: str | None = "rank") -> DataFrame:
    """The first n rows of `order`, without a full sort (each task keeps its own
    n best, then they are merged). With `rank`, adds 1..n."""
    top = df.orderBy(*order).limit(n)
    if rank is None:
        return top
    # At most n rows reach this window.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def take_ordered(df: DataFrame, order: list[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first n rows in `order` with their 0-based place."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(pos, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def first_row(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row in `order`; no rows for empty input."""
    return df.orderBy(*order).limit(1)


def with_slices(df: DataFrame, order: list[Column], n_slices: int, pos: str = "pos", slice_name: str = "slice") -> DataFrame:
    """Rows in `order` cut into n contiguous slices the way a parallelized
    collection is: position p of N lands in slice ((p + 1) * n - 1) div N."""
    placed = with_positions(df, order, pos)
    total = placed.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return (
        placed.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .withColumn(slice_name, slice_of(pos, "_total", n_slices))
        .drop("_k", "_total")
    )


def glom(df: DataFrame, slice_col: str, n_slices: int, value: str, pos: str, alias: str = "values") -> DataFrame:
    """One row per slice 0..n-1, empty slices included: its row count and its
    values as one array in `pos` order. Each slice's array is built in one
    task, so this is for slices that fit in memory."""
    spark: SparkSession = df.sparkSession
    grouped = df.groupBy(slice_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list(F.struct(F.col(pos), F.col(value)))).alias("_a"),
    )
    slices = spark.range(n_slices).select(F.col("id").cast("int").alias(slice_col))
    return slices.join(grouped, slice_col, "left").select(
        F.col(slice_col).cast("int"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.transform("_a", lambda x: x[value]), F.array().cast(f"array<{df.schema[value].dataType.simpleString()}>")).alias(alias),
    )


def partition_by_rule(df: DataFrame, rule: Column, num_partitions: int) -> DataFrame:
    """Place each row in the partition whose index `rule` gives (0-based)."""
    return df.repartitionById(num_partitions, rule)


def sample_fraction(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """Each row independently with probability `fraction`, decided by a seeded
    hash of a unique id, so the sample is reproducible and independent of
    partitioning."""
    return df.where(seeded_hash32(seed, id_col).cast("double") < F.lit(float(fraction) * 2.0**32))


def take_sample(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly n rows without replacement (all if fewer): the n smallest seeded
    hashes of a unique id, ties by the id."""
    return df.withColumn("_h", seeded_hash32(seed, id_col)).orderBy("_h", id_col).limit(n).drop("_h")


def take_sample_with_replacement(spark: SparkSession, df: DataFrame, order: list[Column], n: int, seed: int = 42) -> DataFrame:
    """n draws with replacement: draw i takes the row at position
    floor(h(i) * N / 2^32) of the N rows in `order`. Adds column `draw`."""
    placed = with_positions(df, order, "_pos")
    total = placed.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    draws = (
        spark.range(n)
        .select(F.col("id").cast("int").alias("draw"))
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("_n") > 0)
        .withColumn("_pos", F.shiftright(seeded_hash32(seed, "draw") * F.col("_n"), 32))
    )
    return draws.join(placed, "_pos").drop("_pos", "_k", "_n")
