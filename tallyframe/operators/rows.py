"""Row-wise operators and executor-side callbacks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import ship_package


def map_rows(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row in, one row out: the given column expressions."""
    return df.select(*[c.alias(n) for n, c in columns.items()])


def flat_map(df: DataFrame, array: Column, keep: list[str] | None = None, alias: str = "value", with_position: bool = False) -> DataFrame:
    """One row in, zero or more out: one row per element of `array`."""
    keep = keep or []
    if with_position:
        return df.select(*keep, F.posexplode(array).alias("pos", alias))
    return df.select(*keep, F.explode(array).alias(alias))


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def map_values(df: DataFrame, value: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace column `value` by fn(value), keeping the other columns (the key)."""
    return df.withColumn(value, fn(F.col(value)))


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Run user code once per partition over Arrow batches of its rows.

    `fn` must give the same rows however the input is split, since Spark may
    split or retry partitions.
    """
    ship_package(df.sparkSession)
    return df.mapInPandas(fn, schema)


def foreach_row(df: DataFrame, callback: Callable) -> None:
    """Call `callback(row)` on the executors for every row, for its side
    effects. Tasks can be retried, so the callback must be idempotent."""
    ship_package(df.sparkSession)
    df.foreach(callback)


def foreach_partition(df: DataFrame, callback: Callable) -> None:
    """Call `callback(rows)` once per partition with an iterator of its rows,
    e.g. to write them in bulk. It must be idempotent under task retries."""
    ship_package(df.sparkSession)
    df.foreachPartition(callback)
