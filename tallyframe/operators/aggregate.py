"""Keyed and whole-dataset aggregations.

All of them are built-in aggregate expressions, so Spark computes a partial
aggregate in every task and shuffles one row per key and task; a very frequent
key never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


def _cols(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def reduce_by_key(df: DataFrame, keys: str | list[str], value: str, merge: str = "sum", alias: str | None = None) -> DataFrame:
    """Merge each key's values with an associative, commutative function:
    'sum' (64-bit), 'min' or 'max'."""
    agg = _MERGES[merge](value)
    if merge == "sum":
        agg = agg.cast("long")
    return df.groupBy(*_cols(keys)).agg(agg.alias(alias or value))


def aggregate_by_key(
    df: DataFrame,
    keys: str | list[str],
    slice_col: Column | str,
    within: Column,
    between: str = "sum",
    zero: int = 0,
    alias: str = "value",
) -> DataFrame:
    """Aggregate per key in two steps: `within` (an aggregate expression)
    once per key and slice, starting from `zero` once per key and slice, then
    `between` ('sum', 'min' or 'max') across a key's slices.

    The slice is an explicit column, never the physical partition, so the
    result does not depend on how Spark splits the data.
    """
    slice_col = F.col(slice_col) if isinstance(slice_col, str) else slice_col
    per_slice = df.groupBy(*_cols(keys), slice_col.alias("_slice")).agg((within + F.lit(zero)).alias("_part"))
    return per_slice.groupBy(*_cols(keys)).agg(_MERGES[between]("_part").alias(alias))


def combine_by_key(
    df: DataFrame,
    keys: str | list[str],
    create: dict[str, Column],
    merge: dict[str, Column],
    finish: dict[str, Column],
) -> DataFrame:
    """Aggregate per key through an accumulator whose type may differ from the
    values: `create` projects each row to accumulator fields, `merge` gives the
    built-in aggregate that combines each field, and `finish` turns the merged
    fields into output columns. Example, a mean: create {s: v, n: 1}, merge
    {s: sum(s), n: sum(n)}, finish {mean: s / n}."""
    projected = df.select(*_cols(keys), *[c.alias(n) for n, c in create.items()])
    merged = projected.groupBy(*_cols(keys)).agg(*[c.alias(n) for n, c in merge.items()])
    return merged.select(*_cols(keys), *[c.alias(n) for n, c in finish.items()])


def count_by_key(df: DataFrame, keys: str | list[str], alias: str = "n") -> DataFrame:
    """Rows per key, values ignored; the result stays distributed."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias))


def group_rows(df: DataFrame, key: Column, order: list[str], alias: str = "rows") -> DataFrame:
    """Whole rows grouped under a computed key, as an array of structs sorted
    by `order` (NULL values are kept inside the structs). A group must fit in
    one task; use an aggregate instead when only a summary is needed."""
    fields = [F.col(c) for c in order] + [F.col(c) for c in df.columns if c not in order]
    grouped = df.groupBy(key.alias("key")).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(alias))
    return grouped


def group_values(df: DataFrame, keys: str | list[str], value: str, order: list[str], alias: str = "values") -> DataFrame:
    """A key's values as one array, duplicates kept, ordered by `order`."""
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    grouped = df.groupBy(*_cols(keys)).agg(F.array_sort(F.collect_list(packed)).alias("_a"))
    return grouped.select(*_cols(keys), F.transform("_a", lambda x: x["_v"]).alias(alias))


def reduce_all(df: DataFrame, value: str, merge: str = "sum", alias: str | None = None) -> DataFrame:
    """Merge every row into one value; one row, NULL on empty input."""
    agg = _MERGES[merge](value)
    if merge == "sum":
        agg = agg.cast("long")
    return df.agg(agg.alias(alias or value))


def fold_sum(df: DataFrame, value: str, zero: int, slices: int, alias: str = "folded") -> DataFrame:
    """A fold whose start value is applied once per slice and once at the
    merge: sum + zero * (slices + 1). Empty input gives zero * (slices + 1)."""
    return df.agg((F.coalesce(F.sum(value), F.lit(0)) + F.lit(zero * (slices + 1))).alias(alias))


def fold(df: DataFrame, value: str, zero: int, slices: int, merge: str = "sum", alias: str = "folded") -> DataFrame:
    """Fold with 'sum', 'min' or 'max'; only the sum depends on the slice count."""
    if merge == "sum":
        return fold_sum(df, value, zero, slices, alias)
    agg = _MERGES[merge](value)
    pick = F.least if merge == "min" else F.greatest
    return df.agg(pick(F.coalesce(agg, F.lit(zero)), F.lit(zero)).alias(alias))


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows (NULLs compare equal)."""
    return (df.select(*columns) if columns else df).distinct()
