"""Joins and set operations on keyed DataFrames.

Joins match NULL keys with each other by default (null-safe equality), as
pair-RDD joins do; pass `null_safe=False` for SQL equality. The output keeps
one key column, taken from the side whose rows are all preserved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cond(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool):
    parts = [
        left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str, null_safe: bool) -> DataFrame:
    if not null_safe:
        return left.join(right, keys, how)
    l = left.alias("_l")
    r = right.alias("_r")
    joined = l.join(r, _cond(l, r, keys, True), how)
    key_side = "_r" if how == "right" else "_l"
    left_rest = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    right_rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"{key_side}.{k}").alias(k) for k in keys], *left_rest, *right_rest)


def join_inner(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Pairs of rows whose keys are on both sides; repeated keys give every pairing."""
    return _join(left, right, keys, "inner", null_safe)


def join_left(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Every left row, with matching right rows or NULLs."""
    return _join(left, right, keys, "left", null_safe)


def join_right(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Every right row, with matching left rows or NULLs."""
    return _join(left, right, keys, "right", null_safe)


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both inputs concatenated by column name, duplicates kept."""
    return left.unionByName(right)


def intersect_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return left.intersect(right)


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows with no equal row on the right; left repeats are kept and
    NULLs compare equal (unlike EXCEPT, which drops repeats, and EXCEPT ALL,
    which subtracts counts)."""
    keys = left.columns
    l = left.alias("_l")
    r = right.select(*keys).distinct().alias("_r")
    return l.join(r, _cond(l, r, keys, True), "left_anti").select(*[F.col(f"_l.{c}") for c in keys])
