"""Path expressions for slash-separated file and node paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parent_path(path: Column | str) -> Column:
    """The path up to its last '/', or '/' for a top-level path."""
    path = _col(path)
    head = F.regexp_replace(path, "/[^/]*$", "")
    return F.when(head == F.lit(""), F.lit("/")).otherwise(head)


def base_name(path: Column | str) -> Column:
    """The part of the path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def ancestor_dirs(path: Column | str) -> Column:
    """Every proper ancestor folder of an absolute path, '/' included.

    '/a/b/c.txt' gives ['/', '/a', '/a/b'].
    """
    path = _col(path)
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    n_dirs = F.size(parts) - 1
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(n_dirs, F.lit(1))),
        lambda k: F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, k), "/")),
    )
    return F.when(n_dirs <= 0, F.array(F.lit("/"))).otherwise(
        F.concat(F.array(F.lit("/")), prefixes)
    )
