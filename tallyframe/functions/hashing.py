"""Seeded hashes for reproducible sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash32(seed: int | str, value: Column | str) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:' || value).

    The result lies in [0, 2^32) and depends only on the seed and the value, so a
    filter or order on it selects the same rows however the data is split.
    """
    value = F.col(value) if isinstance(value, str) else value
    digest = F.md5(F.concat(F.lit(f"{seed}:"), value.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
