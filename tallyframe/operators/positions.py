"""Global row positions and contiguous slices without a single-task window.

An unpartitioned `row_number()` moves every row into one task. Instead the
rows are range-partitioned and sorted in parallel, tagged with
`monotonically_increasing_id` (partition index in the high bits, index within
the partition in the low bits), and saved once with a reliable checkpoint so
the sampled range boundaries cannot change between uses. A per-partition count
(one row per partition, a size bound known in advance) gives each partition's
starting offset, and position = offset + index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import shared_dir

# monotonically_increasing_id keeps the partition index above this bit and the
# row's index within its partition below it.
ID_PARTITION_SHIFT = 33


def with_positions(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Add a 0-based BIGINT column `pos` giving each row's place in `order`.

    `order` must be a total order (end it with a unique tie-break) for the
    positions to be reproducible.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), ID_PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running sum over this small table is cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_rid").bitwiseAND(F.lit((1 << ID_PARTITION_SHIFT) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos, (F.col("_offset") + local).cast("long"))
        .drop("_rid", "_part", "_offset")
    )


def slice_of(pos: str, total: str, n_slices: int) -> Column:
    """Slice of the 0-based position in column `pos` when `total` rows are cut into
    `n_slices` contiguous slices, as a parallelized collection is:
    ((p + 1) * n - 1) div N. Five rows in two slices split 2 + 3."""
    return F.expr(f"CAST((({pos} + 1) * {int(n_slices)} - 1) DIV {total} AS INT)")
