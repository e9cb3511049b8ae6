"""Running aggregates within keys that stay parallel when one key is huge.

A window `partitionBy(key).orderBy(t)` puts every row of a key in one task.
Here the rows are range-partitioned on (key, order), so a hot key spreads
over many tasks, and saved once (a reliable checkpoint, so the sampled
range bounds hold). Running values are computed within each partition. A key
that began in an earlier partition gets one more row, before its own, with its
totals so far. Few keys do, so little more than the rows themselves is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.positions import ID_PARTITION_SHIFT
from tallyframe.session import shared_dir

_KINDS = ("max", "min", "sum", "last")


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    specs: dict[str, tuple[str, Column] | tuple[str, Column, list[str]]],
    include_current: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each row, aggregates over the rows before it (or up to and
    including it) among rows with the same `keys`, in `order`.

    `specs` maps an output name to (kind, column): 'max', 'min' and 'sum' of
    the column, or 'last', its last non-NULL value. A third entry names further
    columns in which the rows must be equal too. `order` must be a total order
    within a key.
    """
    shared_dir(df.sparkSession)
    for kind, *_ in specs.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind}")
    range_cols = [*[F.col(k) for k in keys], *order]
    # Without an explicit count, adaptive execution may merge small ranges;
    # merged ranges stay contiguous, so partition order is still key order.
    spread = (
        df.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else df.repartitionByRange(*range_cols)
    )
    tagged = (
        spread
        .sortWithinPartitions(*range_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", ID_PARTITION_SHIFT))
        .checkpoint(eager=True)
    )
    start = F.shiftleft("_part", ID_PARTITION_SHIFT)
    # Only the first key of a partition can have rows in earlier ones: a table of one row per partition at most.
    # As a struct, keys with NULLs equal each other in the join.
    keyed = tagged.withColumn("_key", F.struct(*keys) if keys else F.lit(0))
    firsts = keyed.where(F.col("_rid") == start).select("_key").distinct()
    crossing = keyed.join(F.broadcast(firsts), "_key", "left_semi")

    def aggregate(kind: str, value: Column) -> Column:
        return F.last(value, ignorenulls=True) if kind == "last" else {"max": F.max, "min": F.min, "sum": F.sum}[kind](value)

    groups: dict[tuple[str, ...], dict[str, tuple[str, Column]]] = {}
    for name, (kind, column, *within) in specs.items():
        groups.setdefault((*keys, *(within[0] if within else ())), {})[name] = (kind, column)
    found = tagged
    for group, wanted in groups.items():
        inputs = [column.alias(f"_in_{name}") for name, (_, column) in wanted.items()]
        totals = []
        for name, (kind, _) in wanted.items():
            value = F.col(f"_in_{name}")
            total = F.max_by(value, F.when(value.isNotNull(), F.col("_rid"))) if kind == "last" else aggregate(kind, value)
            totals.append(total.alias(f"_tot_{name}"))
        earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        carried = crossing.select("_rid", "_part", *group, *inputs).groupBy("_part", *group).agg(*totals).select(
            "_part", *group, (start - 1).alias("_rid"),
            *[aggregate(kind, F.col(f"_tot_{name}")).over(earlier).alias(f"_in_{name}") for name, (kind, _) in wanted.items()],
        )
        # What earlier partitions give stands before the partition's own rows.
        rows = found.select("*", *inputs).unionByName(carried, allowMissingColumns=True)
        local = Window.partitionBy("_part", *group).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        values = {name: aggregate(kind, F.col(f"_in_{name}")).over(local) for name, (kind, _) in wanted.items()}
        found = rows.withColumns(values).where(F.col("_rid") >= start).drop(*[f"_in_{name}" for name in wanted])
    return found.drop("_rid", "_part")
