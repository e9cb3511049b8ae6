"""Run a user's mapper and reducer, MapReduce style, on Spark.

The mapper turns one input row into any number of (key, value) pairs; the
reducer turns a key and an iterable of values into one value. Both are plain
Python functions and run unchanged inside Arrow-batched Python workers.

A `combiner`, if given, also runs map-side on the pairs of a task, any number of times
for one key; its results must be values that the reducer can take in place of what it saw, so the
shuffle carries about one row per key per task. The reduce side walks each
key-sorted partition as a stream and hands the reducer a lazy iterator over
the key's values, so no key's values are ever held in memory together.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from tallyframe.session import ship_package

Mapper = Callable[..., Iterable[tuple[Any, Any]]]
Reducer = Callable[[Any, Iterable[Any]], Any]

# Map-side combining keeps at most this many keys before flushing them.
_COMBINE_KEYS = 200_000
# Rows per output batch.
_BATCH = 10_000


def map_reduce(
    df: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    inputs: list[str],
    key_type: str = "string",
    value_type: str = "bigint",
    combiner: Reducer | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply `mapper(*row[inputs])` to each row, then `reducer(key, values)`
    per key. Returns (key, value)."""
    schema = f"key {key_type}, value {value_type}"
    ship_package(df.sparkSession)

    def map_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        combined: dict[Any, Any] = {}
        keys: list[Any] = []
        values: list[Any] = []
        for batch in batches:
            for row in zip(*[batch[c].tolist() for c in inputs]):
                for k, v in mapper(*row):
                    if combiner is None:
                        keys.append(k)
                        values.append(v)
                    elif k in combined:
                        combined[k] = combiner(k, (combined[k], v))
                    else:
                        combined[k] = v
            if len(keys) >= _BATCH:
                yield pd.DataFrame({"key": keys, "value": values})
                keys, values = [], []
            if len(combined) >= _COMBINE_KEYS:
                yield pd.DataFrame({"key": list(combined), "value": list(combined.values())})
                combined.clear()
        if keys:
            yield pd.DataFrame({"key": keys, "value": values})
        if combined:
            yield pd.DataFrame({"key": list(combined), "value": list(combined.values())})

    def reduce_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (pair for batch in batches for pair in zip(batch["key"].tolist(), batch["value"].tolist()))
        out_k: list[Any] = []
        out_v: list[Any] = []
        for k, group in itertools.groupby(rows, key=itemgetter(0)):
            out_k.append(k)
            out_v.append(reducer(k, (v for _, v in group)))
            if len(out_k) >= _BATCH:
                yield pd.DataFrame({"key": out_k, "value": out_v})
                out_k, out_v = [], []
        if out_k:
            yield pd.DataFrame({"key": out_k, "value": out_v})

    pairs = df.select(*inputs).mapInPandas(map_side, schema)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = pairs.repartition(n, "key").sortWithinPartitions("key")
    return shuffled.mapInPandas(reduce_side, schema)
