"""Custom per-key streaming state: fold each micro-batch's values into a running value per key."""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def partial_counts(stream: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Count rows per key inside each task, before any shuffle.

    A stateful operator shuffles its input by key, so a key holding a large
    share of all rows would send all of them to one task; counting per task
    first sends at most one row per key per task.
    """
    keys = list(keys)
    schema = T.StructType([stream.schema[k] for k in keys] + [T.StructField(name, T.LongType())])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, int] = {}
        for pdf in batches:
            for key, n in pdf.groupby(keys, dropna=False, sort=False).size().items():
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if pd.isna(k) else k for k in key)
                totals[key] = totals.get(key, 0) + int(n)
        if totals:
            rows = [(*k, n) for k, n in totals.items()]
            yield pd.DataFrame(rows, columns=keys + [name])

    return stream.select(*keys).mapInPandas(count, schema)


def fold_state_by_key(stream: DataFrame, keys: Sequence[str],
                      update: Callable[[tuple, Iterator[pd.DataFrame], tuple | None], tuple],
                      state_schema: T.StructType, output: Callable[[tuple, tuple], dict],
                      output_schema: T.StructType) -> DataFrame:
    """Keep one state row per key: state' = update(key, batches, state or None).

    Emits one row per key touched by a micro-batch (update output mode), built
    by `output(key, state')`; a snapshot of all keys is the latest row per key.
    The state lives in the query's checkpointed state store.
    """
    keys = list(keys)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = update(key, batches, state.get if state.exists else None)
        state.update(new)
        yield pd.DataFrame([output(key, new)], columns=output_schema.fieldNames())

    return stream.groupBy(*keys).applyInPandasWithState(
        step, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)
