"""Merging the records of each key with a caller's function.

Sums, minima and the like are better left to Spark's own aggregates.  This is for merges
that no column expression states, such as "of two records keep the newer one, but the
larger counter of both".
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

#: Keys that a task holds at a time before it passes them on.
HELD_KEYS = 200_000
#: Rows in each batch that is passed on.
BATCH = 10_000


def _combiner(keys: Sequence[str], columns: Sequence[str], merge: Callable, held_keys: int) -> Callable:
    values = [c for c in columns if c not in keys]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = namedtuple("record", values, rename=True)
        held: dict[tuple, tuple] = {}
        schema = None

        def passed_on() -> Iterator[pa.RecordBatch]:
            rows = list(held.items())
            for at in range(0, len(rows), BATCH):
                part = rows[at:at + BATCH]
                data = {k: [key[i] for key, _ in part] for i, k in enumerate(keys)}
                data |= {c: [row[i] for _, row in part] for i, c in enumerate(values)}
                yield pa.RecordBatch.from_arrays([pa.array(data[f.name], f.type) for f in schema], schema=schema)
            held.clear()

        for batch in batches:
            schema = batch.schema
            data = batch.to_pydict()
            for key, row in zip(zip(*[data[k] for k in keys]), map(record._make, zip(*[data[c] for c in values]))):
                before = held.get(key)
                if before is None and len(held) >= held_keys:
                    yield from passed_on()
                held[key] = row if before is None else record._make(merge(before, row))
        if schema is not None:
            yield from passed_on()

    return combine


def merge_in_tasks(df: DataFrame, keys: Sequence[str], merge: Callable) -> DataFrame:
    """Merge the rows of each key within every task, without a shuffle.  A key is left with
    about one row for each task that has it.  Works on streams as well."""
    return df.mapInArrow(_combiner(keys, df.columns, merge, HELD_KEYS), df.schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], merge: Callable) -> DataFrame:
    """One row per key, made by merging all its rows two at a time.

    ``merge(a, b)`` gets two records (named tuples of the columns that are no keys) and
    returns their merger as a tuple in the same order.  It must not matter in which order
    or grouping records are merged.  Rows with equal keys are merged before the shuffle,
    so a key with very many rows sends one from each task.  Null keys are a key like any
    other.  Keys and values keep their types and may be null; there must be at least one
    column besides the keys.
    """
    ordered = merge_in_tasks(df, keys, merge).repartition(*keys).sortWithinPartitions(*keys)
    # rows of a key now follow each other, so holding one key is enough
    return ordered.mapInArrow(_combiner(keys, df.columns, merge, 1), df.schema)
