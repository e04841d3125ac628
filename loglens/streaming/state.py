"""Folding a stream into state per key with a caller's function.

The state lives in the query's checkpoint, so a restarted query goes on from where it
stopped.  Records are folded in the order of their own time, not of their arrival.  To
that end each key's timeline is cut into slots; a slot keeps its records and the state
before and after them.  New records mostly belong to the last slot.  A late one is put in
its place, and the slots from there on are folded again until the state comes out as it
was before.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started within keep their state in RocksDB, which ``fold_in_order`` needs."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


class _Timeline(StatefulProcessor):
    def __init__(self, fold: Callable, width: int, ordered_by: int, unique: bool, keys: Sequence[str], made: Sequence[str]):
        self.fold, self.width, self.ordered_by, self.unique = fold, width, ordered_by, unique
        self.columns, self.made = [*keys, "slot", "made"], list(made)

    def init(self, handle) -> None:
        self.slots = handle.getMapState("slots", "slot long", "before string, after string, records string")
        self.last = handle.getValueState("last", "slot long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = defaultdict(list)
        for row in rows:
            record = list(row)[len(key):]
            new[record[0] // self.width].append(record)
        first, last = min(new), self.last.get() if self.last.exists() else None
        last = None if last is None else last[0]
        if last is None or first >= last:
            ahead, earlier = sorted(new), last if last is not None and first > last else None
        else:  # a late record
            known = {k[0] for k in self.slots.keys()}
            ahead = sorted(set(new) | {k for k in known if k > first})
            earlier = max((k for k in known if k < first), default=None)
        state = None if earlier is None else self.slots.getValue((earlier,))[1]
        if last is not None and first == last:
            state = self.slots.getValue((last,))[0]
        for slot in ahead:
            stored = self.slots.getValue((slot,)) if last is not None and slot <= last and self.slots.containsKey((slot,)) else None
            if slot not in new and stored[0] == state:
                if slot > max(new):  # nothing after it changes either
                    break
                state = stored[1]
                continue
            records = (json.loads(stored[2]) if stored else []) + new.get(slot, [])
            records.sort(key=lambda r: r[:self.ordered_by])
            if self.unique:
                records = [r for i, r in enumerate(records) if not i or r[:self.ordered_by] != records[i - 1][:self.ordered_by]]
            after, made = self.fold(None if state is None else json.loads(state), records)
            after = json.dumps(after)
            self.slots.updateValue((slot,), (state, after, json.dumps(records)))
            yield Row(**dict(zip(self.columns, (*key, slot, [dict(zip(self.made, m)) for m in made]))))
            state = after
        if last is None or max(new) > last:
            self.last.update((max(new),))

    def close(self) -> None:
        pass


def fold_in_order(stream: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], values: Sequence[str],
                  fold: Callable, made: str, slot: str = "1 hour", unique: bool = False) -> DataFrame:
    """Fold each key's records into its state, in the order of ``time`` and ``order``.

    ``fold(state, records)`` gets the state so far (None at first) and the next records,
    and returns the new state and a list of results.  A record is a list of ``time`` in
    microseconds, then ``order``, then ``values``; results are tuples as the DDL string
    ``made`` says.  Columns and state must be numbers, strings, booleans or null, state
    also lists of them.  Records are handed over slot by slot, and ``fold`` is called
    again if late ones arrive, so it must depend on its arguments only.

    Returns ``keys, slot, made``: all results of a slot.  A later row for the same key and
    slot replaces the earlier one, so write them to a keyed store.  With ``unique``,
    records equal in ``time`` and ``order`` count once, however often they are delivered.
    Records without a time are left out.  A slot's records are read and written together:
    choose shorter slots for keys with very many records.
    """
    width = stream.sparkSession.range(1).select(
        F.expr(f"unix_micros(timestamp_seconds(0) + interval {slot})")).first()[0]
    names = stream.sparkSession.createDataFrame([], made).columns
    fields = {f.name: f.dataType.simpleString() for f in stream.schema.fields}
    schema = ", ".join([*[f"`{k}` {fields[k]}" for k in keys], "slot long", f"made array<struct<{made}>>"])
    rows = stream.where(F.col(time).isNotNull()).select(*keys, F.unix_micros(time).alias("_time"), *order, *values)
    return rows.groupBy(*keys).transformWithState(
        _Timeline(fold, width, 1 + len(order), unique, keys, names), schema, "update", "none")
