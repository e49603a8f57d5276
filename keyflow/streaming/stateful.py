"""Streams that keep state of their own per key: user code over each key's records, and records passed on once.

Both run on Spark's state store, so state is saved with every micro-batch, survives restarts
and can be read as a table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keyflow.streaming.runner import state_operator_id, use_keyed_state

# Shipped by value, so that workers need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Gets a key's state (null at first) and its next record; returns the new state and the rows to emit.
Step = Callable[[Row | None, Row], tuple[Sequence[Any] | None, Iterable[Sequence[Any]]]]


#: Keys share a row of state with those of their block, so that one exchange with the state store serves many keys.
KEY_BLOCKS = 262_144


class _Fold(StatefulProcessor):
    """Runs a step over the records of each key, in order, for all keys of one block."""

    def __init__(self, step: Step, key: T.StructField, state: T.StructType, order: Sequence[str], records: T.StructType, output: T.StructType):
        self.step, self.key, self.order = step, key.name, list(order)
        self.record, self.state, self.output = Row(*records.names), Row(*state.names), Row(*output.names)
        self.schema = T.StructType([T.StructField("states", T.ArrayType(T.StructType([key, T.StructField("state", state)])))])
        atomic = not isinstance(key.dataType, (T.FloatType, T.DoubleType, T.ArrayType, T.StructType))
        # What tells keys apart in a dictionary: NaN equals itself, and arrays have no hash.
        self.same = (lambda k: k) if atomic else (lambda k: str(k + 0.0 if isinstance(k, float) else k))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("state", self.schema)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        stored = self.kept.get()
        states = {self.same(k): (k, self.state(*s)) for k, s in stored[0]} if stored else {}
        records = (self.record(*r[:-1]) for r in rows)  # without the block
        for record in sorted(records, key=lambda r: tuple(r[c] for c in self.order)):
            k = record[self.key]
            at = self.same(k)
            state, emitted = self.step(states[at][1] if at in states else None, record)
            if state is not None:
                states[at] = (k, self.state(*state))
            else:
                states.pop(at, None)
            for values in emitted:
                yield self.output(*values)
        if states:
            self.kept.update(([(k, tuple(s)) for k, s in states.values()],))
        elif stored:
            self.kept.clear()

    def close(self) -> None:
        pass


def stateful_transform(
    records: DataFrame, key: str, order: Sequence[str], state: str, output: str, step: Step, blocks: int = KEY_BLOCKS,
) -> DataFrame:
    """Run ``step`` over the records of each ``key`` in the order of the columns ``order``.

    ``state`` and ``output`` are schemas as DDL text. ``step(state, record)`` gets the key's
    state, null for a new key, and one record; it returns the new state, null to forget the
    key, and any number of rows to emit. Example, a count of each key's records::

        stateful_transform(events, "user", ["offset"], "n bigint", "user string, n bigint",
                           lambda s, r: ((n := s.n + 1 if s else 1,), [(r.user, n)]))

    On a stream, state is kept from micro-batch to micro-batch (``fold_state`` reads it), and
    records are ordered within a micro-batch. On a batch DataFrame all records are one batch.
    Records without a key are dropped; order columns must not be null. A micro-batch's records
    of one key are sorted in one task, so bound the size of micro-batches if a key can be very
    busy, or use the running aggregates of ``keyflow.operators.running``, which split keys.

    The state of all keys with a hash in one of ``blocks`` blocks is read and written together.
    Hundreds of keys a block are fast; a job that is to keep state of far more than 100 million
    keys needs more blocks. A checkpoint stays with the number that it was started with.
    """
    use_keyed_state(records.sparkSession)
    kept, rows = T.StructType.fromDDL(state), T.StructType.fromDDL(output)
    blocked = records.where(F.col(key).isNotNull()).withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    return blocked.groupBy("_block").transformWithState(
        _Fold(step, records.schema[key], kept, order, records.schema, rows), rows, outputMode="Append", timeMode="None")


def fold_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state that a job with one :func:`stateful_transform` keeps: its key and state columns."""
    operator = state_operator_id(spark, checkpoint, "transformWithStateInPySparkExec")
    states = spark.read.format("statestore").option("operatorId", operator).option("stateVarName", "state").load(checkpoint)
    return states.select(F.inline("value.states")).select("*", "state.*").drop("state")


# -- records passed on once --------------------------------------------------------

#: Offsets per row of state: each has one bit, so a row takes 8 KiB.
OFFSETS_PER_BLOCK = 65_536


class _Unseen(StatefulProcessor):
    """Passes on records whose offset has no bit yet in the bitmap of its block."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "offsets binary")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        stored = self.seen.get()
        bits = np.frombuffer(stored[0], np.uint8).copy() if stored else np.zeros(OFFSETS_PER_BLOCK // 8, np.uint8)
        for records in rows:
            at = records["offset"].to_numpy() % OFFSETS_PER_BLOCK
            place, bit = at >> 3, (1 << (at & 7)).astype(np.uint8)
            new = (bits[place] & bit == 0) & ~records["offset"].duplicated().to_numpy()
            np.bitwise_or.at(bits, place, bit)
            yield records.loc[new, self.columns]
        self.seen.update((bits.tobytes(),))

    def close(self) -> None:
        pass


def pass_once(raw: DataFrame) -> DataFrame:
    """A stream of topic records without re-delivered copies, however late they arrive.

    A record is one ``partition`` and ``offset``. Seen offsets are kept as bitmaps of
    ``OFFSETS_PER_BLOCK``, so state grows by an eighth of a byte per offset. A batch DataFrame
    is handled alike.
    """
    use_keyed_state(raw.sparkSession)
    blocks = raw.withColumn("_block", F.floor(F.col("offset") / OFFSETS_PER_BLOCK))
    return blocks.groupBy("partition", "_block").transformWithStateInPandas(
        _Unseen(raw.columns), raw.schema, outputMode="Append", timeMode="None")
