"""Streaming stream-table join: each event meets its key's table record at event time.

Both inputs arrive in one streaming query. Every micro-batch adds its table records to a
table of versions beside the checkpoint and joins its events with the versions received so
far, by the same time-bucketed ``as_of_join`` that batch jobs use. So a key that owns most
events is spread over many tasks, and an event that arrives late still meets the record of
its own time. A table record arriving later never revises an event already emitted. When
table records arrive before the events that need them, the result equals the batch join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.sources.sinks import saved
from keyflow.streaming.runner import start
from keyflow.streaming.versions import VersionTable

#: Events may come this much behind the newest one and still meet the table record of their time.
LATENESS = "7 days"


def start_with_table(
    events: DataFrame,
    table: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, DataFrame, int], None],
    every: str | None = None,
    key: str = "user_key",
    lateness: str | None = LATENESS,
) -> StreamingQuery:
    """Call ``process(events, versions, batch_id)`` for each micro-batch.

    ``events`` and ``table`` are streams that share the column ``key``; rows without a key
    are dropped. ``versions`` holds the table records received so far for the keys of the
    batch's events. Both can be read until ``process`` returns. Records replaced for longer than
    ``lateness`` are dropped in time; None keeps all. An event even later meets an older record
    still kept, or none.
    """
    kept = VersionTable(events.sparkSession, f"{checkpoint.rstrip('/')}-versions", table.schema, key, lateness)
    event, version = F.struct(*events.columns), F.struct(*table.columns)
    both = events.where(F.col(key).isNotNull()).select(event.alias("event"), F.lit(None).cast(table.schema).alias("version")).unionByName(
        table.where(F.col(key).isNotNull()).select(F.lit(None).cast(events.schema).alias("event"), version.alias("version")))

    def write(batch: DataFrame, batch_id: int) -> None:
        with saved(batch, f"{checkpoint.rstrip('/')}-received") as received:
            rows = received.where("event is not null").select("event.*")
            kept.add(batch_id, received.where("version is not null").select("version.*"), rows)
            known = kept.read(batch_id).join(rows.select(key).distinct(), key, "left_semi")
            process(rows, known, batch_id)

    return start(both, checkpoint, "append", sink=write, processing_time=every)
