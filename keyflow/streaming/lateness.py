"""Keeps late records apart instead of losing them in joins with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.sources.sinks import publish
from keyflow.streaming.runner import start


def split_late_job(
    records: DataFrame, checkpoint: str, on_time_path: str, late_path: str, grace: str, ts: str = "ts", every: str | None = None,
) -> StreamingQuery:
    """Write each record of a stream to one of two folders.

    A record is late if its ``ts`` is more than ``grace`` behind the newest one of all earlier
    micro-batches; without a time it is late too. A join with a watermark of ``grace`` drops
    none of the records on time if it reads their folder as a stream. ``late_path`` gets the
    others, to be counted, repaired or joined in a batch job.
    """
    clock = f"{checkpoint.rstrip('/')}-clock"

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = batch.sparkSession.read.parquet(f"{clock}/batch={batch_id - 1}").first().newest if batch_id else None
        late = F.col(ts).isNull()
        if before is not None:
            late = late | (F.col(ts) < F.lit(before) - F.expr(f"INTERVAL {grace}"))
        publish(batch.where(~late), f"{on_time_path.rstrip('/')}/batch={batch_id}")
        publish(batch.where(late), f"{late_path.rstrip('/')}/batch={batch_id}")
        publish(batch.agg(F.greatest(F.max(ts), F.lit(before).cast("timestamp")).alias("newest")), f"{clock}/batch={batch_id}")
        batch.unpersist()

    return start(records, checkpoint, "append", sink=split, processing_time=every)
