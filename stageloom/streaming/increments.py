"""Write streams to tables with exactly-once semantics.

Spark can replay the last micro-batch after a restart. Each table therefore commits the batch ID
together with its rows, and batches that are already committed are skipped. Batch IDs are scoped
to a checkpoint, so a stream that restarts from scratch needs a new checkpoint path.

State is kept in these tables rather than in Spark's state store. Records can arrive arbitrarily
late, so state must never expire, and a table can grow without bound and be read by any consumer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stageloom.sources.table import Notes, Table


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    number: int
    checkpoint: str

    def is_in(self, table: Table) -> bool:
        return table.notes.get(self.checkpoint, -1) >= self.number

    @property
    def notes(self) -> Notes:
        return {self.checkpoint: self.number}


Sink = Callable[[MicroBatch], None]


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to ``sink``, resuming from the checkpoint.

    The query polls for new input every ``trigger_interval``, such as '1 minute'. If no interval
    is given, it processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(MicroBatch(batch_df, batch_id, checkpoint))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def process_available_input(stream_df: DataFrame, sink: Sink, checkpoint: str) -> None:
    """Process all input that has arrived since the last run, blocking until done."""
    start(stream_df, sink, checkpoint).awaitTermination()
