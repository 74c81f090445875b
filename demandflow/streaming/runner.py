"""Starting stream queries and waiting for the available input to be processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with a durable checkpoint.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on new input.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
