"""Start streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger micro-batches at the interval `every`. If unset, process all available data and stop.

    After a failure, the last batch is replayed with the same ID, so `write_batch` must be
    idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
