"""Streaming validation of files in a landing folder and of records appended to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordersift.functions.routing import WATCHED_PREFIX
from ordersift.orders import validate_orders
from ordersift.plans.landed_files import FILES_PER_LOAD, sync_landing
from ordersift.retries import RetryPolicy
from ordersift.sources.layers import Layers
from ordersift.sources.routed_folders import RoutedFolders
from ordersift.streaming.runner import start_batches


def validate_arriving_files(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    prefix: str = WATCHED_PREFIX,
    files_per_batch: int = FILES_PER_LOAD,
    every: str | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Validate each new or overwritten watched file and write its two output folders under `root`.

    Spark's file source never rereads a path, skips hidden files and tracks every file indefinitely.
    The stream therefore acts only as a trigger: each batch compares the watched folders with the
    ledger, so a restart also processes only unfinished files.

    Rejected files, failed files and versions older than the one already loaded only update the
    ledger, so the result does not depend on arrival order or batch size.
    """
    folders = RoutedFolders(spark, root, retry)

    def load_batch(trigger_df: DataFrame, batch_id: int) -> None:
        sync_landing(landing, folders, prefix, files_per_batch)

    rate_reader = spark.readStream.format("rate-micro-batch").options(rowsPerBatch=1)
    trigger_stream = rate_reader.option("advanceMillisPerBatch", 0).load()
    return start_batches(trigger_stream, load_batch, checkpoint, every)


def validate_records(
    records: DataFrame, layers: Layers, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Cast and validate raw records, appending each to the silver or reject dataset exactly once.

    Each batch writes to its own partition in both datasets, which is overwritten on replay.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id}"
        sink = Layers(
            f"{layers.output_path}/{partition}", f"{layers.reject_path}/{partition}"
        )
        sink.overwrite(validate_orders(batch_df))

    return start_batches(records, append_batch, checkpoint, every)
