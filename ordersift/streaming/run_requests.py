"""Convert storage notifications (duplicate, late or batched) into one run request per new file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.functions.routing import WATCHED_PREFIX, decode_key
from ordersift.plans.file_loads import filter_watched_objects
from ordersift.sources.notices import entries, entry_columns, is_object_created
from ordersift.sources.request_queue import REQUEST_COLUMNS, REQUEST_KEY, request_queue
from ordersift.streaming.runner import start_batches
from ordersift.workspace import cached, checkpoint_eagerly


def queue_run_requests(
    notifications: DataFrame,
    queue_path: str,
    dead_letter_path: str,
    checkpoint: str,
    prefix: str = WATCHED_PREFIX,
    every: str | None = None,
) -> StreamingQuery:
    """Enqueue a run request exactly once for each new version of a watched file.

    Every entry in a notification is processed, and its key is URL-decoded. Notifications with no
    entries, or with an incomplete or undecodable entry, are written to `dead_letter_path`.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Instead, each batch is anti-joined against the queued requests for the same event dates, which
    also makes batch replays idempotent.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded = batch_df.withColumn(
            "entry", F.explode_outer(entries(F.col("payload")))
        )
        events = exploded.withColumns(entry_columns(F.col("entry"))).drop("entry")
        required_columns = ["event_name", "event_time", "bucket", "object_key"]
        is_valid = F.least(*map(F.isnotnull, required_columns))

        with cached(
            events.withColumn("object_key", decode_key(F.col("object_key")))
        ) as decoded:
            malformed = decoded.filter(~is_valid).select(*batch_df.columns).distinct()
            malformed.write.parquet(
                f"{dead_letter_path}/batch_id={batch_id}", mode="overwrite"
            )
            created_events = decoded.filter(
                is_valid & is_object_created(F.col("event_name"))
            )
            watched_events = filter_watched_objects(created_events, prefix)
            requests = checkpoint_eagerly(
                watched_events.select(REQUEST_COLUMNS).distinct()
            )

        queue = request_queue(batch_df.sparkSession, queue_path)
        new_requests = requests.join(
            queue.read_beside(requests), REQUEST_KEY, "left_anti"
        )
        queue.append(checkpoint_eagerly(new_requests))

    return start_batches(notifications, append_batch, checkpoint, every)
