"""Load the CSV files in a landing folder, each into its own silver and reject folder."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.functions.routing import WATCHED_PREFIX
from ordersift.orders import FIELDS
from ordersift.plans.file_loads import filter_watched_objects
from ordersift.sources.csv_bodies import read_without_shuffle
from ordersift.sources.csv_files import read_by_position, collect_read_paths
from ordersift.sources.csv_intake import (
    run_with_full_scan_fallback,
    inspect_files,
    read_plain_bodies,
)
from ordersift.sources.landing import find_objects, list_landed_files
from ordersift.sources.order_files import (
    BAD_HEADER,
    FAILED,
    MISSING,
    UNCHANGED,
    log_skipped_files,
    with_skip_reasons,
)
from ordersift.sources.request_queue import REQUEST_KEY, request_queue, request_results
from ordersift.sources.routed_folders import (
    RoutedFolders,
    is_newer_than_loaded,
    get_latest_versions,
    with_loaded_version,
)
from ordersift.sources.storage import staging_folder
from ordersift.workspace import checkpoint_eagerly, shared_folder

FILES_PER_LOAD = 100_000

_SMALL_FILE_BYTES = 2**17
_SMALL_FILES_PER_TASK = 256
_OUTCOME_SCHEMA = (
    "path string, status string, reason string, n_accepted bigint, n_rejected bigint"
)


def sync_landing(
    landing: str,
    folders: RoutedFolders,
    prefix: str = WATCHED_PREFIX,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Load all new or overwritten watched files and return the outcomes from `load_arrivals`."""
    arrivals = filter_watched_objects(
        list_landed_files(folders.spark, landing, prefix), prefix
    )
    return load_arrivals(checkpoint_eagerly(arrivals), folders, files_per_load)


def work_off_queue(
    queue_path: str, landing: str, folders: RoutedFolders, since: str = ""
) -> DataFrame:
    """Load the files for pending requests, then store and return each request's outcome.

    A request is pending until it has a result with a status other than 'failed'. It refers to the
    file currently at its key. The landing folder is not listed, and `since` limits the read to
    event days on or after that day. Missing, skipped or failed files do not block the others.
    """
    queue = request_queue(folders.spark, queue_path)
    results = request_results(folders)
    days = [day for day in queue.partitions() if day >= since]
    completed = results.read(days).filter(F.col("status") != FAILED)
    requests = checkpoint_eagerly(
        queue.read(days).join(completed, REQUEST_KEY, "left_anti")
    )

    objects = requests.drop("event_time").distinct()
    lookups = folders.retry.run_rows(partial(find_objects, landing=landing), objects)
    outcomes = load_arrivals(
        lookups.filter("length IS NOT NULL").drop("error"), folders
    )
    lookup_status = F.when(F.isnotnull("error"), FAILED).when(
        F.isnull("length"), MISSING
    )
    per_object = lookups.join(outcomes, "path", "left").select(
        "input_path",
        F.coalesce("status", lookup_status, F.lit(UNCHANGED)).alias("status"),
        F.coalesce("reason", "error").alias("reason"),
        "n_accepted",
        "n_rejected",
    )
    new_results = checkpoint_eagerly(
        requests.select(REQUEST_KEY).join(per_object, "input_path")
    )
    results.append(new_results)
    return new_results


def load_arrivals(
    arrivals: DataFrame, folders: RoutedFolders, files_per_load: int = FILES_PER_LOAD
) -> DataFrame:
    """Load the routed files that are newer than, or overwrite, the version already loaded.

    Returns `path`, `status`, `reason`, `n_accepted` and `n_rejected` for each loaded, skipped or
    failed file; the ledger records all three outcomes. Stale files and files previously skipped
    for a bad header are not opened. Spark's reader keeps its file list in memory, so files are
    loaded in batches of about `files_per_load`.
    """
    # An overwritten file counts as newer even if its timestamp is older.
    loaded_source = F.col("held.source")
    is_same_path = loaded_source.endswith(F.concat(F.lit(" "), "path"))
    was_overwritten = is_same_path & (loaded_source != F.col("source"))
    version_at = F.greatest(
        "version_at", F.when(was_overwritten, F.col("held.version_at") + 1)
    )
    history = folders.history_of(arrivals)
    candidates = with_loaded_version(arrivals, history).withColumn(
        "version_at", version_at
    )
    bad_headers = history.filter(F.col("status") == BAD_HEADER).groupBy("source")
    candidates = candidates.join(
        bad_headers.agg(F.min("reason").alias("refusal")), "source", "left"
    )
    new_files = checkpoint_eagerly(
        candidates.filter(is_newer_than_loaded()).drop("held")
    )

    skipped = new_files.filter("refusal IS NOT NULL").withColumnRenamed(
        "refusal", "reason"
    )
    outcomes = [skipped.withColumn("status", F.lit(BAD_HEADER))]
    pending = new_files.filter("refusal IS NULL").drop("refusal")
    n_batches = math.ceil(pending.count() / files_per_load)
    for batch_index in range(n_batches):
        files = pending.filter(
            F.pmod(F.xxhash64("output_path"), F.lit(n_batches)) == batch_index
        )
        outcomes += run_with_full_scan_fallback(partial(_load_batch, files, folders))
    schema = StructType.fromDDL(_OUTCOME_SCHEMA)
    return reduce(DataFrame.union, (df.to(schema) for df in outcomes))


def _load_batch(
    files: DataFrame, folders: RoutedFolders, whole: bool
) -> list[DataFrame]:
    spark = folders.spark
    with staging_folder(spark, shared_folder(spark)) as staging:
        inspect = partial(
            inspect_files, copies=staging, whole=whole, small_bytes=_SMALL_FILE_BYTES
        )
        inspected = with_skip_reasons(folders.retry.run_rows(inspect, files))
        to_load = checkpoint_eagerly(
            get_latest_versions(inspected.filter("status IS NULL"))
        )
        loaded = folders.load(
            to_load, _read_records(to_load), "read_path", FIELDS, scattered=False
        )
    skipped = inspected.filter("status IS NOT NULL")
    if log_skipped_files(skipped):
        folders.ledger.append(skipped)
    return [skipped, loaded]


def _read_records(files: DataFrame) -> DataFrame:
    """Read records by parsing plain files from their text and scanning the rest.

    A file scan resolves its paths in a single process and creates a parser per file. For a small
    file, that overhead exceeds the cost of parsing its records.
    """
    plain = read_without_shuffle(
        read_plain_bodies(files.filter("is_plain")), FIELDS, ["read_path"]
    )
    to_scan = files.filter("NOT is_plain")
    # Put the large files first so that their tasks are not scheduled last.
    return plain if to_scan.isEmpty() else _scan_files(to_scan).union(plain)


def _scan_files(files: DataFrame) -> DataFrame:
    """Scan the files, reading small ones separately and coalescing their partitions.

    Spark estimates the cost of opening a file at several megabytes, so it would otherwise launch a
    task for every few small files.
    """
    spark = files.sparkSession
    is_small = F.col("length") <= _SMALL_FILE_BYTES
    small = collect_read_paths(files.filter(is_small))
    large = collect_read_paths(files.filter(~is_small))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, len(small) // _SMALL_FILES_PER_TASK
    )
    scans = [read_by_position(spark, large, FIELDS)] if large else []
    if small:
        scans.append(read_by_position(spark, small, FIELDS).coalesce(n_tasks))
    return reduce(DataFrame.union, scans)
