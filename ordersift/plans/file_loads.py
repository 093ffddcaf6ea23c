"""Jobs that load each order file into its own silver and reject folder.

Two archive formats are supported. `files_df` has a row per stored version with `file_id`, `bucket`,
`object_key`, `uploaded_at` and the CSV text in `body`. `uploads` has `upload_id` instead and no
text; its records are stored in a separate table, already split into fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.routing import (
    SILVER,
    WATCHED_PREFIX,
    is_watched,
    build_route_paths,
)
from ordersift.functions.values import (
    prevent_filter_pushdown,
    epoch_micros,
    format_year_month,
)
from ordersift.operators.joins import join_lookup
from ordersift.operators.ranking import with_previous_value
from ordersift.operators.rules import ACCEPTED, REJECTED, verdict_counts
from ordersift.orders import FIELDS, validate_orders
from ordersift.sources import notices as notice_format
from ordersift.sources.csv_bodies import header_width, read_in_chunks
from ordersift.sources.layers import require_disjoint_paths
from ordersift.sources.listing import estimate_task_count
from ordersift.sources.order_files import BAD_HEADER, FAILED, LOADED, MISSING
from ordersift.sources.routed_folders import RoutedFolders, get_latest_versions
from ordersift.sources.tables import read_dataset
from ordersift.workspace import checkpoint_eagerly

MOST_IDS_IN_FILTER = 1000

_COUNTS = ["n_accepted", "n_rejected"]


def filter_watched_objects(
    objects_df: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Keep the rows whose `object_key` is a watched order file and add the three routing paths."""
    key = F.col("object_key")
    return objects_df.filter(is_watched(key, prefix)).withColumns(
        build_route_paths(F.col("bucket"), key)
    )


def get_triggered_runs(
    notifications_df: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Return the notifications that trigger a run, with the run's object and paths.

    The trigger reads only a notification's first entry and uses the key as delivered, still
    URL-encoded. `backfill` picks up the files that this misses.
    """
    first_entry = prevent_filter_pushdown(
        F.get(notice_format.entries(F.col("payload")), 0)
    )
    entries_df = notifications_df.select(
        "notice_id", "sent_at", first_entry.alias("entry")
    )
    events_df = entries_df.withColumns(
        notice_format.entry_columns(F.col("entry"))
    ).drop("entry")
    is_new_object = notice_format.is_object_created(F.col("event_name")) & F.isnotnull(
        "bucket"
    )
    return filter_watched_objects(events_df.filter(is_new_object), prefix)


def get_upload_versions(uploads: DataFrame, prefix: str = WATCHED_PREFIX) -> DataFrame:
    """Return the watched uploads with their routing paths and version columns."""
    return _with_version_columns(
        filter_watched_objects(uploads, prefix), "uploaded_at", "upload_id"
    )


def load_uploads(
    versions_df: DataFrame, records: DataFrame, folders: RoutedFolders
) -> DataFrame:
    """Upsert by file, overwriting folders that have a newer version from `get_upload_versions`.

    Duplicate and late-arriving older uploads are ignored. Returns the outcome of the others.
    """
    pending_df = checkpoint_eagerly(folders.due(versions_df))
    output_columns = ["line_id", "upload_id", *FIELDS]
    return folders.load(
        pending_df,
        _prune_archive(records, pending_df, "upload_id"),
        "upload_id",
        output_columns,
    )


def plan_runs(
    notifications_df: DataFrame, catalogue_df: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Plan one run per triggering notification, with its `file_id`, `length`, `status` and paths.

    A run reads the latest version from `build_file_catalogue` as of when the notification was sent.
    This as-of join unions notifications and versions into one timeline per object, because a
    pairwise join would be quadratic for an object that is uploaded repeatedly.
    """
    key_columns = ["bucket", "object_key"]
    sent_at = epoch_micros(F.col("sent_at")).alias("version_at")
    triggers_df = (
        get_triggered_runs(notifications_df, prefix)
        .select(*key_columns, sent_at, "notice_id")
        .distinct()
    )
    file_metadata = F.struct("file_id", "length", "is_loadable").alias("file")
    versions_df = catalogue_df.select(
        *key_columns, "version_at", "version_no", file_metadata
    )

    # On equal timestamps, a version sorts before a notification because its notice_id is null.
    timeline_df = versions_df.unionByName(triggers_df, allowMissingColumns=True)
    sort_columns = ["version_at", "notice_id", "version_no"]
    matched_df = with_previous_value(
        timeline_df, key_columns, sort_columns, "file", "read"
    )
    is_loadable = F.col("read.is_loadable")
    status = (
        F.when(is_loadable, LOADED).when(~is_loadable, BAD_HEADER).otherwise(MISSING)
    )
    return checkpoint_eagerly(
        matched_df.filter("notice_id IS NOT NULL")
        .withColumn("status", status)
        .select(
            "notice_id",
            *key_columns,
            "version_at",
            "read.file_id",
            "read.length",
            "status",
        )
        .withColumns(
            {
                "version_no": F.col("notice_id"),
                **build_route_paths(*map(F.col, key_columns)),
            }
        )
    )


def build_file_catalogue(
    files_df: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Return the watched file versions, with `length` and `is_loadable` but without `body`."""
    metadata_exprs = {
        "length": F.octet_length("body"),
        "is_loadable": header_width() == len(FIELDS),
    }
    watched_df = filter_watched_objects(files_df, prefix).withColumns(metadata_exprs)
    return checkpoint_eagerly(
        _with_version_columns(watched_df.drop("body"), "uploaded_at", "file_id")
    )


def load_announced_files(
    notifications_df: DataFrame,
    files_df: DataFrame,
    folders: RoutedFolders,
    prefix: str = WATCHED_PREFIX,
) -> DataFrame:
    """Execute the runs triggered by the notifications and return each run's outcome.

    All runs execute as one job. A run superseded by a later one is counted but not written.
    Folders that cannot be overwritten are left unchanged, and their runs are marked 'failed'.
    """
    runs_df = plan_runs(
        notifications_df, build_file_catalogue(files_df, prefix), prefix
    )
    loadable_df = runs_df.filter(F.col("status") == LOADED)
    write_results_df = _load_files(folders.due(loadable_df), files_df, folders)

    failed_df = write_results_df.filter(F.col("status") == FAILED).select(
        "output_path", "reason"
    )
    is_failed = (F.col("status") == LOADED) & F.isnotnull("reason")
    outcomes_df = runs_df.join(failed_df, "output_path", "left")
    outcomes_df = outcomes_df.withColumn(
        "status", F.when(is_failed, FAILED).otherwise(F.col("status"))
    )

    skipped_runs_df = loadable_df.join(
        write_results_df.select("file_id"), "file_id", "left_anti"
    )
    skipped_files_df = checkpoint_eagerly(
        skipped_runs_df.select("file_id", "length").distinct()
    )
    validated_df = validate_orders(_read_records(skipped_files_df, files_df))
    skipped_counts_df = validated_df.groupBy("file_id").agg(
        *verdict_counts([ACCEPTED, REJECTED])
    )
    counts_df = checkpoint_eagerly(
        write_results_df.select("file_id", *_COUNTS).union(skipped_counts_df)
    )

    count_exprs = [
        F.when(F.col("status") == LOADED, F.zeroifnull(n)).alias(n) for n in _COUNTS
    ]
    current_df = get_latest_versions(outcomes_df.filter(F.col("status") == LOADED))
    return (
        join_lookup(outcomes_df, counts_df, ["file_id"], "left")
        .select("notice_id", "file_id", "status", *count_exprs)
        .join(
            current_df.select("notice_id", F.lit(True).alias("is_current")),
            "notice_id",
            "left",
        )
        .fillna(False, "is_current")
    )


def backfill(
    files_df: DataFrame,
    folders: RoutedFolders,
    notifications_df: DataFrame | None = None,
    prefix: str = WATCHED_PREFIX,
) -> DataFrame:
    """Load each folder's latest loadable file unless already loaded, and return the load results.

    A folder's current version is read from the ledger, or derived from `notifications_df` if given.
    """
    catalogue_df = build_file_catalogue(files_df, prefix)
    if notifications_df is None:
        current_df = folders.held().withColumn(
            "file_id", F.col("source").try_cast("bigint")
        )
    else:
        runs_df = plan_runs(notifications_df, catalogue_df, prefix)
        current_df = get_latest_versions(runs_df.filter(F.col("status") == LOADED))
    current_df = current_df.selectExpr(
        "output_path", "file_id AS held_file_id", "version_at AS held_at"
    )

    latest_df = get_latest_versions(catalogue_df.filter("is_loadable")).join(
        current_df, "output_path", "left"
    )
    pending_df = latest_df.filter(~F.col("file_id").eqNullSafe(F.col("held_file_id")))
    # Timestamp the backfill after the version it replaces, so replayed notifications can't undo it.
    pending_df = pending_df.withColumn(
        "version_at", F.greatest("version_at", F.col("held_at") + 1)
    )
    results_df = _load_files(pending_df, files_df, folders)
    return results_df.select(
        "output_path", "file_id", "held_file_id", *_COUNTS, "status", "reason"
    )


def find_folder_conflicts(
    objects_df: DataFrame, prefix: str = WATCHED_PREFIX
) -> DataFrame:
    """Find output folders that several keys share, or that contain the folders of other keys.

    Each folder is exploded into its few ancestor paths, which avoids a pairwise comparison.
    """
    keys_df = filter_watched_objects(
        objects_df.select("bucket", "object_key").distinct(), prefix
    )
    folders_df = keys_df.groupBy("output_path").agg(
        F.count("*").alias("n_keys"), F.min("object_key").alias("first_key")
    )
    depths = F.explode(
        F.sequence(F.lit(1), F.regexp_count("output_path", F.lit("/")) - 1)
    )
    nested_counts_df = (
        folders_df.select("output_path", depths.alias("depth"))
        .groupBy(
            F.expr(
                "concat(substring_index(output_path, '/', depth), '/') AS output_path"
            )
        )
        .agg(F.count("*").alias("n_nested"))
    )
    return (
        folders_df.join(nested_counts_df, "output_path", "left")
        .fillna(0)
        .filter("n_keys > 1 OR n_nested > 0")
    )


def consolidate_silver(folders: RoutedFolders, schema: str, path: str) -> DataFrame:
    """Compact per-file silver folders into one dataset partitioned by `order_month`, and return it.

    Each row keeps its source `folder`. Rebalancing writes a small month as one file and spreads
    a large month over many tasks.
    """
    require_disjoint_paths(folders.spark, folders.root, path)
    silver_df = folders.read(schema, SILVER).withColumn(
        "order_month", format_year_month(F.col("order_date"))
    )
    writer = silver_df.hint("rebalance", "order_month").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="order_month")
    return read_dataset(folders.spark, path, silver_df.schema)


def _with_version_columns(
    objects_df: DataFrame, timestamp_col: str, id_col: str
) -> DataFrame:
    version_exprs = {
        "version_at": epoch_micros(F.col(timestamp_col)),
        "version_no": F.col(id_col),
    }
    return objects_df.withColumns(
        {**version_exprs, "source": F.col(id_col).cast("string")}
    )


def _prune_archive(
    archive_df: DataFrame, selected_df: DataFrame, id_col: str
) -> DataFrame:
    """Filter the archive to a superset of the selected IDs, using predicate pushdown.

    Parquet can then skip the row groups of other uploads, which keeps small loads cheap.
    """
    ids = [
        str(row[0]) for row in selected_df.select(id_col).take(MOST_IDS_IN_FILTER + 1)
    ]
    if len(ids) > MOST_IDS_IN_FILTER:
        min_id, max_id = selected_df.agg(F.min(id_col), F.max(id_col)).first()
        return archive_df.filter(F.col(id_col).between(min_id, max_id))
    return archive_df.filter(f"{id_col} IN ({', '.join(ids) or 'NULL'})")


def _read_records(selected_df: DataFrame, files_df: DataFrame) -> DataFrame:
    files_df = _prune_archive(files_df, selected_df, "file_id")
    bodies_df = join_lookup(
        files_df, selected_df.select("file_id"), ["file_id"], "left_semi"
    )
    return read_in_chunks(
        bodies_df, FIELDS, "file_id", estimate_task_count(selected_df)
    )


def _load_files(
    versions_df: DataFrame, files_df: DataFrame, folders: RoutedFolders
) -> DataFrame:
    versions_df = checkpoint_eagerly(
        versions_df.withColumn("source", F.col("file_id").cast("string"))
    )
    return folders.load(
        versions_df,
        _read_records(versions_df, files_df),
        "file_id",
        FIELDS,
        scattered=False,
    )
