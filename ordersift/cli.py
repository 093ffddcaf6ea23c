"""Validate, load and profile retail order files on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordersift.functions.routing import WATCHED_PREFIX
from ordersift.operators import points
from ordersift.operators.columns import text_columns
from ordersift.operators.correlation import compute_correlations
from ordersift.operators.frequencies import describe_categories
from ordersift.operators.inference import NULL_MARKERS
from ordersift.orders import TYPED_SCHEMA
from ordersift.plans import file_loads
from ordersift.plans.exploration import explore_csv, load_csv
from ordersift.plans.gold import build_gold
from ordersift.plans.landed_files import sync_landing, work_off_queue
from ordersift.plans.validation import PREVIEW_ROWS, validate_files
from ordersift.queries import (
    exploration,
    files,
    inputs,
    learning,
    loads,
    profiles,
    quality,
    streams,
    validation,
)
from ordersift.retries import RetryPolicy
from ordersift.session import build_session
from ordersift.sources.layers import Layers
from ordersift.sources.order_files import FAILED
from ordersift.sources.routed_folders import RoutedFolders
from ordersift.sources.tables import read_dataset
from ordersift.streaming import monitors
from ordersift.streaming.run_requests import queue_run_requests
from ordersift.streaming.validation import validate_arriving_files, validate_records

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], None]

MAX_DISPLAY_ROWS = 500

_QUERY_MODULES = (
    validation,
    loads,
    files,
    quality,
    exploration,
    profiles,
    learning,
    streams,
)
_COMMANDS: dict[Command, dict[str, dict]] = {}

_PATH_OPTION = {"required": True}
_TABLES_OPTION = {"required": True, "help": "the folder of the Parquet tables"}
_ROOT_OPTION = {
    "required": True,
    "help": "the folder that stands for 's3://' in routed paths",
}
_PREFIX_OPTION = {
    "default": WATCHED_PREFIX,
    "help": "the keys to load (default: %(default)s)",
}
_SINGLE_LINE_OPTION = {
    "action": "store_true",
    "help": "no value holds a line break: split all files",
}
_OUTPUT_OPTION = {
    "help": "a new folder for the result as Parquet; without it, the first rows are shown"
}
_STREAM_OPTIONS = {
    "checkpoint": {"required": True, "help": "where progress is kept between runs"},
    "every": {"help": "such as '1 minute'; without it, catch up and stop"},
}
_RETRY_OPTIONS = {
    "retries": {"type": int, "default": RetryPolicy.retries},
    "retry_wait": {"type": float, "default": RetryPolicy.first_wait_seconds},
}
_PER_FILE_OPTIONS = {"root": _ROOT_OPTION, "prefix": _PREFIX_OPTION, **_RETRY_OPTIONS}
_CSV_OPTIONS = {
    "input_path": _PATH_OPTION,
    "index": {"help": "a column that numbers the rows"},
    "single_line": _SINGLE_LINE_OPTION,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def command(**options: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Each keyword maps an option to its argparse settings."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@command(
    input_path=_PATH_OPTION,
    output_path=_PATH_OPTION,
    reject_path=_PATH_OPTION,
    keep_unclassified={"action": "store_true", "help": "store them as rejects"},
    single_line=_SINGLE_LINE_OPTION,
    **_RETRY_OPTIONS,
)
def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate order CSV files and write the silver and reject datasets."""
    paths = args.input_path, args.output_path, args.reject_path
    options = {
        "keep_unclassified": args.keep_unclassified,
        "multi_line": not args.single_line,
    }
    _build_retry_policy(args).run(
        lambda: validate_files(spark, args.job_name, *paths, **options)
    )


@command(
    input_path={"default": "bronce"},
    output_path={"default": "silver"},
    reject_path={"default": "reject"},
)
def trial_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate ./bronce, write ./silver and ./reject, and preview both outputs."""
    validate_files(
        spark, args.job_name, args.input_path, args.output_path, args.reject_path
    )
    layers = Layers(args.output_path, args.reject_path)
    for layer, n_rows in PREVIEW_ROWS.items():
        layers.read_layer(spark, layer, TYPED_SCHEMA).show(n_rows)


@command(landing=_PATH_OPTION, **_PER_FILE_OPTIONS, **_STREAM_OPTIONS)
def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate files arriving at <bucket>/<key> and write per-file silver and reject folders."""
    paths = args.landing, args.root, args.checkpoint
    options = {"every": args.every, "retry": _build_retry_policy(args)}
    validate_arriving_files(spark, *paths, args.prefix, **options).awaitTermination()


@command(landing=_PATH_OPTION, **_PER_FILE_OPTIONS)
def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the same validation as watch in a single batch."""
    _run_per_file_job(
        spark, args, lambda folders: sync_landing(args.landing, folders, args.prefix)
    )


@command(
    queue={"required": True, "help": "the output of queue-requests"},
    landing=_PATH_OPTION,
    root=_ROOT_OPTION,
    since={"default": "", "help": "the first event day to look at, such as 2024-01-31"},
    **_RETRY_OPTIONS,
)
def load_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the landed files referenced by pending requests in a queue."""
    _run_per_file_job(
        spark, args, partial(work_off_queue, args.queue, args.landing, since=args.since)
    )


@command(tables=_TABLES_OPTION, **_PER_FILE_OPTIONS)
def load_notices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the archived files referenced by storage notifications."""
    tables = inputs.arrival_notices(spark, args.tables), inputs.order_files(
        spark, args.tables
    )
    job = partial(file_loads.load_announced_files, *tables, prefix=args.prefix)
    _run_per_file_job(spark, args, job)


@command(tables=_TABLES_OPTION, **_PER_FILE_OPTIONS)
def load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each upload that is newer than the version in its silver and reject folders."""
    versions_df = file_loads.get_upload_versions(
        inputs.uploads(spark, args.tables), args.prefix
    )
    records_df = inputs.raw_orders(spark, args.tables)
    _run_per_file_job(
        spark, args, partial(file_loads.load_uploads, versions_df, records_df)
    )


@command(tables=_TABLES_OPTION, **_PER_FILE_OPTIONS)
def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load archived files that are missing from their output folders."""
    archive_df = inputs.order_files(spark, args.tables)
    _run_per_file_job(
        spark, args, partial(file_loads.backfill, archive_df, prefix=args.prefix)
    )


@command(root=_ROOT_OPTION, output_path=_OUTPUT_OPTION)
def problems(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the refused and failed files from per-file loads, with the reason for each."""
    problems_df = (
        RoutedFolders(spark, args.root).problems().select("source", "status", "reason")
    )
    _write_or_show(problems_df, args, "source", width=0)


@command(root=_ROOT_OPTION, output_path=_PATH_OPTION)
def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the per-file silver folders as one dataset partitioned by order month."""
    file_loads.consolidate_silver(
        RoutedFolders(spark, args.root), TYPED_SCHEMA, args.output_path
    )


@command(input_path=_PATH_OPTION, output_path=_PATH_OPTION)
def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the reporting tables from a silver dataset."""
    build_gold(read_dataset(spark, args.input_path, TYPED_SCHEMA), args.output_path)


@command(
    tables=_TABLES_OPTION,
    output_path=_PATH_OPTION,
    reject_path=_PATH_OPTION,
    **_STREAM_OPTIONS,
)
def stream_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append each new raw record to the silver or the reject dataset, exactly once."""
    records_df = inputs.raw_order_stream(spark, args.tables)
    layers = Layers(args.output_path, args.reject_path)
    validate_records(records_df, layers, args.checkpoint, args.every).awaitTermination()


@command(tables=_TABLES_OPTION, output_path=_PATH_OPTION, **_STREAM_OPTIONS)
def track_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table of accepted, rejected and lost record counts per order date."""
    records_df = inputs.raw_order_stream(spark, args.tables)
    table = monitors.daily_quality_table(args.output_path)
    monitors.track_daily_quality(
        records_df, table, args.checkpoint, args.every
    ).awaitTermination()


@command(
    tables=_TABLES_OPTION,
    output_path=_PATH_OPTION,
    reject_path=_PATH_OPTION,
    prefix=_PREFIX_OPTION,
    **_STREAM_OPTIONS,
)
def queue_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Queue one run request per file version and quarantine malformed storage notifications."""
    notifications_df = inputs.notice_stream(spark, args.tables)
    paths = args.output_path, args.reject_path, args.checkpoint
    queue_run_requests(
        notifications_df, *paths, args.prefix, args.every
    ).awaitTermination()


@command(
    **_CSV_OPTIONS,
    output_path=_PATH_OPTION,
    bins={"type": int, "default": 50},
    top_n={"type": int, "default": 10},
)
def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile any CSV and write the data for its histograms, bar charts and scatter plots."""
    options = {
        "bins": args.bins,
        "top_n": args.top_n,
        "multi_line": not args.single_line,
    }
    result = explore_csv(
        spark,
        args.input_path,
        args.output_path,
        args.index,
        missing_words=NULL_MARKERS,
        **options,
    )
    result.profile.show(MAX_DISPLAY_ROWS)


@command(
    **_CSV_OPTIONS,
    columns={"nargs": "+", "help": "default: all text"},
    output_path=_OUTPUT_OPTION,
)
def categories(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the distinct count and the first, most and least frequent values per CSV column."""
    df, index_col = _load_csv_from_args(spark, args)
    columns = args.columns or text_columns(df, exclude=[index_col])
    _write_or_show(
        describe_categories(df, columns, index_col),
        args,
        "column_name",
        "section",
        "place",
    )


@command(
    **_CSV_OPTIONS,
    threshold={"type": float, "required": True},
    output_path=_OUTPUT_OPTION,
)
def correlate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute correlations between numeric CSV columns, masking those weaker than a threshold."""
    df, index_col = _load_csv_from_args(spark, args)
    _write_or_show(
        compute_correlations(df.drop(index_col), args.threshold),
        args,
        "column_x",
        "column_y",
    )


@command(
    **_CSV_OPTIONS,
    target={"required": True},
    variables={"nargs": "+", "help": "default: all other numeric columns"},
    grid={"type": int, "help": "count the points in this many bins per axis"},
    output_path=_OUTPUT_OPTION,
)
def scatter(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate scatter plot data for a CSV's numeric columns against a target column."""
    points_df = points.get_points_by_target(
        *_load_csv_from_args(spark, args), args.target, args.variables
    )
    _write_or_show(
        points.compute_grid_density(points_df, args.grid) if args.grid else points_df,
        args,
    )


@command(
    name={
        "required": True,
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "see below",
    },
    tables=_TABLES_OPTION,
    output_path=_OUTPUT_OPTION,
)
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordersift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_help = "\n".join(
        f"{name}\n    {handler.__doc__}" for name, handler in discover_queries().items()
    )
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=query_help if handler is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--job-name", default=f"ordersift-{name}")
        for option, settings in options.items():
            subparser.add_argument("--" + option.replace("_", "-"), **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordersift").setLevel(logging.INFO)
    args.run(build_session(args.job_name), args)


def _build_retry_policy(args: argparse.Namespace) -> RetryPolicy:
    return RetryPolicy(args.retries, args.retry_wait)


def _run_per_file_job(
    spark: SparkSession,
    args: argparse.Namespace,
    job: Callable[[RoutedFolders], DataFrame],
) -> None:
    """Run a job with retries, print file counts by status, then exit nonzero if any file failed."""
    folders = RoutedFolders(spark, args.root, _build_retry_policy(args))
    counts = dict(
        folders.retry.run(lambda: job(folders)).groupBy("status").count().collect()
    )
    print(
        ", ".join(f"{n} {status}" for status, n in sorted(counts.items()))
        or "Nothing to load"
    )
    if FAILED in counts:
        raise SystemExit(
            f"{counts[FAILED]} failed; the command `problems` lists the reasons"
        )


def _load_csv_from_args(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, str]:
    return load_csv(
        spark, args.input_path, args.index, NULL_MARKERS, not args.single_line
    )


def _write_or_show(
    df: DataFrame, args: argparse.Namespace, *sort_cols: str, width: int = 40
) -> None:
    if args.output_path:
        df.write.parquet(args.output_path)
    else:
        (df.orderBy(*sort_cols) if sort_cols else df).show(
            MAX_DISPLAY_ROWS, truncate=width
        )
