"""The run request queue and its results table, both partitioned by event day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.sources.journal import Journal
from ordersift.sources.routed_folders import RoutedFolders

REQUEST_KEY = ["input_path", "event_time"]
REQUEST_COLUMNS = [*REQUEST_KEY, "output_path", "reject_path"]
UNKNOWN_DAY = "unknown"

_RESULT_SCHEMA = (
    "input_path string, event_time string, status string, reason string, n_accepted bigint,"
    " n_rejected bigint"
)


def request_queue(spark: SparkSession, path: str) -> Journal:
    """Return the queue: one row per created file version, with input, output and reject paths."""
    schema = ", ".join(f"{name} string" for name in REQUEST_COLUMNS)
    return Journal(spark, path, schema, "event_day", _event_day())


def request_results(folders: RoutedFolders) -> Journal:
    """Return the table that records the outcome of each request processed into `folders`."""
    spark = folders.spark
    path = f"{folders.root}/_ledger/requests"
    return Journal(
        spark, path, _RESULT_SCHEMA, "event_day", _event_day(), DataFrame.distinct
    )


def _event_day() -> Column:
    day = F.regexp_substr("event_time", F.lit("^[0-9]{4}-[01][0-9]-[0-3][0-9]"))
    return F.coalesce(day, F.lit(UNKNOWN_DAY))
