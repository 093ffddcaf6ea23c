"""Read a folder of order CSV files into one DataFrame of string columns, skipping invalid files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.orders import FIELDS
from ordersift.sources.csv_files import (
    inspect_input,
    read_by_position,
    collect_read_paths,
)

log = logging.getLogger(__name__)

# Per-file load statuses. UNCHANGED means the same or a newer version is already loaded.
LOADED = "loaded"
UNCHANGED = "unchanged"
MISSING = "missing"
BAD_HEADER, FAILED = "bad_header", "failed"


@dataclass(frozen=True)
class OrderFiles:
    """The result of reading order files.

    `records` has `read_path` and the 21 string fields. `refused` has the `path`, `status` and
    `reason` of each skipped file.
    """

    records: DataFrame
    refused: DataFrame


def read_order_files(
    spark: SparkSession, path: str, multi_line: bool = True, whole: bool = True
) -> OrderFiles:
    """Read a single file, or every file under a folder regardless of its name.

    Files flagged by `with_skip_reasons` are skipped. See `inspect_files` for `whole`.
    """
    files_df = with_skip_reasons(inspect_input(spark, path, whole))
    skipped_df = files_df.filter("status IS NOT NULL").select(
        "path", "status", "reason"
    )
    log_skipped_files(skipped_df)
    valid_paths = collect_read_paths(files_df.filter("status IS NULL"))
    return OrderFiles(
        read_by_position(spark, valid_paths, FIELDS, multi_line), skipped_df
    )


def with_skip_reasons(inspected_df: DataFrame) -> DataFrame:
    """Set `status` and `reason` for files that are unreadable or do not have 21 header fields.

    Columns are mapped by position, so any other field count would put values in the wrong columns.
    An empty file has 0 fields.
    """
    n_fields, error = F.size("header"), F.col("error")
    status = F.when(error.isNotNull(), FAILED).when(n_fields != len(FIELDS), BAD_HEADER)
    header_error = F.when(
        n_fields != len(FIELDS), F.format_string("its header has %d fields", n_fields)
    )
    flagged_df = inspected_df.withColumns(
        {"status": status, "reason": F.coalesce(error, header_error)}
    )
    return flagged_df.drop("header", "error")


def log_skipped_files(skipped_df: DataFrame, max_logged: int = 20) -> int:
    """Log a warning for up to `max_logged` skipped files and return the total number skipped.

    The total is also logged if the limit is reached.
    """
    sample = skipped_df.orderBy("path").take(max_logged)
    for file in sample:
        log.warning("Refused %s: %s", file.path, file.reason)
    if len(sample) < max_logged:
        return len(sample)
    log.warning("Refused %d files in all", n_skipped := skipped_df.count())
    return n_skipped
