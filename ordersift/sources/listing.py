"""Distributed file listing, returning rows of `path`, `length` and `modified_micros`.

Spark's built-in file sources skip empty files and names that start with '_' or '.', and hold the
whole listing on the driver. These listings include such files and stay on the executors.
"""

import errno
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.sources.storage import resolve_arrow_path
from ordersift.sources.tables import constant_table
from ordersift.workspace import checkpoint_eagerly

_FILE_SCHEMA = "path string, length bigint, modified_micros bigint"
_MOST_SUBFOLDERS_ALONE = 32
_TASK_BYTES = 32 * 2**20
# Hadoop and Spark metadata files: success markers, checksums, logs and uncommitted output.
_BOOKKEEPING = re.compile(
    r"(?s)_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_"
)


def list_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Recursively list the files at these qualified paths, ignoring paths that do not exist.

    Globs are not expanded. Each task recurses on its own until it reaches a folder with many
    subfolders, which are then redistributed across tasks.
    """

    def walk_folder(folder: dict) -> Iterator[dict]:
        entries = _list_entries(folder["path"])
        should_fan_out = (
            sum(entry["length"] is None for entry in entries) > _MOST_SUBFOLDERS_ALONE
        )
        for entry in entries:
            yield from (
                [entry]
                if should_fan_out or entry["length"] is not None
                else walk_folder(entry)
            )

    def list_location(location: dict) -> Iterable[dict]:
        info = _get_file_info(location["path"])
        if info.type == fs.FileType.Directory:
            return walk_folder(location)
        return [_to_listing_row(location["path"], info)] if info.is_file else []

    roots_df = constant_table(
        spark, [(path, None, None) for path in locations], _FILE_SCHEMA
    )
    levels = [checkpoint_eagerly(flat_map_rows(roots_df, list_location))]
    while not (pending_df := levels[-1].where("length IS NULL")).isEmpty():
        levels.append(
            checkpoint_eagerly(
                flat_map_rows(repartition_files(pending_df), walk_folder)
            )
        )
    return reduce(DataFrame.union, levels).where("length IS NOT NULL")


def with_file_status(df: DataFrame) -> DataFrame:
    """Add `length`, `modified_micros` and `error` for each `path`; null if the file is missing."""

    def add_status(row: dict) -> list[dict]:
        try:
            return [
                (
                    row | _to_listing_row(row["path"], _get_file_info(row["path"]))
                    if row["path"]
                    else row
                )
            ]
        except OSError as error:
            return [
                (
                    row
                    if error.errno == errno.ENAMETOOLONG
                    else row | {"error": str(error)}
                )
            ]

    return flat_map_rows(
        repartition_files(df),
        add_status,
        "length bigint, modified_micros bigint, error string",
    )


def repartition_files(files_df: DataFrame, key: str = "path") -> DataFrame:
    """Repartition across all cores, since Spark sizes tasks by bytes and listing rows are tiny."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, key
    )


def estimate_task_count(files_df: DataFrame) -> int:
    """Estimate a task count from total file size, rounded up to a multiple of the parallelism."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 1
    return parallelism * math.ceil(total_bytes / (parallelism * _TASK_BYTES))


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    extra_schema: str = "",
    batch_size: int = 1000,
) -> DataFrame:
    """Flat-map `func` over the rows on the executors. `extra_schema` is the DDL of new columns."""
    schema = StructType(
        [*df.schema, *(StructType.fromDDL(extra_schema) if extra_schema else [])]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for chunk in batched(results, batch_size):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _get_file_info(location: str) -> fs.FileInfo:
    filesystem, path = resolve_arrow_path(location)
    return filesystem.get_file_info(path)


def _list_entries(folder: str) -> list[dict]:
    filesystem, path = resolve_arrow_path(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    data_entries = (
        entry for entry in entries if not _BOOKKEEPING.fullmatch(entry.base_name)
    )
    return [
        _to_listing_row(f"{folder}/{entry.base_name}", entry) for entry in data_entries
    ]


def _to_listing_row(location: str, info: fs.FileInfo) -> dict:
    """Build a listing row. Length and modification time are null for anything but a file."""
    length, micros = (
        (info.size, info.mtime_ns // 1000) if info.is_file else (None, None)
    )
    return {"path": location, "length": length, "modified_micros": micros}
