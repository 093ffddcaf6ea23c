"""Read and write Parquet tables. Each `<folder>/<name>.parquet` is a file or a folder of files."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename, dirname
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.functions.values import named
from ordersift.sources.storage import (
    can_rename,
    exists,
    make_empty_file,
    rename,
    without_globs,
)
from ordersift.workspace import estimated_bytes

log = logging.getLogger(__name__)

LARGEST_SPREAD_BYTES = 16 * 2**20
_SPREAD_BYTES_PER_TASK = 2**18
_NO_SUCCESS_MARK = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(without_globs(f"{folder}/{name}.parquet"))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a table as a file stream. New files are picked up in later micro-batches."""
    # The file source accepts a folder or a glob pattern, but not the plain path of a single file.
    pattern = f"{without_globs(folder)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def read_dataset(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet dataset without expanding globs, so the path matches the one written to."""
    return spark.read.schema(schema).parquet(without_globs(path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return constant_table(spark, [], schema)
    return read_dataset(spark, path, schema)


def store(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads it back."""
    df.write.options(**options).parquet(path, mode="overwrite")
    return read_dataset(df.sparkSession, path, df.schema)


def commit_staged(staged_df: DataFrame, path: str) -> None:
    """Overwrite a dataset with this run's staged Parquet files, given as a plain scan of them.

    Spark writes a schema-only file, the staged files are moved next to it, and `_SUCCESS` is moved
    last. Falls back to copying the rows if the files cannot be moved, e.g. across file systems or
    encryption zones.
    """
    spark = staged_df.sparkSession
    moves = _plan_moves(staged_df, path)
    if not moves:
        store(staged_df, path)
        return
    make_empty_file(spark, moves[-1].source)
    store(staged_df.limit(0), path, **_NO_SUCCESS_MARK)
    try:
        for source, target in moves:
            rename(spark, source, target)
    except OSError as error:
        if not rollback_staged(staged_df, path):
            raise
        log.warning(
            "Copying the rows to %s, since their files cannot be moved: %s", path, error
        )
        store(staged_df, path)
    spark.catalog.refreshByPath(path)


def rollback_staged(staged_df: DataFrame, path: str) -> bool:
    """Roll back the moves made by `commit_staged` so it can be retried. Return False on failure."""
    spark = staged_df.sparkSession
    moves = _plan_moves(staged_df, path)
    # If the first file is still staged, all are, and any `_SUCCESS` at `path` is another write's.
    if not moves or exists(spark, moves[0].source):
        return True
    try:
        for source, target in reversed(moves):
            if not exists(spark, source):
                rename(spark, target, source)
    except OSError as error:
        log.warning("The staged files cannot be taken back from %s: %s", path, error)
        return False
    return True


class _Move(NamedTuple):
    source: str
    target: str


def _plan_moves(staged_df: DataFrame, path: str) -> list[_Move]:
    """Return a move per staged file, then one for `_SUCCESS`, or no moves if a copy is required."""
    files = sorted(map(unquote, staged_df.inputFiles()))
    if not (files and can_rename(staged_df.sparkSession, files[0], path)):
        return []
    # Add an index to avoid collisions: a task reuses its file name in every folder it writes to.
    file_moves = [
        _Move(file, f"{path}/part-{index:05}-{basename(file).removeprefix('part-')}")
        for index, file in enumerate(files)
    ]
    return [*file_moves, _Move(f"{dirname(files[0])}/_SUCCESS", f"{path}/_SUCCESS")]


def store_all(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build each table and write it to `<folder>/<name>` with `store`.

    The jobs run concurrently so that one job's small final stages do not leave the cluster idle.
    """

    def write(name: str) -> DataFrame:
        return store(tables[name](), f"{folder}/{name}")

    with ThreadPoolExecutor(len(tables)) as pool:
        jobs = {
            name: pool.submit(inheritable_thread_target(spark)(write), name)
            for name in tables
        }
    return {name: job.result() for name, job in jobs.items()}


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows known at planning time, such as a report's column names.

    Passing the rows as Arrow embeds them in the query plan, with a known size and no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across cores, as Spark would process it in only one or two tasks.

    `keys` should be nearly unique and defaults to the first column. An input large enough to have
    several splits is returned unchanged, so this never shuffles more than `LARGEST_SPREAD_BYTES`.
    """
    size_bytes = estimated_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _SPREAD_BYTES_PER_TASK)
    if size_bytes > LARGEST_SPREAD_BYTES or n_partitions < 2:
        return df
    return df.repartition(n_partitions, *map(named, keys or df.columns[:1]))
