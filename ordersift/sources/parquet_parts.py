"""Read and write large numbers of small Parquet files on the executors using Arrow.

Spark's writer and reader set up a Hadoop job context for each file, and the driver commits or
lists them all. For files of a few hundred rows, that overhead far exceeds the cost of the data.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.sources.listing import estimate_task_count
from ordersift.sources.storage import resolve_arrow_path

# Bytes a task buffers before writing a part file or yielding a batch to Spark, respectively.
PART_BYTES = 64 * 2**20
_BATCH_BYTES = 4 * 2**20

# Below this row count, dictionary encoding costs time and saves little space.
_DICTIONARY_ROWS = 100
_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4", "lzo": "snappy"}


def write_parts(
    df: DataFrame, keys: Sequence[str], folder: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Write the non-key columns to part files split by `keys`, which must be non-null.

    Returns a manifest of `keys`, `part` (the file's path relative to `folder`) and `n_rows`. The
    files are written when the manifest is evaluated, so evaluate it only once. Each task attempt
    writes to its own subfolder, and files from failed attempts never appear in the manifest.
    """
    data_columns = [name for name in df.columns if name not in keys]
    manifest_schema = (
        StructType([*df.select(*keys).schema])
        .add("part", "string")
        .add("n_rows", "long")
    )
    arrow_schema = to_arrow_schema(manifest_schema)
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec").lower()
    options = {"compression": _ARROW_CODECS.get(codec, codec), "store_schema": False}

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), attempt_id, manifest = (
            resolve_arrow_path(folder),
            uuid.uuid4().hex,
            [],
        )
        for key, group in groupby(
            _split_by_key(batches, keys, data_columns), itemgetter(0)
        ):
            for table in _coalesce_batches((batch for _, batch in group), part_bytes):
                if not manifest:
                    filesystem.create_dir(f"{base_path}/{attempt_id}")
                part = f"{attempt_id}/{len(manifest):05}.parquet"
                with filesystem.open_output_stream(f"{base_path}/{part}") as stream:
                    stream.write(serialize_parquet(table, **options))
                manifest.append(key | {"part": part, "n_rows": table.num_rows})
        yield pa.RecordBatch.from_pylist(manifest, arrow_schema)

    return df.sortWithinPartitions(*keys).mapInArrow(write_partition, manifest_schema)


def read_parts(files_df: DataFrame, schema: str, label_column: str) -> DataFrame:
    """Read the listed files, prepending each file's `label_column` string to its rows.

    Columns are matched by name, case-insensitively, and missing columns are null. `files_df` must
    have `path` and `length`. It is evaluated twice, so it should be cheap to recompute.
    """
    read_schema = StructType.fromDDL(schema).toNullable()
    output_schema = StructType(
        [files_df.schema[label_column], *read_schema]
    ).toNullable()
    fields = [
        (field.name.lower(), field.type) for field in to_arrow_schema(read_schema)
    ]
    arrow_schema = to_arrow_schema(output_schema)

    def read_file(file: dict) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_path(file["path"])
        with filesystem.open_input_file(path) as stream:
            is_small = file["length"] <= _BATCH_BYTES
            parquet_file = pq.ParquetFile(
                pa.BufferReader(stream.read_buffer()) if is_small else stream
            )
            if not parquet_file.metadata.num_rows:
                return
            file_columns = {
                name.lower(): name for name in parquet_file.schema_arrow.names
            }
            projection = [
                file_columns[name] for name, _ in fields if name in file_columns
            ]
            for batch in parquet_file.iter_batches(
                2**13, columns=projection, use_threads=False
            ):
                columns = [
                    (
                        batch[file_columns[name]]
                        if name in file_columns
                        else pa.nulls(len(batch), dtype)
                    )
                    for name, dtype in fields
                ]
                labels = pa.repeat(
                    pa.scalar(file[label_column], pa.string()), len(batch)
                )
                yield pa.RecordBatch.from_arrays(
                    [labels, *columns], schema=arrow_schema
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data_batches = (
            data
            for batch in batches
            for file in batch.to_pylist()
            for data in read_file(file)
        )
        for table in _coalesce_batches(data_batches, _BATCH_BYTES):
            yield from table.to_batches()

    repartitioned_df = files_df.select("path", "length", label_column).repartition(
        estimate_task_count(files_df), "path"
    )
    return repartitioned_df.mapInArrow(read_partition, output_schema)


def serialize_parquet(table: pa.Table, **options) -> pa.Buffer:
    """Serialize the table to an in-memory Parquet file so it can be stored in a single write."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, use_dictionary=table.num_rows >= _DICTIONARY_ROWS, **options
    )
    return sink.getvalue()


def _split_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split each batch into slices of consecutive rows with equal keys, yielding (key, slice)."""
    for batch in filter(len, batches):
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        key_values = batch.select(keys).take(starts).to_pylist()
        data = batch.select(columns)
        for key, (start, stop) in zip(key_values, pairwise([*starts, len(batch)])):
            yield key, data.slice(start, stop - start)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables, starting a new table once `target_bytes` is reached."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        # Each column has about 1 KiB of memory overhead, even when empty.
        buffered_bytes += buffer[-1].nbytes + 2**10 * batch.num_columns if buffer else 0
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
