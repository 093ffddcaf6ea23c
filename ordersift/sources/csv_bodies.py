"""Parse CSV files archived in a table, with one row per file version and its text in `body`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions import csv_text
from ordersift.sources.tables import repartition_small_input

RECORDS_PER_CHUNK = 50_000


def header_width() -> Column:
    """Return the number of header fields in `body`, or 0 if it has no records."""
    return F.size(csv_text.header_fields(F.col("body")))


def split_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per record with its `record_no` and `record` text. Record 0 is the header."""
    return repartition_small_input(
        _explode_records(files, keep_cols), *keep_cols, "record_no"
    )


def name_by_position(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Parse the `record` text into `columns` by position, passing `keep_cols` through."""
    parsed = df.withColumn(
        "parsed", csv_text.parse_by_position(F.col("record"), columns)
    )
    return parsed.select(*keep_cols, *(f"parsed.{name}" for name in columns))


def read_bodies(
    files: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Parse records into string `columns` by position, skipping files whose header width differs."""
    records = split_records(files.filter(header_width() == len(columns)), keep_cols)
    return name_by_position(
        records.filter("record_no > 0"), columns, [*keep_cols, "record_no"]
    )


def read_without_shuffle(
    files: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Parse non-header records into string `columns` by position, within each file's partition."""
    return name_by_position(
        _explode_records(files, keep_cols).filter("record_no > 0"), columns, keep_cols
    )


def read_in_chunks(
    files: DataFrame,
    columns: Sequence[str],
    key: str,
    num_partitions: int,
    chunk_size: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Return the records of `read_bodies` with their file's `key`, using `num_partitions` tasks.

    Records are shuffled as unparsed text, one row per chunk of a file, so a small file stays in one
    task and a large file is distributed across many.
    """
    split = files.select(key, csv_text.records(F.col("body")).alias("records"))
    n_records = F.size("records")
    width = F.size(csv_text.fields(F.get("records", 0)))
    chunk_starts = F.sequence(F.lit(2), n_records, F.lit(chunk_size))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("records", start, chunk_size)
    )
    valid_chunks = F.when((n_records > 1) & (width == len(columns)), chunks)
    chunked = split.select(key, F.posexplode(valid_chunks).alias("piece_no", "piece"))
    chunked = chunked.repartition(num_partitions, key, "piece_no")
    return name_by_position(
        chunked.select(key, F.explode("piece").alias("record")), columns, [key]
    )


def _explode_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    indexed_records = F.posexplode(csv_text.records(F.col("body"))).alias(
        "record_no", "record"
    )
    return files.select(*keep_cols, indexed_records)
