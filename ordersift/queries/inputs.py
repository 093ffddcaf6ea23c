"""Readers for the queries' input tables."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.orders import TEXT_SCHEMA
from ordersift.sources.notices import NOTICE_SCHEMA
from ordersift.sources.tables import read_table, stream_table

SHEET_INDEX = "row_no"


def raw_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read unvalidated order records: `line_id`, `upload_id` and the 21 fields as strings."""
    return read_table(spark, sf_dir, "raw_orders")


def raw_order_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read `raw_orders` as a streaming file source."""
    schema = f"line_id bigint, upload_id bigint, {TEXT_SCHEMA}"
    return stream_table(spark, sf_dir, "raw_orders", schema)


def uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read version metadata for the source files of `raw_orders`."""
    return read_table(spark, sf_dir, "uploads")


def order_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the stored order file versions, each with its full CSV content."""
    return read_table(spark, sf_dir, "order_files")


def arrival_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read S3 event notifications for the objects in `order_files`, one row per delivery."""
    return read_table(spark, sf_dir, "arrival_notices")


def notice_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read `arrival_notices` as a streaming file source."""
    return stream_table(spark, sf_dir, "arrival_notices", NOTICE_SCHEMA)


def suspect_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw bytes of manually uploaded order files that may be corrupt."""
    return read_table(spark, sf_dir, "suspect_files")


def order_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read an unvalidated order file with inferred types and `SHEET_INDEX` as its row index."""
    return read_table(spark, sf_dir, "order_sheet")
