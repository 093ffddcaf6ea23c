"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators.columns import numeric_columns
from ordersift.orders import FIELDS, TYPED_SCHEMA
from ordersift.queries.inputs import SHEET_INDEX, notice_stream, raw_order_stream
from ordersift.sources.layers import Layers
from ordersift.sources.request_queue import request_queue
from ordersift.sources.tables import read_table, stream_table
from ordersift.streaming import monitors, run_requests
from ordersift.streaming.validation import validate_records
from ordersift.workspace import create_work_folder

CATALOGUED_FIELDS = (
    "ship_mode",
    "segment",
    "country",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
)


def stream_validate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append streamed records exactly once to the silver and reject datasets and return both."""
    work_dir = create_work_folder(spark, "record-stream")
    layers = Layers.below(work_dir)
    records = raw_order_stream(spark, sf_dir).select("line_id", *FIELDS)
    validate_records(records, layers, f"{work_dir}/checkpoint").awaitTermination()
    return layers.read(spark, f"line_id bigint, {TYPED_SCHEMA}").select(
        "line_id", "layer", *FIELDS
    )


def stream_daily_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running counts of accepted, rejected and unclassified records per order date."""
    work_dir = create_work_folder(spark, "daily-quality")
    records = raw_order_stream(spark, sf_dir)
    table = monitors.daily_quality_table(f"{work_dir}/days")
    monitors.track_daily_quality(
        records, table, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read(spark)


def stream_value_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running catalog of categorical values with their counts and first occurrences."""
    work_dir = create_work_folder(spark, "value-catalog")
    records = raw_order_stream(spark, sf_dir)
    table = monitors.value_catalog_table(f"{work_dir}/values")
    query = monitors.track_values(
        records, CATALOGUED_FIELDS, table, f"{work_dir}/checkpoint"
    )
    query.awaitTermination()
    return table.read(spark)


def stream_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published running profile of the order sheet's numeric columns."""
    work_dir = create_work_folder(spark, "running-profile")
    schema = read_table(spark, sf_dir, "order_sheet").schema
    stream_df = stream_table(spark, sf_dir, "order_sheet", schema)
    columns = numeric_columns(stream_df, exclude=[SHEET_INDEX])
    path = f"{work_dir}/profile"
    monitors.track_profile(
        stream_df, columns, path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return monitors.read_profile(spark, path)


def stream_notice_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate notifications and return one queued run request per created file version."""
    work_dir = create_work_folder(spark, "run-requests")
    events = notice_stream(spark, sf_dir)
    queue_path = f"{work_dir}/queue"
    dlq_path = f"{work_dir}/unreadable"
    query = run_requests.queue_run_requests(
        events, queue_path, dlq_path, f"{work_dir}/checkpoint"
    )
    query.awaitTermination()
    return request_queue(spark, queue_path).read()
