"""Streaming data quality metrics.

These queries use no watermark, since records must be counted however late they arrive. State grows
with the number of days, distinct values or columns reported on, not with the number of records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.functions.values import nan_to_null
from ordersift.operators.columns import melt_numbers, melt_text
from ordersift.operators.moments import (
    STATISTIC_NAMES,
    moment_state_aggregates,
    derive_denoised_statistics,
)
from ordersift.operators.rules import verdict_counts
from ordersift.orders import validate_orders
from ordersift.sources.storage import exists
from ordersift.sources.tables import constant_table, read_dataset
from ordersift.streaming.live_table import LiveTable
from ordersift.streaming.runner import start_batches

UNKNOWN_DAY = "unknown"
RUNNING_PROFILE_SCHEMA = (
    "column_name string, n_present bigint, n_missing bigint, "
    + ", ".join(f"{name} double" for name in STATISTIC_NAMES)
)


def daily_quality_table(path: str) -> LiveTable:
    schema = (
        "order_day string, n_accepted bigint, n_rejected bigint, n_unclassified bigint,"
        " accepted_share double"
    )
    return LiveTable(path, schema, ["order_day"])


def track_daily_quality(
    records: DataFrame, table: LiveTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Validate raw records and upsert verdict counts per order day into a `daily_quality_table`."""
    day = F.coalesce(F.col("order_date").cast("string"), F.lit(UNKNOWN_DAY)).alias(
        "order_day"
    )
    accepted_share = F.expr("n_accepted / (n_accepted + n_rejected + n_unclassified)")
    daily_metrics = validate_orders(records).groupBy(day).agg(*verdict_counts())
    daily_metrics = daily_metrics.withColumn("accepted_share", accepted_share)
    return start_batches(daily_metrics, table.upsert, checkpoint, every, "update")


def value_catalog_table(path: str, n_shards: int = 8) -> LiveTable:
    schema = (
        "column_name string, field_value string, n_rows bigint, first_line_id bigint,"
        " first_upload_id bigint"
    )
    return LiveTable(path, schema, ["column_name", "field_value"], n_shards)


def track_values(
    records: DataFrame,
    columns: Sequence[str],
    table: LiveTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each non-null value's count and first occurrence into a `value_catalog_table`."""
    catalog = (
        melt_text(records, columns, ["line_id", "upload_id"])
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("field_value"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("line_id").alias("first_line_id"),
            F.min_by("upload_id", "line_id").alias("first_upload_id"),
        )
    )
    return start_batches(catalog, table.upsert, checkpoint, every, "update")


def track_profile(
    df: DataFrame,
    columns: Sequence[str],
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish a cumulative profile of the numeric columns after each batch, for `read_profile`.

    Batches alternate between two folders under `path`, so one of them is always complete.
    """
    n_present = F.count(nan_to_null(F.col("value")))
    profile = (
        melt_numbers(df, columns)
        .groupBy("column_name")
        .agg(
            n_present.alias("n_present"),
            (F.count("*") - n_present).alias("n_missing"),
            *moment_state_aggregates(),
        )
        .withColumns(derive_denoised_statistics())
        .select("column_name", "n_present", "n_missing", *STATISTIC_NAMES)
    )

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        snapshot.write.parquet(f"{path}/turn={batch_id % 2}", mode="overwrite")

    return start_batches(profile, write_snapshot, checkpoint, every, "complete")


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete profile published by `track_profile`, with one row per column."""
    folders = [
        f"{path}/turn={n}" for n in (0, 1) if exists(spark, f"{path}/turn={n}/_SUCCESS")
    ]
    schema = f"{RUNNING_PROFILE_SCHEMA}, batch_id bigint"
    rows = [
        row
        for folder in folders
        for row in read_dataset(spark, folder, schema).collect()
    ]
    latest_batch_id = max((row.batch_id for row in rows), default=None)
    profile = [row[:-1] for row in rows if row.batch_id == latest_batch_id]
    return constant_table(spark, profile, RUNNING_PROFILE_SCHEMA)
