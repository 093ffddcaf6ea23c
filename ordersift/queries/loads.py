"""Queries that route uploads to per-file output folders and build the downstream datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.functions.routing import REJECT, SILVER
from ordersift.operators.ranking import top_k
from ordersift.orders import TYPED_SCHEMA, get_valid_orders
from ordersift.plans import file_loads, gold
from ordersift.queries.inputs import arrival_notices, order_files, raw_orders, uploads
from ordersift.sources.routed_folders import RoutedFolders
from ordersift.workspace import materialize, create_work_folder


def route_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input, output and reject paths of each run triggered by a notification."""
    runs_df = file_loads.get_triggered_runs(arrival_notices(spark, sf_dir))
    return runs_df.select("notice_id", "input_path", "output_path", "reject_path")


def output_folder_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find silver folders where a plain overwrite for one file would delete another's output."""
    return file_loads.find_folder_conflicts(uploads(spark, sf_dir))


def notice_triggered_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and load the file referenced by each notification, and report each run's status."""
    notices_df = arrival_notices(spark, sf_dir)
    files_df = order_files(spark, sf_dir)
    return file_loads.load_announced_files(notices_df, files_df, _new_lake(spark))


def missed_files_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill files that were missed because their notifications were lost, batched or encoded."""
    notices_df = arrival_notices(spark, sf_dir)
    files_df = order_files(spark, sf_dir)
    return file_loads.backfill(files_df, _new_lake(spark), notices_df).drop(
        "status", "reason"
    )


def reupload_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each folder's first upload, apply later uploads, and return each record's folder."""
    raw_df = raw_orders(spark, sf_dir)
    lake = _new_lake(spark)
    versions_df = file_loads.get_upload_versions(uploads(spark, sf_dir))
    earliest_df = top_k(
        versions_df, ["output_path"], [F.asc("version_at"), F.asc("version_no")], 1
    )
    file_loads.load_uploads(earliest_df, raw_df, lake)
    file_loads.load_uploads(versions_df, raw_df, lake)
    stored_df = lake.read("line_id bigint, upload_id bigint", SILVER, REJECT)
    return stored_df.select("line_id", "upload_id", "folder")


def silver_consolidation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge per-file silver folders into a month-partitioned dataset and return monthly totals."""
    lake = _new_lake(spark)
    versions_df = file_loads.get_upload_versions(uploads(spark, sf_dir))
    file_loads.load_uploads(versions_df, raw_orders(spark, sf_dir), lake)
    schema = f"line_id bigint, upload_id bigint, {TYPED_SCHEMA}"
    silver_df = file_loads.consolidate_silver(
        lake, schema, create_work_folder(spark, "silver-by-month")
    )
    return silver_df.groupBy("order_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("folder").alias("n_folders"),
        F.sum("sales").alias("sales_total"),
    )


def silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold tables from accepted orders and return the monthly sales table."""
    silver_df = materialize(
        get_valid_orders(raw_orders(spark, sf_dir)).select(*gold.REQUIRED_FIELDS)
    )
    return gold.build_gold(silver_df, create_work_folder(spark, "gold"))[
        "monthly_sales"
    ]


def gold_product_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table of sales, profit, loss-making lines and discount per product."""
    return gold.product_performance(get_valid_orders(raw_orders(spark, sf_dir)))


def gold_customer_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table of first and last order dates, order count and revenue per customer."""
    return gold.customer_value(get_valid_orders(raw_orders(spark, sf_dir)))


def gold_shipping_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold table of days to shipment by month and ship mode."""
    return gold.shipping_times(get_valid_orders(raw_orders(spark, sf_dir)))


def _new_lake(spark: SparkSession) -> RoutedFolders:
    return RoutedFolders(spark, create_work_folder(spark, "lake"))
