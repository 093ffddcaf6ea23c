"""The gold layer: reporting tables built from the typed, accepted orders of the silver layer."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import format_year_month
from ordersift.orders import MEASURES
from ordersift.sources.tables import store_all

REQUIRED_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "region",
    "product_id",
    "category",
    "sub_category",
    *MEASURES,
)


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate sales and profit by month, region and category. Counts and amounts are additive."""
    return orders.groupBy(_order_month(), "region", "category", "sub_category").agg(
        *_sales_aggregates()
    )


def product_performance(orders: DataFrame) -> DataFrame:
    """Aggregate sales metrics and the mean discount for each product."""
    return orders.groupBy("product_id").agg(
        *_sales_aggregates(), F.avg("discount").alias("mean_discount")
    )


def customer_value(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each customer."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("n_orders"),
        *_sales_aggregates(),
    )


def shipping_times(orders: DataFrame) -> DataFrame:
    """Aggregate days to ship by month and ship mode. Validation does not reject negative values."""
    days_to_ship = F.datediff("ship_date", "order_date")
    return orders.groupBy(_order_month(), "ship_mode").agg(
        F.count("*").alias("n_lines"),
        F.count_if(days_to_ship < 0).alias("n_shipped_before_order"),
        F.avg(F.when(days_to_ship >= 0, days_to_ship)).alias("mean_days"),
        F.max(F.when(days_to_ship >= 0, days_to_ship)).alias("most_days"),
    )


GOLD_TABLES = (monthly_sales, product_performance, customer_value, shipping_times)


def build_gold(orders: DataFrame, output_folder: str) -> dict[str, DataFrame]:
    """Overwrite each gold table in a subfolder named after it, and return the persisted tables."""
    table_builders = {
        builder.__name__: partial(builder, orders) for builder in GOLD_TABLES
    }
    return store_all(orders.sparkSession, output_folder, table_builders)


def _order_month() -> Column:
    return format_year_month(F.col("order_date")).alias("order_month")


def _sales_aggregates() -> list[Column]:
    """Build the shared sales aggregates. Amounts are summed as decimals for reproducible totals."""
    sales = F.expr("double(sum(cast(sales AS decimal(18, 6))))")
    profit = F.expr("double(sum(cast(profit AS decimal(18, 6))))")
    return [
        F.count("*").alias("n_lines"),
        F.count_if(F.col("profit") < 0).alias("n_loss_lines"),
        F.sum("quantity").alias("units"),
        sales.alias("sales"),
        profit.alias("profit"),
        F.try_divide(profit, sales).alias("margin"),
    ]
