"""Exact and approximate profiles of the raw order records."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators import sketches
from ordersift.operators.correlation import fit_trend_lines
from ordersift.operators.frequencies import (
    count_numeric_values,
    compute_cardinality,
    count_shapes,
    value_counts,
)
from ordersift.operators.quantiles import compute_quantiles
from ordersift.orders import (
    CATEGORICAL_FIELDS,
    FIELDS,
    MEASURES,
    get_valid_orders,
    cast_orders,
)
from ordersift.plans import order_profiles
from ordersift.queries.inputs import raw_orders, uploads
from ordersift.workspace import create_work_folder

EXACT_LEVELS = (1, 10, 250, 500, 750, 990, 999)
APPROXIMATE_LEVELS = (10, 250, 500, 750, 990)
FORMATTED_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "customer_id",
    "postal_code",
    "product_id",
)
MANY_VALUED_FIELDS = (
    "order_id",
    "customer_id",
    "customer_name",
    "city",
    "postal_code",
    "product_id",
    "product_name",
)


def exact_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each measure's exact median, quartiles and tail quantiles to guide range limits."""
    counts_df = count_numeric_values(cast_orders(raw_orders(spark, sf_dir)), MEASURES)
    return compute_quantiles(counts_df, ["column_name"], EXACT_LEVELS)


def value_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the format patterns observed in IDs, dates and postal codes."""
    return count_shapes(value_counts(raw_orders(spark, sf_dir), FORMATTED_FIELDS))


def repeatable_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each field's exact cardinality to identify duplicate values and candidate keys."""
    return compute_cardinality(raw_orders(spark, sf_dir), FIELDS)


def profile_by_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the measures per verdict and overall to show the bias introduced by validation."""
    return order_profiles.by_verdict(raw_orders(spark, sf_dir))


def profile_per_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each upload to help detect files with empty, constant or anomalous columns."""
    return order_profiles.profile_by_upload(raw_orders(spark, sf_dir))


def profile_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each customer's accepted orders."""
    return order_profiles.profile_by_customer(raw_orders(spark, sf_dir))


def profile_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each year's uploads into a stored profile of the measures and return its snapshots."""
    profile = order_profiles.YearlyProfile(
        spark, create_work_folder(spark, "yearly-profile")
    )
    profile.merge(uploads(spark, sf_dir), raw_orders(spark, sf_dir))
    return profile.read()


def profit_trends_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regress profit on each of sales, quantity and discount per subcategory of accepted orders."""
    accepted_df = get_valid_orders(raw_orders(spark, sf_dir))
    variables = ["sales", "quantity", "discount"]
    return fit_trend_lines(
        accepted_df, ["category", "sub_category"], "profit", variables
    )


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts of the categorical fields without shuffling their values."""
    return sketches.estimate_distinct(raw_orders(spark, sf_dir), CATEGORICAL_FIELDS)


def approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each measure's median, quartiles and tail quantiles in a single scan."""
    typed_df = cast_orders(raw_orders(spark, sf_dir))
    return sketches.estimate_quantiles(typed_df, MEASURES, APPROXIMATE_LEVELS)


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters (values with a frequency of at least 1%) in high-cardinality fields."""
    return sketches.find_heavy_hitters(raw_orders(spark, sf_dir), MANY_VALUED_FIELDS)
