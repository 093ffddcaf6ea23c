"""Queries that learn validation rules, range limits and models from the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.operators.outliers import (
    compute_sigma_clip_limits,
    add_mahalanobis_scores,
)
from ordersift.orders import MEASURES, get_valid_orders, cast_orders
from ordersift.plans import validation
from ordersift.plans.profit import predict_held_out
from ordersift.queries.inputs import SHEET_INDEX, order_sheet, raw_orders
from ordersift.workspace import materialize, create_work_folder

HELD_OUT_YEAR = 2024
UNUSUAL_SCORE = 25


def suggest_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest not-null, membership, format and range rules based on `order_sheet`."""
    argument = F.coalesce(F.array_join("allowed", "|"), "shape").alias("argument")
    return _learned_rules(spark, sf_dir).select(
        "column_name", "kind", argument, "low", "high"
    )


def learned_rules_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each record's verdict under rules learned from `order_sheet` and predefined rules."""
    rules_df = _learned_rules(spark, sf_dir)
    return validation.compare_with_learned_rules(
        raw_orders(spark, sf_dir), "line_id", rules_df
    )


def clipped_range_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute range limits for the measures by iterative sigma clipping."""
    return compute_sigma_clip_limits(cast_orders(raw_orders(spark, sf_dir)), MEASURES)


def profit_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and predicted profit for a held-out year, training on the remaining rows."""
    is_held_out = F.col("order_date").endswith(f"/{HELD_OUT_YEAR}")
    predictions_df = predict_held_out(order_sheet(spark, sf_dir), is_held_out)
    return predictions_df.select(SHEET_INDEX, "profit", "predicted_profit")


def unusual_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accepted records that are multivariate outliers despite each measure being in range."""
    accepted_df = get_valid_orders(raw_orders(spark, sf_dir)).select(
        "line_id", "category", *MEASURES
    )
    scored_df = add_mahalanobis_scores(materialize(accepted_df), ["category"], MEASURES)
    return scored_df.filter(F.col("score") > UNUSUAL_SCORE).select(
        "line_id", "category", "score"
    )


def _learned_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    return validation.learn_rules(
        order_sheet(spark, sf_dir), create_work_folder(spark, "learned-rules")
    )
