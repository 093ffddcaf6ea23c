"""Exploratory data analysis queries to run before defining a table's validation rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.operators import points
from ordersift.operators.correlation import compute_correlations
from ordersift.operators.frequencies import describe_categories, get_top_values
from ordersift.operators.histograms import histograms
from ordersift.operators.profile import profile_columns
from ordersift.orders import CATEGORICAL_FIELDS
from ordersift.queries.inputs import SHEET_INDEX, order_sheet
from ordersift.sources.tables import read_table

TARGET = "profit"
STRONG_CORRELATION = 0.2
SAMPLE_FRACTION = 0.05


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each `order_sheet` column: data type, missing values and summary statistics."""
    return profile_columns(_load_exploration_data(spark, sf_dir))


def profile_other_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile `lineitem`, which has timestamp and high-cardinality numeric columns."""
    return profile_columns(read_table(spark, sf_dir, "lineitem"))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson correlations between numeric columns, plus a copy with weak ones masked."""
    return compute_correlations(
        _load_exploration_data(spark, sf_dir), STRONG_CORRELATION
    )


def numeric_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 30-bin equal-width histogram for each numeric column, including empty bins."""
    return histograms(_load_exploration_data(spark, sf_dir))


def top_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column."""
    return get_top_values(_load_exploration_data(spark, sf_dir))


def category_survey(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each categorical field's distinct count and first, most and least frequent values."""
    return describe_categories(
        order_sheet(spark, sf_dir), CATEGORICAL_FIELDS, SHEET_INDEX
    )


def index_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scatter plot points for each numeric column against the row index."""
    return points.get_points_by_index(order_sheet(spark, sf_dir), SHEET_INDEX)


def target_points(
    spark: SparkSession,
    sf_dir: str,
    target: str = TARGET,
    variables: Sequence[str] | None = None,
) -> DataFrame:
    """Return scatter plot points for `variables` against `target`.

    `variables` defaults to all other numeric columns.
    """
    return points.get_points_by_target(
        order_sheet(spark, sf_dir), SHEET_INDEX, target, variables
    )


def sampled_target_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return target points for a reproducible 5% random sample, small enough to plot."""
    sample_df = points.sample_rows(
        order_sheet(spark, sf_dir), SHEET_INDEX, SAMPLE_FRACTION
    )
    return points.get_points_by_target(sample_df, SHEET_INDEX, TARGET)


def scatter_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin all target points into 50x50 density grids that can be plotted at any data volume."""
    return points.compute_grid_density(target_points(spark, sf_dir))


def index_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin all index points into 50x50 density grids to show distribution shifts within a file."""
    x = F.col(SHEET_INDEX).cast("double")
    return points.compute_grid_density(index_points(spark, sf_dir).withColumn("x", x))


def _load_exploration_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    return order_sheet(spark, sf_dir).drop(SHEET_INDEX)
