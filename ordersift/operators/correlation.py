"""Pearson correlation and linear regression for numeric columns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import is_finite, named, round_half_even, snap_to_zero
from ordersift.operators.columns import melt_finite, numeric_columns
from ordersift.sources.tables import constant_table


def compute_correlations(
    df: DataFrame, threshold: float, decimals: int = 2
) -> DataFrame:
    """Compute Pearson's `r` for each ordered pair of numeric columns, where both are finite.

    `r_strong` holds the rounded `r` if its absolute value is at least `threshold`. All pairs are
    computed in a single scan, and each task shuffles only a few partial aggregates per pair.
    """
    columns = numeric_columns(df)
    numbers = F.array(*(named(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    points = (
        df.select(numbers.alias("numbers"))
        .select("numbers", F.posexplode("numbers").alias("first", "x"))
        .filter(is_finite(F.col("x")))
        .select("first", "x", F.posexplode("numbers").alias("second", "y"))
        .filter((F.col("first") <= F.col("second")) & is_finite(F.col("y")))
    )
    regressions = _fit_lines(points, ["first", "second"])

    pairs = product(enumerate(columns), repeat=2)
    cells = [(x, y, min(i, j), max(i, j)) for (i, x), (j, y) in pairs]
    schema = "column_x string, column_y string, first int, second int"
    matrix = constant_table(df.sparkSession, cells, schema)
    r = round_half_even(F.col("r"), decimals)
    return matrix.join(regressions, ["first", "second"], "left").select(
        "column_x",
        "column_y",
        F.zeroifnull("n_rows").alias("n_pairs"),
        r.alias("r"),
        F.when(F.abs(r) >= threshold, r).alias("r_strong"),
    )


def fit_trend_lines(
    df: DataFrame, keys: Sequence[str], target: str, variables: Sequence[str]
) -> DataFrame:
    """Fit `target` on each variable by least squares: `r`, `slope` and `intercept` per group."""
    target_df = df.withColumn("y", named(target).cast("double")).filter(
        is_finite(F.col("y"))
    )
    points = melt_finite(target_df, variables, [*keys, "y"]).withColumnRenamed(
        "value", "x"
    )
    stats = [
        snap_to_zero(F.col(name)).alias(name) for name in ("r", "slope", "intercept")
    ]
    return _fit_lines(points, [*keys, "column_name"]).select(
        *keys, "column_name", "n_rows", *stats
    )


def _fit_lines(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    def is_nonconstant(axis: str) -> Column:
        """Check the range, since merging partial sums can give a constant a tiny variance."""
        return F.min(axis) < F.max(axis)

    covariance = F.when(is_nonconstant("y"), F.covar_pop("x", "y")).otherwise(0.0)
    slope = F.when(is_nonconstant("x"), F.try_divide(covariance, F.var_pop("x")))
    r = F.try_divide(covariance, F.sqrt(F.var_pop("x")) * F.sqrt(F.var_pop("y")))
    return points.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.when(is_nonconstant("x") & is_nonconstant("y"), r).alias("r"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
    )
