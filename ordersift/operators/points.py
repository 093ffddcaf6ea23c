"""Prepare scatter plot data. Only finite values are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import is_finite, named
from ordersift.operators.columns import melt_finite, numeric_columns
from ordersift.operators.histograms import Axis

_SAMPLING_STEPS = 2**32


def get_points_by_index(df: DataFrame, index: str) -> DataFrame:
    """Return points for each numeric column (`y`) against the row index."""
    values = melt_finite(df, numeric_columns(df, exclude=[index]), [index])
    return values.withColumnRenamed("value", "y")


def get_points_by_target(
    df: DataFrame, index: str, target: str, variables: Sequence[str] | None = None
) -> DataFrame:
    """Pair each variable (`x`) with the target (`y`). Defaults to all other numeric columns."""
    if variables is None:
        variables = numeric_columns(df, exclude=[index])
    if non_numeric := {target, *variables}.difference(numeric_columns(df)):
        raise ValueError(
            f"These are not numeric columns: {', '.join(sorted(non_numeric))}"
        )
    y = named(target).cast("double")
    x_columns = [name for name in variables if name != target]
    target_df = df.filter(is_finite(y)).withColumn("_target", y)
    return melt_finite(target_df, x_columns, [index, "_target"]).select(
        named(index),
        "column_name",
        F.col("value").alias("x"),
        F.col("_target").alias("y"),
    )


def sample_rows(df: DataFrame, index: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row with probability `fraction`, using a hash of its unique index.

    Unlike `DataFrame.sample`, the result does not depend on row order or partitioning.
    """
    hash_bucket = F.pmod(F.xxhash64(named(index), F.lit(seed)), F.lit(_SAMPLING_STEPS))
    return df.filter(hash_bucket < fraction * _SAMPLING_STEPS)


def compute_grid_density(points: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of `x` and `y` for each `column_name`, omitting empty cells."""
    x_axis, y_axis = Axis("x", bins), Axis("y", bins)
    axes = points.groupBy("column_name").agg(
        *x_axis.around_values(), *y_axis.around_values()
    )
    # Safe to broadcast: there is one pair of axes per column, regardless of the row count.
    binned = points.join(F.broadcast(axes), "column_name")
    binned = y_axis.with_bin(x_axis.with_bin(binned, "x_bin"), "y_bin")
    return binned.groupBy("column_name", "x_bin", "y_bin").agg(
        F.count("*").alias("n_points")
    )
