"""Measure drift between the value distribution of each segment and that of the full table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import snap_to_zero
from ordersift.operators.columns import melt_text
from ordersift.operators.joins import join_lookup
from ordersift.workspace import materialize


def compute_frequency_drift(
    df: DataFrame, segment: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the total variation `distance` and exclusive value count per segment and column.

    Null counts as a value. Both distributions sum to 1, so half the sum of their absolute
    differences equals the sum of the positive differences. A difference can only be positive for
    a value present in the segment, so there is no need to join in the absent values.
    """
    value_keys = ["column_name", "value"]
    counts = materialize(
        melt_text(df, columns, [segment]).groupBy(segment, *value_keys).count()
    )
    value_totals = counts.groupBy(*value_keys).agg(
        F.sum("count").alias("n_overall"), F.count("*").alias("n_parts")
    )
    first_column_counts = counts.filter(F.col("column_name") == columns[0])
    segment_totals = first_column_counts.groupBy(segment).agg(
        F.sum("count").alias("n_rows")
    )
    n_total = first_column_counts.agg(F.sum("count")).scalar()

    joined = join_lookup(
        join_lookup(counts, value_totals, value_keys), segment_totals, [segment]
    )
    frequency_diff = F.col("count") / F.col("n_rows") - F.col("n_overall") / n_total
    return joined.groupBy(segment, "column_name", "n_rows").agg(
        snap_to_zero(F.sum(F.greatest(frequency_diff, F.lit(0.0)))).alias("distance"),
        F.count_if(F.col("n_parts") == 1).alias("n_own_values"),
    )
