"""Approximate column profiling that scans every row but shuffles only small per-task sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordersift.functions.values import named
from ordersift.operators.columns import (
    fill_missing_report_rows,
    melt,
    melt_finite,
    melt_text,
)

MERGE_GROUPS = 1000


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], lg_entries: int = 14
) -> DataFrame:
    """Return `approx_distinct` and the exact non-null count `n_present` for each column.

    A theta sketch keeps the 2**lg_entries smallest hashes. It is exact up to that many values, with
    about 0.8% error beyond that by default. Duplicates and row order do not affect the estimate.
    """
    # Hash first so the sketch accepts any type and counts empty strings, which it otherwise skips.
    hashes = {
        name: F.when(named(name).isNotNull(), F.xxhash64(named(name)))
        for name in columns
    }
    sketch = F.theta_sketch_agg("value", lg_entries).alias("sketch")
    sketches_df = _group_for_partial_merge(melt(df, hashes, "bigint")).agg(
        _non_null_count(), sketch
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_entries))
    estimates_df = sketches_df.groupBy("column_name").agg(
        F.sum("n_values").alias("n_present"), estimate.alias("approx_distinct")
    )
    return fill_missing_report_rows(estimates_df, columns)


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    per_mille: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate each column's `per_mille` quantiles, with rank error at most n_values / accuracy."""
    levels = sorted(per_mille)
    quantiles = F.percentile_approx(
        "value", [level / 1000 for level in levels], accuracy
    )
    # Spark does not expose this sketch, so one task merges a column's sketches, a few at a time.
    values_df = melt_finite(df, columns)
    summary_df = values_df.groupBy("column_name").agg(
        F.map_from_arrays(F.lit(levels), quantiles).alias("found"),
        F.count("*").alias("n_values"),
    )
    exploded_quantiles = F.explode("found").alias("per_mille", "approx_quantile")
    return summary_df.select("column_name", exploded_quantiles, "n_values")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], one_in: int = 100
) -> DataFrame:
    """Find values making up at least 1 / `one_in` of their column's `n_present` non-null values.

    A frequent-items sketch estimates `approx_rows` to within 10% of that threshold. The cutoff is
    75% of the threshold, so there are no false negatives and any false positives are close to it.
    """
    max_items_tracked = 40 * one_in
    sketch = F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch")
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * one_in})"
    non_null_df = melt_text(df, columns).filter("value IS NOT NULL")
    return (
        _group_for_partial_merge(non_null_df)
        .agg(sketch, _non_null_count())
        .groupBy("column_name")
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("n_values").alias("n_present"))
        .select(
            "column_name",
            F.inline("leaders").alias("field_value", "approx_rows"),
            "n_present",
        )
        .filter(F.col("approx_rows") * one_in >= 0.75 * F.col("n_present"))
    )


def _group_for_partial_merge(values_df: DataFrame) -> GroupedData:
    """Group for a two-stage merge, so that no single task receives all of a column's sketches."""
    merge_group = F.spark_partition_id() % MERGE_GROUPS
    return values_df.withColumn("merge_group", merge_group).groupBy(
        "column_name", "merge_group"
    )


def _non_null_count() -> Column:
    return F.count("value").alias("n_values")
