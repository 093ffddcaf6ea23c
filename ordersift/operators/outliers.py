"""Univariate and multivariate outlier detection."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import is_finite, named
from ordersift.operators.frequencies import count_numeric_values
from ordersift.operators.joins import join_lookup
from ordersift.sources.tables import constant_table
from ordersift.workspace import checkpoint_eagerly

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-11
_LIMITS_SCHEMA = "column_name string, n_rounds int, n_kept bigint, n_dropped bigint, low double, high double"


class _ClipRange(NamedTuple):
    low: float
    high: float
    centre: float


class _Summary(NamedTuple):
    n: int
    low: float
    high: float
    mean: float
    std_dev: float


def compute_sigma_clip_limits(
    df: DataFrame,
    columns: Sequence[str],
    n_sigma: float = 4.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Return each column's minimum (`low`) and maximum (`high`) after iterative sigma clipping.

    Each iteration drops values more than `n_sigma` sample standard deviations from the mean of the
    remaining values; `n_rounds` counts the iterations that dropped any. The table is scanned once.
    Iterations read only the value counts, process all columns together and yield a row per column.
    """
    counts = count_numeric_values(df, columns)
    initial = current = _summarise(
        counts, dict.fromkeys(columns, _ClipRange(-math.inf, math.inf, 0.0))
    )
    n_iterations = dict.fromkeys(current, 0)

    for _ in range(max_iterations):
        updated_ranges = {}
        for name, (_, low, high, mean, std_dev) in current.items():
            max_deviation = n_sigma * std_dev
            bounds = _ClipRange(
                max(low, mean - max_deviation), min(high, mean + max_deviation), mean
            )
            if low < high and (bounds.low, bounds.high) != (low, high):
                updated_ranges[name] = bounds
                n_iterations[name] += 1
        if not updated_ranges:
            break
        current = current | _summarise(counts, updated_ranges)

    limits = [
        (
            name,
            n_iterations[name],
            final.n,
            initial[name].n - final.n,
            final.low,
            final.high,
        )
        for name, final in current.items()
    ]
    return constant_table(df.sparkSession, limits, _LIMITS_SCHEMA)


def _summarise(
    counts: DataFrame, ranges: Mapping[str, _ClipRange], may_repeat: bool = True
) -> dict[str, _Summary]:
    """Compute summary statistics for each column that has values within its clip range.

    The sum of squares is taken around the range's `centre`. If that is far enough from the mean to
    lose precision and `may_repeat` is set, it is recomputed once around the mean.
    """
    range_map = F.map_from_arrays(
        F.lit(list(ranges)), F.lit([list(bounds) for bounds in ranges.values()])
    )
    stats_df = (
        counts.withColumn("span", F.try_element_at(range_map, "column_name"))
        .filter("value BETWEEN span[0] AND span[1]")
        .withColumn("d", F.expr("value - span[2]"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(n_rows) AS n"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("sum(n_rows * value) / sum(n_rows) AS mean"),
            F.expr(
                "sum(n_rows * d * d) - pow(sum(n_rows * d), 2) / sum(n_rows) AS squares"
            ),
        )
    )
    summaries, retry_ranges = {}, {}
    for name, n, low, high, mean, sum_squares in stats_df.collect():
        std_dev = math.sqrt(max(sum_squares, 0) / (n - 1)) if low < high else 0.0
        summaries[name] = _Summary(n, low, high, mean, std_dev)
        if (
            may_repeat
            and low < high
            and not abs(mean - ranges[name].centre) <= 100 * std_dev
        ):
            retry_ranges[name] = _ClipRange(low, high, mean)
    return summaries | (
        _summarise(counts, retry_ranges, may_repeat=False) if retry_ranges else {}
    )


def add_mahalanobis_scores(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `score`, the squared Mahalanobis distance of each row from its group mean.

    Rows with null or non-finite values are dropped, as are groups with a singular covariance
    matrix. Group statistics are aggregated and joined back, so `df` is read twice and a large
    group is never collected into a single partition.
    """
    values = [named(name).cast("double") for name in columns]
    for value in values:
        df = df.filter(is_finite(value))
    pairs = list(combinations_with_replacement(range(len(values)), 2))

    group_stats = df.groupBy(*keys).agg(
        F.array(*map(F.avg, values)).alias("_means"),
        F.array(*(F.covar_samp(values[i], values[j]) for i, j in pairs)).alias(
            "covariances"
        ),
        F.array_min(F.array(*(F.max(value) - F.min(value) for value in values))).alias(
            "narrowest"
        ),
        F.count("*").alias("n_rows"),
    )
    weights = F.udf(_compute_quadratic_weights, "array<double>", useArrow=True)(
        "covariances"
    )
    valid_groups = group_stats.filter(
        (F.col("n_rows") > len(values)) & (F.col("narrowest") > 0)
    )
    models = checkpoint_eagerly(
        valid_groups.select(*keys, "_means", weights.alias("_weights"))
    )

    deltas = [value - F.col("_means")[i] for i, value in enumerate(values)]
    score = sum(
        F.col("_weights")[idx] * deltas[i] * deltas[j]
        for idx, (i, j) in enumerate(pairs)
    )
    joined = join_lookup(df, models.filter("_weights IS NOT NULL"), keys)
    return joined.withColumn("score", score).drop("_means", "_weights")


def _compute_quadratic_weights(covariances: list[float]) -> list[float] | None:
    """Compute Mahalanobis quadratic form weights from the upper triangle of a covariance matrix."""
    size = math.isqrt(2 * len(covariances))
    upper_indices = np.triu_indices(size)
    matrix = np.zeros((size, size))
    matrix[upper_indices] = matrix.T[upper_indices] = covariances
    std_devs = np.sqrt(np.diag(matrix))
    scale = np.outer(std_devs, std_devs)
    if not (np.isfinite(scale).all() and scale.all()):
        return None
    if np.linalg.eigvalsh(matrix / scale)[0] < _MIN_EIGENVALUE:
        return None
    precision = np.linalg.inv(matrix / scale) / scale
    return (precision * (2 - np.eye(size)))[upper_indices].tolist()
