"""Compute mean, standard deviation, skewness and kurtosis from a small, mergeable state.

The state can be persisted. It holds the count, range and mean of the finite values, and the central
moment sums `m2`, `m3` and `m4` (sums of powers of the deviations from the mean). Unlike raw power
sums, these are numerically stable when the mean is large relative to the spread.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import snap_to_zero

STATE_SCHEMA = (
    "n_values bigint, n_other bigint, minimum double, maximum double, mean double,"
    " m2 double, m3 double, m4 double"
)
STATISTIC_NAMES = ("mean", "minimum", "maximum", "std_dev", "skewness", "kurtosis")

_FINITE_VALUE_EXPR = "if(abs(value) < double('inf'), value, NULL)"


def moment_state_aggregates() -> list[Column]:
    """Return state aggregates for the doubles in `value`. `n_other` counts null and non-finite."""
    n = f"count({_FINITE_VALUE_EXPR})"
    variance = f"var_pop({_FINITE_VALUE_EXPR})"
    aggregates = [
        f"{n} AS n_values",
        f"count(*) - {n} AS n_other",
        f"min({_FINITE_VALUE_EXPR}) AS minimum",
        f"max({_FINITE_VALUE_EXPR}) AS maximum",
        f"avg({_FINITE_VALUE_EXPR}) AS mean",
        f"{n} * {variance} AS m2",
        f"coalesce({n} * skewness({_FINITE_VALUE_EXPR}) * pow({variance}, 1.5), 0) AS m3",
        f"coalesce({n} * (kurtosis({_FINITE_VALUE_EXPR}) + 3) * pow({variance}, 2), 0) AS m4",
    ]
    return [F.expr(aggregate) for aggregate in aggregates]


def compute_states_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's state from `value` and `n_rows`. `keys` must have low cardinality."""
    states = counts.withColumn("value", F.expr(_FINITE_VALUE_EXPR)).selectExpr(
        *keys,
        "if(value IS NULL, 0, n_rows) AS n_values",
        "if(value IS NULL, n_rows, 0) AS n_other",
        *(f"value AS {name}" for name in ("minimum", "maximum", "mean")),
        *(f"0D AS {name}" for name in ("m2", "m3", "m4")),
    )
    return merge_states(states, keys)


def merge_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge any number of partial states into one state per group.

    The group means are broadcast, so the cardinality of `keys` must not grow with the data. Column
    names and verdicts are suitable keys, for example.
    """
    combined_mean = F.expr(
        "try_divide(sum(n_values * mean), sum(n_values)) AS joint_mean"
    )
    aggregates = [
        "sum(n) AS n_values",
        "sum(n_other) AS n_other",
        "min(minimum) AS minimum",
        "max(maximum) AS maximum",
        "max(joint_mean) AS mean",
        "sum(m2 + n * d * d) AS m2",
        "sum(m3 + 3 * d * m2 + n * d * d * d) AS m3",
        "sum(m4 + 4 * d * m3 + 6 * d * d * m2 + n * d * d * d * d) AS m4",
    ]
    return (
        states.join(F.broadcast(states.groupBy(*keys).agg(combined_mean)), list(keys))
        .selectExpr("*", "n_values AS n", "mean - joint_mean AS d")
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )


def derive_statistics() -> dict[str, Column]:
    """Return an expression over the state columns for each of `STATISTIC_NAMES`.

    Sample standard deviation, bias-corrected skewness (G1) and excess kurtosis (G2) require two,
    three and four values respectively. They are null with fewer, and 0 if all values are equal.
    """

    def guard(min_count: int, formula: str) -> str:
        return f"CASE WHEN n_values >= {min_count} THEN if(minimum = maximum, 0, {formula}) END"

    n = "double(n_values)"
    excess = f"{n} * ({n} + 1) * try_divide(m4, m2 * m2) - 3 * ({n} - 1)"
    formulas = {
        "mean": "if(minimum = maximum, minimum, mean)",
        "minimum": "minimum",
        "maximum": "maximum",
        "std_dev": guard(2, f"sqrt(m2 / ({n} - 1))"),
        "skewness": guard(
            3, f"{n} * sqrt({n} - 1) / ({n} - 2) * try_divide(m3, pow(m2, 1.5))"
        ),
        "kurtosis": guard(4, f"({n} - 1) / (({n} - 2) * ({n} - 3)) * ({excess})"),
    }
    return {name: F.expr(formula) for name, formula in formulas.items()}


def derive_denoised_statistics() -> dict[str, Column]:
    """Return unrounded `derive_statistics` results, snapping floating-point noise near 0 to 0."""
    return {
        name: snap_to_zero(statistic) for name, statistic in derive_statistics().items()
    }
