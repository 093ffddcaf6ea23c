"""Hierarchical linear regression, where small or unseen groups fall back to the parent model."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import finite
from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class GroupedRegression:
    """Weighted least squares on `features`, fitted globally and for each prefix of `keys`.

    Fitting aggregates the normal equations in a single rollup, and prediction uses lookup joins.
    The fitted model is a DataFrame, so it can be persisted and scales to any number of groups.
    """

    keys: Sequence[str]
    features: Sequence[Column]
    weight: Column
    fewest_rows: int = 30

    def fit(self, df: DataFrame, target_col: str) -> DataFrame:
        """Fit `coefficients` for each group with enough rows; `depth` is its number of keys."""
        terms = F.array(*self.features, F.col(target_col)).alias("terms")
        n_features = len(self.features)
        index_pairs = product(range(n_features), range(n_features + 1))
        sum_exprs = (
            F.expr(f"sum(weight * terms[{i}] * terms[{j}])") for i, j in index_pairs
        )
        depth = len(self.keys) - F.bit_count(F.grouping_id())
        sums_df = (
            df.select(*self.keys, terms, self.weight.alias("weight"))
            .rollup(*self.keys)
            .agg(
                depth.alias("depth"),
                F.count("*").alias("n_rows"),
                F.array(*sum_exprs).alias("sums"),
            )
        )
        coefficients = F.udf(_solve_normal_equations, "array<double>", useArrow=True)(
            "sums", F.lit(n_features)
        )
        eligible_df = sums_df.filter(
            (F.col("n_rows") >= self.fewest_rows) | (F.col("depth") == 0)
        )
        return eligible_df.select(
            *self.keys, "depth", coefficients.alias("coefficients")
        )

    def predict(self, model_df: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the most specific model's prediction, or 0 if no model applies."""
        model_df = checkpoint_eagerly(model_df)
        global_model = model_df.filter("depth = 0").first()
        global_coefficients = F.lit(global_model and global_model.coefficients).cast(
            "array<double>"
        )
        df = df.withColumn("_best", global_coefficients)
        for depth in range(1, len(self.keys) + 1):
            join_keys = self.keys[:depth]
            level_df = model_df.filter(F.col("depth") == depth).select(
                *join_keys, "coefficients"
            )
            df = (
                join_lookup(df, level_df, join_keys, "left")
                .withColumn("_best", F.coalesce("coefficients", "_best"))
                .drop("coefficients")
            )
        prediction = sum(
            F.col("_best")[i] * feature for i, feature in enumerate(self.features)
        )
        return df.withColumn(output_col, F.zeroifnull(finite(prediction))).drop("_best")


def _solve_normal_equations(sums: list[float], size: int) -> list[float] | None:
    """Solve the normal equations. The coefficient is split across collinear features."""
    equations = np.array(sums, dtype=float).reshape(size, size + 1)
    if not np.isfinite(equations).all():
        return None
    scale = np.sqrt(np.diag(equations))
    scale[scale == 0] = 1
    gram = equations[:, :-1] / np.outer(scale, scale)
    moments = equations[:, -1] / scale
    return (np.linalg.lstsq(gram, moments, rcond=1e-10)[0] / scale).tolist()
