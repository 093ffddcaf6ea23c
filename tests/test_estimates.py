"""Test sketches, sampling and models against exact results and held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.operators import sketches
from ordersift.operators.outliers import add_mahalanobis_scores
from ordersift.operators.points import sample_rows
from ordersift.orders import CATEGORICAL_FIELDS, MEASURES
from ordersift.plans.profit import predict_held_out
from ordersift.queries import exploration, inputs, learning, profiles, validation
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted


def check_distinct_counts(estimates_df: DataFrame, source_pdf: pd.DataFrame) -> None:
    estimates = {row.column_name: row for row in estimates_df.collect()}
    assert estimates.keys() == set(source_pdf.columns)
    for name, column in source_pdf.items():
        assert estimates[name].n_present == column.count()
        assert estimates[name].approx_distinct == pytest.approx(
            column.nunique(), rel=0.05
        )


def check_quantiles(estimates_df: DataFrame, source_pdf: pd.DataFrame) -> None:
    sorted_values = {
        name: np.sort(column[np.isfinite(column)])
        for name, column in source_pdf.items()
    }
    estimates = estimates_df.collect()
    assert len(estimates) == 5 * sum(
        len(column) > 0 for column in sorted_values.values()
    )
    for name, per_mille, estimate, n_values in estimates:
        assert n_values == len(sorted_values[name])
        ranks = np.flatnonzero(sorted_values[name] == estimate) + 1
        assert np.abs(ranks - n_values * per_mille / 1000).min() <= n_values / 1000 + 1


def check_frequent_values(estimates_df: DataFrame, source_pdf: pd.DataFrame) -> None:
    estimates = estimates_df.collect()
    for name, column in source_pdf.items():
        counts, n = column.value_counts(), column.count()
        reported = {
            row.field_value: row for row in estimates if row.column_name == name
        }
        assert set(counts[counts >= n / 100].index) <= reported.keys()
        for value, row in reported.items():
            assert row.n_present == n and counts[value] >= n / 200
            assert abs(row.approx_rows - counts[value]) <= n / 400


def test_sketch_accuracy_on_input_tables(spark, tables):
    raw_pdf = inputs.raw_orders(spark, tables).toPandas()
    measures_pdf = (
        validation.cast_order_types(spark, tables).select(*MEASURES).toPandas()
    )
    check_distinct_counts(
        profiles.approx_distinct_counts(spark, tables), raw_pdf[[*CATEGORICAL_FIELDS]]
    )
    check_quantiles(
        profiles.approx_quantiles(spark, tables), measures_pdf.astype(float)
    )
    high_cardinality_pdf = raw_pdf[[*profiles.MANY_VALUED_FIELDS]]
    check_frequent_values(
        profiles.approx_frequent_values(spark, tables), high_cardinality_pdf
    )


def test_sketch_accuracy_when_cardinality_exceeds_capacity(spark):
    text_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN ''
        WHEN id < 1400 THEN 'not quite half a percent' ELSE concat('ñ', id) END"""
    df = spark.range(210_000, numPartitions=7).selectExpr(
        f"{text_expr} AS text", "tan(id) AS number"
    )
    source_pdf = df.toPandas()
    estimates_df = sketches.estimate_distinct(df, df.columns)
    check_distinct_counts(estimates_df, source_pdf)
    union_estimates_df = sketches.estimate_distinct(df.union(df), df.columns)
    assert collect_sorted(union_estimates_df) == [
        (name, 2 * n, estimate) for name, n, estimate in collect_sorted(estimates_df)
    ]
    check_frequent_values(
        sketches.find_heavy_hitters(df, ["text"]), source_pdf[["text"]]
    )
    levels = profiles.APPROXIMATE_LEVELS
    check_quantiles(
        sketches.estimate_quantiles(df, ["number"], levels), source_pdf[["number"]]
    )


def test_sample_includes_all_points_of_each_sampled_row(spark, tables):
    sample = collect_sorted(exploration.sampled_target_points(spark, tables))
    sampled_ids = {point[0] for point in sample}
    points = collect_sorted(exploration.target_points(spark, tables))
    assert sample == [point for point in points if point[0] in sampled_ids]
    n_rows = len({point[0] for point in points})
    assert abs(len(sampled_ids) - 0.05 * n_rows) <= 4 * math.sqrt(0.0475 * n_rows)


@pytest.mark.parametrize("step", [1, 20, 2**32])
def test_sampling_is_uniform_and_independent_of_row_order(spark, step):
    df = spark.range(0, 100_000 * step, step)
    sample = collect_sorted(sample_rows(df, "id", 0.05))
    assert sample == collect_sorted(sample_rows(df.repartition(3), "id", 0.05))
    bin_counts, _ = np.histogram(sample, bins=10, range=(0, 100_000 * step))
    assert np.abs(bin_counts - 500).max() < 4 * math.sqrt(475)


def test_profit_model_beats_median_baseline_on_held_out_year(spark, sample_tables):
    orders_pdf = inputs.order_sheet(spark, sample_tables).toPandas()
    valid_pdf = orders_pdf[np.isfinite(orders_pdf[[*MEASURES]]).all(axis=1)]
    is_held_out = valid_pdf.order_date.str.endswith("/2024", na=False)
    predictions_pdf = learning.profit_model(spark, sample_tables).toPandas()
    assert sorted(predictions_pdf.row_no) == sorted(valid_pdf.row_no[is_held_out])
    baseline_mae = (
        (predictions_pdf.profit - valid_pdf.profit[~is_held_out].median()).abs().mean()
    )
    assert (
        predictions_pdf.profit - predictions_pdf.predicted_profit
    ).abs().mean() < 0.6 * baseline_mae


def test_predictions_ignore_held_out_profit_and_cover_unseen_groups(spark):
    schema = (
        "held boolean, category string, sub_category string,"
        " sales double, quantity bigint, discount double, profit double"
    )
    training_rows = [
        (None, "A", "a", 10.0 * n, 1 + n % 3, 0.0, 2.0 * n) for n in range(1, 60)
    ]
    groups = [("A", "a"), ("A", "unseen"), (None, None)]
    held_out_rows = [
        (True, *group, 50.0, 2, 0.0, profit)
        for group in groups
        for profit in (-1e6, 1e6)
    ]
    held_out_rows.append((True, "A", "a", 50.0, 2, 1.0, 0.0))

    def predict(rows: list[tuple]) -> list[float]:
        predictions_df = predict_held_out(make_df(spark, rows, schema), F.col("held"))
        return [row.predicted_profit for row in predictions_df.collect()]

    assert predict(training_rows + held_out_rows) == pytest.approx([10] * 7)
    assert predict(held_out_rows) == [0] * 7


def test_unusual_orders_are_mahalanobis_outliers_within_category(spark, tables):
    expected = []
    for category, group_pdf in (
        validation.accepted_orders(spark, tables).toPandas().groupby("category")
    ):
        centered = (group_pdf[[*MEASURES]] - group_pdf[[*MEASURES]].mean()).to_numpy()
        if len(group_pdf) >= 5 and np.linalg.matrix_rank(centered) == len(MEASURES):
            scores = (centered @ np.linalg.inv(np.cov(centered.T)) * centered).sum(
                axis=1
            )
            expected += [
                (line_id, category, score)
                for line_id, score in zip(group_pdf.line_id, scores.tolist())
                if score > 25
            ]
    assert_same_rows(learning.unusual_orders(spark, tables).collect(), expected)


def test_groups_with_singular_covariance_are_not_scored(spark):
    y_functions = {
        "free": lambda x: x * x,
        "constant": lambda x: 0.1,
        "on a line": lambda x: x / 3 + 7,
    }
    rows = [
        (name, float(x), float(func(x)))
        for name, func in y_functions.items()
        for x in range(50)
    ]
    df = make_df(
        spark, [*rows, ("too few", 1.0, 2.0)], "name string, x double, y double"
    )
    totals_df = (
        add_mahalanobis_scores(df, ["name"], ["x", "y"]).groupBy("name").sum("score")
    )
    # Under the sample covariance, n squared distances in d dimensions sum to d * (n - 1).
    assert_same_rows(totals_df.collect(), [("free", 98.0)])
