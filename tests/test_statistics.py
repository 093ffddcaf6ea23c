"""Tests comparing profiles, quantiles, histograms and correlations with pandas and NumPy."""

from datetime import date, datetime, timezone
from decimal import Decimal
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordersift.operators.correlation import compute_correlations
from ordersift.operators.frequencies import count_values, get_top_values
from ordersift.operators.histograms import histograms
from ordersift.operators.outliers import compute_sigma_clip_limits
from ordersift.operators.points import get_points_by_index, get_points_by_target
from ordersift.operators.profile import profile_columns
from ordersift.operators.quantiles import compute_quantiles, get_values_at_ranks
from ordersift.plans.exploration import explore_csv
from ordersift.plans.order_profiles import YearlyProfile
from ordersift.queries import inputs
from ordersift.queries.profiles_sql import PROFILE_INCREMENTAL_MERGE
from tests.builders import make_df, write_files
from tests.comparison import assert_matches_sql, collect_sorted

PANDAS_AGGREGATIONS = {
    "n_present": "count",
    "mean": "mean",
    "median": "median",
    "minimum": "min",
    "maximum": "max",
    "std_dev": "std",
    "skewness": "skew",
    "kurtosis": "kurt",
}


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    rng, n = np.random.default_rng(5), 600
    long_tail = rng.lognormal(3, 2, n).round(2)
    columns = {
        "long.tail": long_tail,
        "Unit `Price`": np.where(
            rng.random(n) < 0.2, nan, rng.normal(0, 300, n) - long_tail
        ),
        "value": 1e9 + rng.integers(0, 5, n) ** 2,
        "on edges": rng.integers(0, 10, n) / 10,
        "constant": np.full(n, 1.085),
    }
    sparse_columns = {
        f"only {k}": [1.0, 2.0, 7.0][:k] + [nan] * (n - k) for k in range(1, 4)
    }
    return pd.DataFrame(columns | sparse_columns)


def test_profile_matches_pandas(spark, numbers):
    profile = profile_columns(spark.createDataFrame(numbers), decimals=4).toPandas()
    profile = profile.set_index("column_name").loc[numbers.columns]
    for metric, pandas_agg in PANDAS_AGGREGATIONS.items():
        np.testing.assert_allclose(
            profile[metric], numbers.agg(pandas_agg).round(4), 1e-12, err_msg=metric
        )
    np.testing.assert_array_equal(profile.mode_number, numbers.mode().iloc[0])


def test_modes_are_computed_in_native_column_type(spark):
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 5, timezone.utc)
    large_int = 2**60
    rows = [
        (large_int + 1, Decimal("0.125"), True, date(2022, 10, 1), timestamp, [1]),
        (large_int + 2, None, False, date(2022, 9, 1), None, None),
        (7, None, None, None, None, None),
    ]
    schema = "id bigint, price decimal(6, 3), flag boolean, day date, at timestamp, ids array<int>"
    profile_rows = profile_columns(spark.createDataFrame(rows, schema)).collect()
    profile = {row.column_name: row for row in profile_rows}
    assert profile["id"].mode_number == 7
    assert (profile["price"].mode_number, profile["price"].mean) == (0.125, 0.12)
    modes = [profile[name].mode_text for name in ("flag", "day", "at", "ids")]
    assert modes == ["false", "2022-09-01", "2022-03-13 02:30:00", "[1]"]
    assert profile["flag"].mean is None


@pytest.mark.parametrize("bins", [1, 30, 50])
def test_histograms_match_numpy(spark, numbers, bins):
    all_histograms = (
        histograms(spark.createDataFrame(numbers), bins=bins)
        .toPandas()
        .sort_values("bin_no")
    )
    for name, values in numbers.items():
        counts, edges = np.histogram(values.dropna(), bins)
        actual = all_histograms[all_histograms.column_name == name]
        assert list(actual.n_values) == list(counts)
        assert [*actual.lower_edge, actual.upper_edge.iloc[-1]] == list(edges)


def test_correlations_match_pandas(spark, numbers):
    correlations = compute_correlations(
        spark.createDataFrame(numbers), threshold=0.5
    ).toPandas()
    expected = numbers.corr().round(2).sort_index().sort_index(axis=1)
    for name, matrix in {
        "r": expected,
        "r_strong": expected[expected.abs() >= 0.5],
    }.items():
        actual = correlations.pivot(index="column_x", columns="column_y", values=name)
        np.testing.assert_array_equal(actual, matrix)


GROUPS = {
    "wide": np.random.default_rng(1).standard_cauchy(3000) ** 3,
    "narrow": 1e12 + np.random.default_rng(2).random(3000),
    "clustered": 1 + 2.0 ** -np.arange(6, 52),
    "one value holds a third": np.array([0.0, -0.0] * 250 + list(range(-300, 700))),
    "extreme": np.array([-8e307, -5e-324, 5e-324, 1e-300, 8e307]),
    "single": np.array([4.5]),
}


@pytest.fixture
def group_counts(spark):
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    return count_values(make_df(spark, rows, "name string, value double"), ["name"])


def test_quantiles_match_numpy(group_counts):
    levels = [0, 1, 250, 500, 999, 1000]
    actual = compute_quantiles(group_counts, ["name"], levels).collect()
    assert len(actual) == len(GROUPS) * len(levels)
    for name, per_mille, quantile, n_values in actual:
        assert quantile == pytest.approx(
            np.quantile(GROUPS[name], per_mille / 1000), rel=1e-11
        )
        assert n_values == len(GROUPS[name])


def test_values_at_ranks_are_exact_after_repeated_bucket_splits(group_counts):
    def get_target_ranks(n_values):
        return F.array(F.floor(n_values / 3), n_values - 1)

    actual = get_values_at_ranks(
        group_counts, ["name"], get_target_ranks, fine_cells=24
    ).collect()
    for name, values in GROUPS.items():
        n, sorted_values = len(values), np.sort(values)
        assert (
            name,
            n,
            {n // 3: sorted_values[n // 3], n - 1: sorted_values[-1]},
        ) in actual


def test_sigma_clipping_matches_reference_implementation(spark):
    rng = np.random.default_rng(8)
    columns = {
        "never settles": 3.0 ** np.arange(300),
        "far from zero": 1e12 + rng.standard_t(2, 300),
        "one giant": np.append(rng.normal(size=299), 1e100),
        "constant but for one": np.append(np.full(299, 0.1), 7),
    }
    expected = []
    for name, values in columns.items():
        n_passes = 0
        while (
            n_passes < 10
            and (
                is_outlier := abs(values - values.mean()) > 4 * values.std(ddof=1)
            ).any()
        ):
            values = values[~is_outlier]
            n_passes = n_passes + 1
        expected.append(
            (name, n_passes, len(values), 300 - len(values), values.min(), values.max())
        )
    df = spark.createDataFrame(pd.DataFrame(columns))
    assert collect_sorted(compute_sigma_clip_limits(df, df.columns)) == sorted(expected)


def test_points_accept_target_and_optional_variables(spark):
    rows = [(1, 2.0, 3.0, 4.0), (2, nan, 5.0, 6.0), (3, 7.0, inf, 8.0)]
    df = make_df(spark, rows, "n int, x double, y double, z double")
    assert collect_sorted(get_points_by_target(df, "n", "y", ["x", "y"])) == [
        (1, "x", 2.0, 3.0)
    ]
    assert get_points_by_target(df, "n", "z").count() == 4
    with pytest.raises(ValueError, match="not numeric columns: name"):
        get_points_by_target(df.withColumn("name", F.lit("7")), "n", "name")


def test_reports_are_empty_without_supported_columns(spark):
    flags_df = make_df(spark, [(1, True)], "n int, flag boolean")
    boolean_df = flags_df.drop("n")
    reports = [
        histograms(boolean_df),
        get_top_values(boolean_df),
        compute_correlations(boolean_df, 0.2),
    ]
    assert all(
        report.isEmpty() for report in [*reports, get_points_by_index(flags_df, "n")]
    )


def test_explore_csv_infers_schema_and_writes_all_reports(spark, tmp_path):
    csv_body = "Row ID,Unit.Price,Sub-Category,Paid,Blank\n"
    csv_body += '1,2.5,"a\nb",true,\n2,NA,NA,FALSE,\n3,-inf,7,,\n'
    input_dir = write_files(tmp_path / "in", {"any.csv": csv_body})
    result = explore_csv(
        spark, input_dir, f"{tmp_path}/out", bins=4, missing_words=["NA"]
    )
    assert collect_sorted(result.profile, "column_name", "data_type", "n_missing") == [
        ("Blank", "double", 3),
        ("Paid", "boolean", 1),
        ("Row ID", "bigint", 0),
        ("Sub-Category", "string", 1),
        ("Unit.Price", "double", 1),
    ]
    report_names = ["profile", "histograms", "bars", "points"]
    assert [
        spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in report_names
    ] == [5, 8, 2, 4]


def test_yearly_profile_merge_is_incremental_and_idempotent(
    spark, awkward_tables, tmp_path
):
    uploads_df = inputs.uploads(spark, awkward_tables)
    raw_df = inputs.raw_orders(spark, awkward_tables)

    def merge_years(profile: YearlyProfile, condition: str) -> list[int]:
        selected_df = uploads_df.where(f"year(uploaded_at) {condition}")
        return profile.merge(
            selected_df, raw_df.join(selected_df, "upload_id", "left_semi")
        )

    profile = YearlyProfile(spark, f"{tmp_path}/profile")
    merged_years = [
        merge_years(profile, condition)
        for condition in ("= 2021", "<= 2022", "> 2022", "= 2022")
    ]
    assert merged_years == [[2021], [2022], [2023, 2025], []]
    assert_matches_sql(profile.read(), PROFILE_INCREMENTAL_MERGE, awkward_tables)

    out_of_order_profile = YearlyProfile(spark, f"{tmp_path}/gapped")
    merge_years(out_of_order_profile, "= 2022")
    with pytest.raises(ValueError, match="2021 cannot be merged"):
        merge_years(out_of_order_profile, "= 2021")
