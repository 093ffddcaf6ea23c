"""Exploratory analysis of an unfamiliar CSV, as a basis for writing validation rules."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.operators.frequencies import get_top_values
from ordersift.operators.histograms import histograms
from ordersift.operators.inference import with_inferred_types
from ordersift.operators.points import get_points_by_index
from ordersift.operators.profile import ROUNDED_STATISTICS, profile_columns
from ordersift.sources.csv_files import read_text_table
from ordersift.sources.csv_intake import run_with_full_scan_fallback
from ordersift.sources.layers import require_disjoint_paths
from ordersift.sources.tables import store_all
from ordersift.workspace import materialize

ROW_POSITION_COLUMN = "row_position"


@dataclass(frozen=True)
class ExplorationResult:
    """The persisted reports of an exploration run. A report with no applicable columns is empty."""

    profile: DataFrame
    histograms: DataFrame
    bars: DataFrame
    points: DataFrame

    def summary(self) -> DataFrame:
        """Combine all reports into one table of `section`, `column_name`, `item` and `figure`."""
        profile_df = self.profile.filter("n_present + n_missing > 0")
        metric_names = ["n_present", "n_missing", *ROUNDED_STATISTICS]
        numeric_df = profile_df.filter("data_type IN ('bigint', 'double')").select(
            "column_name"
        )
        point_counts_df = numeric_df.join(
            self.points.groupBy("column_name").count(), "column_name", "left"
        )

        def build_section(
            name: str, df: DataFrame, item: Column, value: Column
        ) -> DataFrame:
            return df.select(
                F.lit(name).alias("section"),
                "column_name",
                item.cast("string").alias("item"),
                value.cast("double").alias("figure"),
            )

        metrics_df = profile_df.unpivot("column_name", metric_names, "item", "figure")
        sections = [
            build_section("profile", metrics_df, F.col("item"), F.col("figure")),
            build_section(
                "histogram", self.histograms, F.col("bin_no"), F.col("n_values")
            ),
            build_section("bars", self.bars, F.col("field_value"), F.col("n_rows")),
            build_section(
                "scatter", point_counts_df, F.lit("points"), F.zeroifnull("count")
            ),
        ]
        return reduce(DataFrame.union, sections)


def load_csv(
    spark: SparkSession,
    path: str,
    index: str | None = None,
    missing_words: Collection[str] = (),
    multi_line: bool = True,
) -> tuple[DataFrame, str]:
    """Read CSV files with inferred types, and return the DataFrame and its index column name.

    `index` names a row number column. If omitted, an index that increases in file order is added.
    The files are parsed once and stored in columnar form, so each report reads only what it needs.
    """

    def parse(whole: bool) -> DataFrame:
        position_col = None if index else ROW_POSITION_COLUMN
        return materialize(
            read_text_table(spark, path, multi_line, position_col, whole)
        )

    return (
        with_inferred_types(run_with_full_scan_fallback(parse), missing_words),
        index or ROW_POSITION_COLUMN,
    )


def explore_csv(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    index: str | None = None,
    bins: int = 50,
    top_n: int = 10,
    missing_words: Collection[str] = (),
    multi_line: bool = True,
) -> ExplorationResult:
    """Run `load_csv`, then write the profile and chart data of non-index columns as Parquet."""
    for field in fields(ExplorationResult):
        require_disjoint_paths(spark, input_path, f"{output_folder}/{field.name}")
    df, index = load_csv(spark, input_path, index, missing_words, multi_line)
    values_df = df.drop(index)
    report_builders = {
        "profile": lambda: profile_columns(values_df),
        "histograms": lambda: histograms(values_df, bins=bins),
        "bars": lambda: get_top_values(values_df, k=top_n),
        "points": lambda: get_points_by_index(df, index),
    }
    return ExplorationResult(**store_all(spark, output_folder, report_builders))
