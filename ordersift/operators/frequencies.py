"""Value frequencies. Strings are compared exactly and ties are broken by code point order."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import named, shape
from ordersift.operators.columns import (
    fill_missing_report_rows,
    melt_finite,
    melt_text,
    text_columns,
)
from ordersift.operators.ranking import top_k
from ordersift.workspace import materialize


def count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (`n_rows`) per group and `value`. Partial aggregation avoids shuffle skew."""
    return df.groupBy(*keys, "value").agg(F.count("*").alias("n_rows"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n_rows`) per `column_name` and non-null string `value`."""
    return count_values(
        melt_text(df, columns).filter("value IS NOT NULL"), ["column_name"]
    )


def count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n_rows`) per `column_name` and finite `value`, materialized for reuse."""
    return materialize(count_values(melt_finite(df, columns), ["column_name"]))


def presence_counts() -> list[Column]:
    """Return the `n_present` and `n_missing` aggregates over value counts that include nulls."""
    return [
        F.expr("sum(if(value IS NULL, 0, n_rows)) AS n_present"),
        F.expr("sum(if(value IS NULL, n_rows, 0)) AS n_missing"),
    ]


def mode() -> Column:
    """Return an aggregate for the non-null mode of value counts, taking the smallest on ties."""
    return F.expr("min(if(value IS NULL, NULL, struct(-n_rows, value))).value")


def get_most_frequent(counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` value counts per column, with their rank in `place`."""
    return top_k(counts, ["column_name"], [F.desc("n_rows"), F.asc("value")], k)


def get_top_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent values per column. Defaults to all string columns."""
    counts = value_counts(df, text_columns(df) if columns is None else columns)
    field_value = F.col("value").alias("field_value")
    return get_most_frequent(counts, k).select(
        "column_name", "place", field_value, "n_rows"
    )


def describe_categories(
    df: DataFrame,
    columns: Sequence[str],
    index: str,
    n_first: int = 20,
    n_extreme: int = 5,
) -> DataFrame:
    """Summarize each categorical column in four sections, using a single scan.

    'distinct' is the distinct count, 'first' lists values (including null) in order of first
    appearance by `index`, and 'most' and 'least' list the most and least frequent values.
    """
    counts = materialize(
        melt_text(df, columns, [index])
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"), F.min(named(index)).alias("first_seen"))
    )
    non_null = counts.filter("value IS NOT NULL")
    distinct_counts = non_null.groupBy("column_name").agg(F.count("*").alias("n_rows"))
    placeholders = {"place": F.lit(1), "value": F.lit(None).cast("string")}
    least_frequent = top_k(
        non_null, ["column_name"], [F.asc("n_rows"), F.desc("value")], n_extreme
    )
    sections = {
        "distinct": fill_missing_report_rows(distinct_counts, columns).withColumns(
            placeholders
        ),
        "first": top_k(counts, ["column_name"], [F.asc("first_seen")], n_first),
        "most": get_most_frequent(non_null, n_extreme),
        "least": get_most_frequent(least_frequent.drop("place"), n_extreme),
    }

    def projection(section: str) -> list[Column | str]:
        value = F.col("value").alias("field_value")
        n = F.col("n_rows").alias("n")
        return ["column_name", F.lit(section).alias("section"), "place", value, n]

    return reduce(
        DataFrame.union,
        (part.select(projection(name)) for name, part in sections.items()),
    )


def compute_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact distinct counts and uniqueness metrics for each column."""
    totals = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_present"),
            F.count("*").alias("n_distinct"),
            F.count_if(F.col("n_rows") == 1).alias("n_once"),
            F.max("n_rows").alias("max_repeats"),
        )
    )
    return fill_missing_report_rows(totals, columns).withColumn(
        "is_repeatable", F.col("max_repeats") > 1
    )


def count_shapes(counts: DataFrame) -> DataFrame:
    """Aggregate `value_counts` by `shape` pattern, with the smallest value as an `example`."""
    return counts.groupBy("column_name", shape(F.col("value")).alias("shape")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.min("value").alias("example"),
    )
