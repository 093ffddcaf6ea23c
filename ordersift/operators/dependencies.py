"""Detect functional dependency violations, which row-level rules cannot catch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import named
from ordersift.operators.frequencies import count_values, mode


def find_dependency_violations(
    df: DataFrame, dependencies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find keys that have more than one value in a dependent column, ignoring nulls.

    Returns one row per `key_column`, `key_value` and `column_name`, with the distinct count
    (`n_values`), the mode (`usual_value`), the row count (`n_rows`) and the number of rows that
    differ from the mode (`n_dissenting`). Values are counted rather than compared pairwise, so a
    key may have any number of rows.
    """
    dependency_structs = [
        F.struct(
            F.lit(key).alias("key_column"),
            named(key).cast("string").alias("key_value"),
            F.lit(name).alias("column_name"),
            named(name).cast("string").alias("value"),
        )
        for key, dependent_columns in dependencies.items()
        for name in dependent_columns
    ]
    group_keys = ["key_column", "key_value", "column_name"]
    return (
        count_values(
            df.select(F.inline(F.array(*dependency_structs))).dropna(), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_values"),
            mode().alias("usual_value"),
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_rows") - F.max("n_rows")).alias("n_dissenting"),
        )
        .filter("n_values > 1")
    )
