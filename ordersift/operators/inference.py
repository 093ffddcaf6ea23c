"""Infer the types of string columns from all of their values, without sampling."""

from collections.abc import Collection
from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.casts import DECIMAL_NOTATION, INFINITY, build_signed_pattern
from ordersift.functions.values import named
from ordersift.operators.columns import melt_text, text_columns

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
NULL_MARKERS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")


class ValueKind(IntFlag):
    """Type flag for a value. The bitwise OR over a column is enough to infer the column's type."""

    MISSING = 0
    INTEGER = 1
    FRACTIONAL = 2
    TRUTH = 4
    TEXT = 8


def classify_value(text: Column, null_markers: Collection[str] = ()) -> Column:
    """Return the `ValueKind` of a string value. Whitespace around a number is ignored."""
    is_integer = ~text.contains(".") & text.rlike(build_signed_pattern("[0-9]++"))
    numeric_kind = (
        F.when(
            is_integer & text.try_cast("bigint").isNotNull(), ValueKind.INTEGER.value
        )
        .when(
            text.rlike(build_signed_pattern(f"{DECIMAL_NOTATION}|{INFINITY}")),
            ValueKind.FRACTIONAL.value,
        )
        .otherwise(ValueKind.TEXT.value)
    )
    # The first character determines which pattern can match, so most text skips regex evaluation.
    first_char = F.substring(text, 1, 1)
    return (
        F.when(text.isNull() | text.isin("", *null_markers), ValueKind.MISSING.value)
        .when(first_char <= "9", numeric_kind)
        .when(
            first_char.isin(*"iI") & text.rlike(build_signed_pattern(INFINITY)),
            ValueKind.FRACTIONAL.value,
        )
        .when(
            first_char.isin(*"tTfF") & text.rlike(r"^(?i:true|false)\z"),
            ValueKind.TRUTH.value,
        )
        .otherwise(ValueKind.TEXT.value)
    )


def infer_type(kinds: Column, has_gaps: Column) -> Column:
    """Return the narrowest type. Nulls widen integers to 'double' and booleans to 'string'."""
    return (
        F.when((kinds == ValueKind.INTEGER.value) & ~has_gaps, "bigint")
        .when(kinds <= (ValueKind.INTEGER | ValueKind.FRACTIONAL).value, "double")
        .when((kinds == ValueKind.TRUTH.value) & ~has_gaps, "boolean")
        .otherwise("string")
    )


def with_inferred_types(df: DataFrame, null_markers: Collection[str] = ()) -> DataFrame:
    """Cast each string column to bigint, double or boolean if all its values parse as that type.

    Dates remain strings. Missing values become null and do not widen the type; a column with only
    missing values is cast to double.
    """
    columns = text_columns(df)
    kinds = F.bit_or(classify_value(F.col("value"), null_markers))
    per_column = melt_text(df, columns).groupBy("column_name")
    inferred_types = dict(
        per_column.agg(infer_type(kinds, has_gaps=F.lit(False))).collect()
    )

    def cast_column(name: str) -> Column:
        value = F.when(~named(name).isin("", *null_markers), named(name))
        return value.cast(inferred_types.get(name, "double"))

    return df.withColumns({name: cast_column(name) for name in columns})
