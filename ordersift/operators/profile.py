"""Column profiling: one row of counts and descriptive statistics per column."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from ordersift.functions.values import is_finite, named, nan_to_null, round_half_even
from ordersift.operators.columns import melt, numeric_columns
from ordersift.operators.frequencies import count_values, mode, presence_counts
from ordersift.operators.moments import derive_statistics, compute_states_from_counts
from ordersift.operators.quantiles import compute_medians
from ordersift.sources.tables import constant_table
from ordersift.workspace import materialize

ROUNDED_STATISTICS = (
    "missing_pct",
    "mean",
    "median",
    "minimum",
    "maximum",
    "std_dev",
    "skewness",
    "kurtosis",
)

_GROUP_KEYS = ["column_name"]
_COLUMN_STATS_SCHEMA = (
    "column_name string, n_present bigint, n_missing bigint, "
    + "".join(f"{name} double, " for name in ROUNDED_STATISTICS)
    + "mode_number double, mode_text string"
)


def profile_columns(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Profile every column in order. Null and NaN count as missing; statistics use finite values.

    The mode (the smallest value on ties) is reported in `mode_number` or `mode_text`, depending on
    the column type. Each column is scanned once for its value counts, from which all statistics
    are derived. Median and mode are exact, and neither collects a column into a single partition.
    """
    spark = df.sparkSession
    numeric = numeric_columns(df)
    non_numeric = [name for name in df.columns if name not in numeric]
    profiles = [
        _describe_non_numeric(counts)
        for counts in _count_values_by_type(df, non_numeric)
    ]
    if numeric:
        profiles.append(_describe_numeric(_count_values_by_type(df, numeric)))

    stats_df = constant_table(spark, [], _COLUMN_STATS_SCHEMA)
    for profile in profiles:
        stats_df = stats_df.unionByName(profile, allowMissingColumns=True)
    column_types = [
        (name, type_name.removesuffix("_ntz")) for name, type_name in df.dtypes
    ]
    return (
        constant_table(spark, column_types, "column_name string, data_type string")
        .join(stats_df, _GROUP_KEYS, "left")
        .withColumn("missing_pct", F.expr("n_missing / (n_missing + n_present) * 100"))
        .withColumns(
            {
                name: round_half_even(F.col(name), decimals)
                for name in ROUNDED_STATISTICS
            }
        )
        .fillna(0, ["n_present", "n_missing"])
        .orderBy(F.array_position(F.lit(df.columns), F.col("column_name")))
    )


def _describe_numeric(counts_by_type: Sequence[DataFrame]) -> DataFrame:
    widened = (df.withColumn("value", F.expr("double(value)")) for df in counts_by_type)
    counts = materialize(reduce(DataFrame.union, widened))
    moments = compute_states_from_counts(counts, _GROUP_KEYS)
    return (
        counts.groupBy(_GROUP_KEYS)
        .agg(*presence_counts(), mode().alias("mode_number"))
        .join(
            moments.select(
                *_GROUP_KEYS,
                *(stat.alias(name) for name, stat in derive_statistics().items()),
            ),
            _GROUP_KEYS,
        )
        .join(
            compute_medians(counts.filter(is_finite(F.col("value"))), _GROUP_KEYS),
            _GROUP_KEYS,
            "left",
        )
    )


def _describe_non_numeric(counts: DataFrame) -> DataFrame:
    mode_text = mode().cast("string")
    if counts.schema["value"].dataType == TimestampNTZType():
        mode_text = F.substring_index(mode_text, ".", 1)
    return counts.groupBy(_GROUP_KEYS).agg(
        *presence_counts(), mode_text.alias("mode_text")
    )


def _count_values_by_type(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """Count values per data type to preserve tie-breaking order and large integer precision."""
    by_type = defaultdict(dict)
    for name in columns:
        type_name, value = _to_comparable(df.schema[name])
        by_type[type_name][name] = value
    return [
        count_values(melt(df, values, dtype), _GROUP_KEYS)
        for dtype, values in by_type.items()
    ]


def _to_comparable(field: StructField) -> tuple[str, Column]:
    value = named(field.name)
    match field.dataType:
        case IntegralType():
            return "bigint", value
        case FloatType() | DoubleType():
            return "double", nan_to_null(value)
        case TimestampType():
            epoch = F.lit("1970-01-01").cast("timestamp_ntz")
            return "timestamp_ntz", F.timestamp_add(
                "MICROSECOND", F.unix_micros(value), epoch
            )
        case TimestampNTZType() | DateType() | DecimalType():
            return field.dataType.simpleString(), value
    return "string", value
