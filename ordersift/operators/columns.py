"""Select columns by type and unpivot them so that a single query plan can process them all."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from ordersift.functions.values import is_finite, named
from ordersift.sources.tables import constant_table


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of integer, floating-point and decimal columns. Booleans are excluded."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, exclude)


def melt(
    df: DataFrame,
    values: Mapping[str, Column],
    type_name: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `values` to long format, returning `id_columns`, `column_name` and `value`."""
    id_exprs = [named(name) for name in id_columns]
    if not values:
        null_value = F.lit(None).cast(type_name).alias("value")
        return df.select(*id_exprs, F.lit("").alias("column_name"), null_value).filter(
            F.lit(False)
        )
    value_exprs = [value.cast(type_name).alias(name) for name, value in values.items()]
    return df.unpivot(id_exprs, value_exprs, "column_name", "value")


def melt_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as strings, including nulls."""
    return melt(df, {name: named(name) for name in columns}, "string", id_columns)


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, including nulls, NaN and infinities."""
    return melt(df, {name: named(name) for name in columns}, "double", id_columns)


def melt_finite(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` as doubles, keeping only finite values."""
    return melt_numbers(df, columns, id_columns).filter(is_finite(F.col("value")))


def fill_missing_report_rows(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the report for `columns`, with a zero-filled row for each missing `column_name`."""
    names_df = constant_table(report.sparkSession, zip(columns), "column_name string")
    return names_df.join(report, "column_name", "left").fillna(0)


def _columns_of_type(
    df: DataFrame, base_type: type[DataType], exclude: Collection[str]
) -> list[str]:
    matching_names = (
        field.name for field in df.schema if isinstance(field.dataType, base_type)
    )
    return [name for name in matching_names if name not in exclude]
