"""Column helpers for missing values, rounding, format masks and row fingerprints."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_FLOOR = 1e-9


def named(name: str) -> Column:
    """Reference a column by its literal name, allowing for dots and backticks in CSV headers."""
    return F.col("`" + name.replace("`", "``") + "`")


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expression so downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the expression and all its dependencies.
    For a validation result, this repeats every cast and triples the cost. Filters on a generator's
    output are not pushed below it, and this generator yields exactly one row.
    """
    return F.explode(F.array(value))


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = number.cast("double")
    return F.when(is_finite(value), value)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def round_half_even(number: Column, decimals: int) -> Column:
    """Scale, round ties to even and scale back, as NumPy does. Never returns negative zero."""
    scale = 10.0**decimals
    return F.rint(number * scale) / scale + 0.0


def snap_to_zero(number: Column) -> Column:
    """Zero out values small enough to be floating-point error caused by summation order."""
    return F.when(F.abs(number) <= NOISE_FLOOR, 0.0).otherwise(number)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a naive UTC timestamp to epoch microseconds, regardless of session time zone."""
    elapsed = timestamp.cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def format_year_month(date: Column) -> Column:
    """Format a date as a year-month string, such as '2022-03'."""
    return F.substring(date.cast("string"), 1, 7)


def shape(text: Column) -> Column:
    """Return a string's format mask: ASCII uppercase becomes 'A', lowercase 'a' and digits '9'."""
    return F.translate(
        text,
        string.ascii_uppercase + string.ascii_lowercase + string.digits,
        "A" * 26 + "a" * 26 + "9" * 10,
    )


def fingerprint(*values: Column) -> Column:
    """Hash the values to a 32-byte digest so wide rows can be compared with less shuffle data.

    JSON preserves field boundaries and distinguishes null from an empty string, so only equal rows
    produce the same hash input.
    """
    row = F.struct(
        *(value.alias(str(position)) for position, value in enumerate(values))
    )
    return F.unhex(F.sha2(F.to_json(row), 256))
