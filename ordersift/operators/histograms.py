"""Equal-width histograms. Bins include their lower edge; the last also includes its upper edge."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.operators.columns import melt_finite, numeric_columns
from ordersift.workspace import checkpoint_eagerly


@dataclass(frozen=True)
class Axis:
    """Equal-width binning of the column `value`. Bounds and bin width are stored on each row."""

    value: str
    bins: int

    def __post_init__(self):
        if self.bins < 1:
            raise ValueError("An axis needs at least one bin")

    def between(self, low: Column, high: Column) -> list[Column]:
        """Return the bound and bin width columns for an axis from `low` to `high`."""
        exprs = {"low": low, "high": high, "width": (high - low) / self.bins}
        return [expr.alias(f"{self.value}_{suffix}") for suffix, expr in exprs.items()]

    def around_values(self) -> list[Column]:
        """Return aggregates for an axis from min to max, padded to a range of 1 if they match."""
        low, high = F.min(self.value), F.max(self.value)
        margin = F.when(low == high, 0.5).otherwise(0.0)
        return self.between(low - margin, high + margin)

    def with_bin(self, df: DataFrame, name: str) -> DataFrame:
        """Add column `name` with the index of the last bin whose lower edge is at most the value.

        Dividing by the bin width can assign values that lie exactly on an edge to the wrong bin,
        so this uses a binary search against the same edges that are reported.
        """
        df = df.withColumn(name, F.lit(0.0))
        for bit in reversed(range((self.bins - 1).bit_length())):
            at_or_above_edge = f"{self._edge(f'{name} + {2**bit}')} <= {self.value}"
            df = df.withColumn(
                name, F.expr(f"{name} + if({at_or_above_edge}, {2**bit}, 0)")
            )
        return df.withColumn(name, F.expr(f"least(int({name}), {self.bins - 1})"))

    def edges(self, bin_no: str) -> list[Column]:
        """Return the `lower_edge` and `upper_edge` columns of a bin."""
        upper = f"if({bin_no} = {self.bins - 1}, {self.value}_high, {self._edge(f'{bin_no} + 1')})"
        return [
            F.expr(self._edge(bin_no)).alias("lower_edge"),
            F.expr(upper).alias("upper_edge"),
        ]

    def _edge(self, bin_no: str) -> str:
        return f"{self.value}_low + ({bin_no}) * {self.value}_width"


def histograms(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 30
) -> DataFrame:
    """Count values (`n_values`) per bin over each column's finite range, including empty bins.

    Defaults to all numeric columns. A column with no finite values has no bins.
    """
    values = melt_finite(df, numeric_columns(df) if columns is None else columns)
    axis = Axis("value", bins)
    axes = checkpoint_eagerly(values.groupBy("column_name").agg(*axis.around_values()))
    # Safe to broadcast: there is one axis per column, regardless of the row count.
    binned = axis.with_bin(values.join(F.broadcast(axes), "column_name"), "bin_no")
    counts = binned.groupBy("column_name", "bin_no").count()

    all_bins = axes.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins.join(counts, ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        *axis.edges("bin_no"),
        F.zeroifnull("count").alias("n_values"),
    )
