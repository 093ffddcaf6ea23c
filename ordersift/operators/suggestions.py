"""Suggest validation rules by profiling a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import named, nan_to_null
from ordersift.operators.columns import melt, numeric_columns, text_columns
from ordersift.operators.frequencies import (
    count_numeric_values,
    count_shapes,
    value_counts,
)
from ordersift.operators.quantiles import divide_by_thousand, get_values_at_ranks
from ordersift.operators.rules import (
    Membership,
    NotNull,
    NotNullOrNaN,
    Range,
    Rule,
    Shape,
)
from ordersift.sources.tables import constant_table
from ordersift.workspace import materialize

SUGGESTION_SCHEMA = "column_name string, kind string, allowed array<string>, shape string, low double, high double"


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds for suggesting a rule. Proportions are per mille, so comparisons are exact."""

    most_missing: int = 10
    rarest_member: int = 5
    most_members: int = 20
    least_covered: int = 950
    tail: int = 1


def suggest_rules(
    df: DataFrame,
    range_columns: Sequence[str],
    thresholds: SuggestionThresholds = SuggestionThresholds(),
) -> DataFrame:
    """Return a `SUGGESTION_SCHEMA` row for each rule that nearly all values would pass.

    Any column may get a not-null rule, a string column a membership rule or else a shape rule, and
    each of `range_columns` a range rule that excludes both tails.
    """
    suggestion_dfs = [
        constant_table(df.sparkSession, [], SUGGESTION_SCHEMA),
        _suggest_not_null_rules(df, thresholds),
        _suggest_text_rules(df, thresholds),
        _suggest_range_rules(df, range_columns, thresholds),
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), suggestion_dfs
    )


def compile_suggestions(
    suggestions_df: DataFrame, column_types: Mapping[str, str]
) -> list[Rule]:
    """Collect the suggestions (at most two per column) and build rules for the given types."""
    rules = []
    for row in suggestions_df.collect():
        column = row.column_name
        match row.kind:
            case NotNull.kind:
                may_be_nan = column_types[column] in ("float", "double")
                rules.append(NotNullOrNaN(column) if may_be_nan else NotNull(column))
            case Membership.kind:
                rules.append(Membership(column, tuple(row.allowed)))
            case Shape.kind:
                rules.append(Shape(column, row.shape))
            case Range.kind:
                rules.append(Range(column, row.low, row.high))
    return sorted(rules, key=lambda rule: (rule.column, rule.kind))


def _suggest_not_null_rules(
    df: DataFrame, thresholds: SuggestionThresholds
) -> DataFrame:
    cleaned_df = df.withColumns(
        {name: nan_to_null(named(name)) for name in numeric_columns(df)}
    )

    def meets_completeness(name: str) -> Column:
        n_present = F.count(named(name))
        n_rows = F.count("*")
        return (n_present > 0) & _meets_threshold(
            n_present, 1000 - thresholds.most_missing, n_rows
        )

    flags_df = cleaned_df.agg(
        *(meets_completeness(name).alias(name) for name in df.columns)
    )
    eligible_df = melt(
        flags_df, {name: named(name) for name in df.columns}, "boolean"
    ).filter("value")
    return eligible_df.select("column_name", F.lit(NotNull.kind).alias("kind"))


def _suggest_text_rules(df: DataFrame, thresholds: SuggestionThresholds) -> DataFrame:
    n_rows = F.col("n_rows")
    n_present = F.col("n_present")
    counts_df = materialize(value_counts(df, text_columns(df)))
    # Safe to broadcast: there is one total per column, regardless of the row count.
    totals_df = F.broadcast(
        counts_df.groupBy("column_name").agg(F.sum(n_rows).alias("n_present"))
    )
    meets_coverage = _meets_threshold(n_rows, thresholds.least_covered, n_present)

    memberships_df = (
        counts_df.join(totals_df, "column_name")
        .filter(_meets_threshold(n_rows, thresholds.rarest_member, n_present))
        .groupBy("column_name", "n_present")
        .agg(
            F.sort_array(F.collect_list("value")).alias("allowed"),
            F.sum(n_rows).alias("n_rows"),
        )
        .filter(meets_coverage & (F.size("allowed") <= thresholds.most_members))
        .select("column_name", "allowed")
    )
    shapes_df = (
        count_shapes(counts_df).join(totals_df, "column_name").filter(meets_coverage)
    )
    candidates_df = memberships_df.join(
        shapes_df.select("column_name", "shape"), "column_name", "full"
    )
    has_allowed_values = F.col("allowed").isNotNull()
    kind = F.when(has_allowed_values, Membership.kind).otherwise(Shape.kind)
    return candidates_df.withColumns(
        {"kind": kind, "shape": F.when(~has_allowed_values, F.col("shape"))}
    )


def _suggest_range_rules(
    df: DataFrame, columns: Sequence[str], thresholds: SuggestionThresholds
) -> DataFrame:
    def get_bound_ranks(n_values: Column) -> Column:
        levels = (thresholds.tail, 1000 - thresholds.tail)
        one_based_ranks = (
            divide_by_thousand(n_values * level, round_up=True) for level in levels
        )
        return F.array(*(F.greatest(rank - 1, F.lit(0)) for rank in one_based_ranks))

    bounds_df = get_values_at_ranks(
        count_numeric_values(df, columns), ["column_name"], get_bound_ranks
    )
    bound_ranks = get_bound_ranks(F.col("n_values"))
    low, high = (F.col("at_rank")[bound_ranks[i]] for i in (0, 1))
    kind = F.lit(Range.kind).alias("kind")
    return bounds_df.select("column_name", kind, low.alias("low"), high.alias("high"))


def _meets_threshold(part: Column, per_mille: int, whole: Column) -> Column:
    return part * 1000 >= whole * per_mille
