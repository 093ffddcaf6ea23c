"""Declarative validation rules, combined into a verdict using three-valued logic.

A rule passes (true), fails (false) or is unknown (null). A row is rejected if any rule fails,
otherwise unclassified if any is unknown, otherwise accepted. Rules compile to plain column
expressions, so validation never causes a shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import add, and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import prevent_filter_pushdown, named, shape

ACCEPTED = "accepted"
REJECTED = "rejected"
UNCLASSIFIED = "unclassified"
VERDICTS = (ACCEPTED, REJECTED, UNCLASSIFIED)


@dataclass(frozen=True)
class Rule(ABC):
    """A check on one column. Reports identify a rule by its column name."""

    column: str
    kind: ClassVar[str]

    @abstractmethod
    def test(self, value: Column) -> Column:
        """Return true if the value passes, false if it fails, or null if the result is unknown."""


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails on null. Blank strings pass."""

    kind = "not_null"

    def test(self, value: Column) -> Column:
        return value.isNotNull()


@dataclass(frozen=True)
class NotNullOrNaN(NotNull):
    """Fails on null or NaN, for floating-point columns where NaN also means missing."""

    def test(self, value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value)


@dataclass(frozen=True)
class Pattern(Rule):
    """Passes if the Java regex finds a match. '$' allows one trailing line terminator."""

    regex: str
    kind = "pattern"

    def test(self, value: Column) -> Column:
        return value.rlike(self.regex)


@dataclass(frozen=True)
class Shape(Rule):
    """Passes if the string matches the given format mask, such as 'AA-99999'."""

    shape: str
    kind = "shape"

    def test(self, value: Column) -> Column:
        return shape(value) == self.shape


@dataclass(frozen=True)
class Membership(Rule):
    """Passes if the value is in `allowed`. Matching is case- and whitespace-sensitive."""

    allowed: tuple[str, ...]
    kind = "membership"

    def test(self, value: Column) -> Column:
        if not self.allowed:
            return F.when(value.isNotNull(), False)
        return value.isin(*self.allowed)


@dataclass(frozen=True)
class Range(Rule):
    """Passes from `low` to `high` inclusive. NaN fails, because Spark orders it above infinity."""

    low: float = float("-inf")
    high: float = float("inf")
    kind = "range"

    def test(self, value: Column) -> Column:
        return value.between(self.low, self.high)


class RuleSet:
    """Rules that a row must all pass, with column expressions that summarise their outcomes."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    @cached_property
    def outcomes(self) -> tuple[Column, ...]:
        return tuple(rule.test(named(rule.column)) for rule in self.rules)

    @cached_property
    def passes(self) -> Column:
        """True if accepted, false if rejected, null if unclassified. True for an empty rule set."""
        return _tree_reduce(and_, self.outcomes or [F.lit(True)])

    @cached_property
    def verdict(self) -> Column:
        verdict_index = F.coalesce(2 - self.passes.cast("int"), F.lit(3))
        return F.elt(verdict_index, *map(F.lit, VERDICTS))

    @cached_property
    def n_failed(self) -> Column:
        return self._count(fails)

    @cached_property
    def n_unknown(self) -> Column:
        return self._count(F.isnull)

    @cached_property
    def failed_rules(self) -> Column:
        """Comma-separated names of the failed rules, in ascending order."""
        return self._names(fails)

    @cached_property
    def unknown_rules(self) -> Column:
        """Comma-separated names of the rules that evaluate to null, in ascending order."""
        return self._names(F.isnull)

    def judge(self, df: DataFrame) -> DataFrame:
        """Evaluate the rules and add the `verdict` column."""
        return df.withColumn("verdict", prevent_filter_pushdown(self.verdict))

    def _count(self, predicate: Callable[[Column], Column]) -> Column:
        flags = [predicate(outcome).cast("int") for outcome in self.outcomes]
        return _tree_reduce(add, flags or [F.lit(0)])

    def _names(self, predicate: Callable[[Column], Column]) -> Column:
        sorted_pairs = sorted(
            zip(self.rules, self.outcomes), key=lambda pair: pair[0].column
        )
        names = [
            F.when(predicate(outcome), rule.column) for rule, outcome in sorted_pairs
        ]
        return F.concat_ws(",", *names)


def filter_by_verdict(validated_df: DataFrame, *verdicts: str) -> DataFrame:
    """Keep the rows with one of the given verdicts and drop the `verdict` column."""
    return validated_df.filter(F.col("verdict").isin(*verdicts)).drop("verdict")


def fails(outcome: Column) -> Column:
    """Return true where a rule fails, false where it passes or is unknown."""
    return outcome.eqNullSafe(False)


def is_failed_or_unknown(outcome: Column) -> Column:
    """Return true where a rule fails or is unknown, false where it passes."""
    return ~outcome.eqNullSafe(True)


def verdict_counts(verdicts: Sequence[str] = VERDICTS) -> list[Column]:
    """Build a count aggregate named `n_<verdict>` for each given value of the `verdict` column."""
    return [
        F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
        for verdict in verdicts
    ]


def _tree_reduce(
    combine: Callable[[Column, Column], Column], columns: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree, since chaining a thousand rules would overflow the JVM stack."""
    if len(columns) == 1:
        return columns[0]
    middle = len(columns) // 2
    return combine(
        _tree_reduce(combine, columns[:middle]), _tree_reduce(combine, columns[middle:])
    )
