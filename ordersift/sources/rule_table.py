"""Load validation rule sets from a table with one row per rule."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession

from ordersift.operators.rules import Membership, NotNull, Pattern, Range, Rule, RuleSet

log = logging.getLogger(__name__)

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


class InvalidRuleError(ValueError):
    """Raised when a rule table row cannot be compiled. The message gives the reason."""


@dataclass(frozen=True)
class RuleCatalog:
    """Rule sets with at least one valid rule, and skip reasons for invalid rules by `rule_id`."""

    sets: dict[str, RuleSet]
    skipped: dict[int, str]


def load_rule_sets(
    rules_df: DataFrame, column_types: Mapping[str, str], most_rules: int = 10_000
) -> RuleCatalog:
    """Compile a rule table against `column_types`. Invalid rules are skipped and logged.

    The table has `rule_id`, `rule_set`, `column_name`, `kind`, and the arguments `regex`,
    `allowed`, `low` and `high`. Rules compile to column expressions, which avoids a join with the
    data. This collects them to the driver, so more than `most_rules` rows raises `ValueError`.
    """
    rows = rules_df.take(most_rules + 1)
    if len(rows) > most_rules:
        raise ValueError(f"A rule table may hold at most {most_rules} rules")
    rules_by_set, skipped = defaultdict(list), {}
    for row in sorted(rows, key=lambda row: row.rule_id):
        try:
            rule = _compile(rules_df.sparkSession, row, column_types)
        except InvalidRuleError as error:
            log.warning(
                "Skipped rule %d of set %r: %s", row.rule_id, row.rule_set, error
            )
            skipped[row.rule_id] = str(error)
        else:
            rules_by_set[row.rule_set].append(rule)
    return RuleCatalog(
        {name: RuleSet(rules) for name, rules in rules_by_set.items()}, skipped
    )


def _compile(spark: SparkSession, row: Row, column_types: Mapping[str, str]) -> Rule:
    column = row.column_name
    type_name = column_types.get(row.column_name)
    _require(type_name is not None, f"there is no column {column!r}")
    match row.kind:
        case NotNull.kind:
            return NotNull(column)
        case Pattern.kind:
            _require(type_name == "string", f"{column} is not text")
            _require(
                _is_valid_regex(spark, row.regex), "its regex is missing or invalid"
            )
            return Pattern(column, row.regex)
        case Membership.kind:
            _require(type_name == "string", f"{column} is not text")
            _require(row.allowed is not None, "its list is missing")
            return Membership(
                column, tuple(value for value in row.allowed if value is not None)
            )
        case Range.kind:
            _require(type_name in _NUMERIC_TYPES, f"{column} is not a number")
            return Range(
                column,
                _bound_or_default(row.low, -math.inf),
                _bound_or_default(row.high, math.inf),
            )
    raise InvalidRuleError(f"the kind {row.kind!r} is unknown")


def _require(condition: bool, reason: str) -> None:
    if not condition:
        raise InvalidRuleError(reason)


def _bound_or_default(bound: float | None, default: float) -> float:
    return default if bound is None or math.isnan(bound) else bound


def _is_valid_regex(spark: SparkSession, regex: str | None) -> bool:
    """Check that the regex compiles on the JVM, where it will run. Python's syntax differs."""
    if regex is None:
        return False
    try:
        spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException:
        return False
    return True
