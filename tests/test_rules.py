"""Tests for rules, verdicts, rule tables, repairs and upload audits. All orders are synthetic."""

import logging
from datetime import date
from itertools import product
from math import inf, nan

import pytest

from ordersift.operators.rules import (
    Membership,
    NotNull,
    Pattern,
    Range,
    RuleSet,
    Shape,
)
from ordersift.orders import FIELD_TYPES, ORDER_RULES, validate_orders, cast_orders
from ordersift.plans import upload_audits
from ordersift.plans.repairs import recoverable_records
from ordersift.queries.inputs import raw_orders
from ordersift.sources import rule_table
from ordersift.sources.tables import read_table
from tests.awkward_tables import RULES
from tests.builders import make_df, make_order, make_raw_records
from tests.comparison import collect_sorted


@pytest.mark.parametrize(
    ("rule", "type_name", "outcomes"),
    [
        (NotNull("v"), "string", {"": True, " ": True, None: False}),
        (
            Pattern("v", "^A[0-9]$"),
            "string",
            {"A1": True, "A1\n": True, "A1 ": False, None: None},
        ),
        (
            Membership("v", ("West",)),
            "string",
            {"West": True, "west": False, None: None},
        ),
        (Membership("v", ()), "string", {"West": False, None: None}),
        (
            Shape("v", "Aa-9"),
            "string",
            {"Qx-2": True, "QX-2": False, "Ñx-2": False, None: None},
        ),
        (Range("v", 0, 0.9), "double", {0.0: True, 0.9: True, 0.91: False, None: None}),
        (Range("v"), "double", {inf: True, -inf: True, nan: False}),
    ],
)
def test_outcomes_for_each_rule_type(spark, rule, type_name, outcomes):
    df = make_df(spark, enumerate(outcomes), f"position int, v {type_name}")
    outcomes_df = df.select("position", *RuleSet([rule]).outcomes)
    assert sorted(outcomes_df.collect()) == list(enumerate(outcomes.values()))


def test_verdict_precedence_is_failed_then_unknown_then_passed(spark):
    rules = RuleSet([Range("b", 0, 1), Range("a", 0, 1)])
    df = make_df(spark, product([1, 2, None], repeat=2), "a int, b int")
    validated_df = rules.judge(df).select("*", rules.failed_rules, rules.unknown_rules)
    for a, b, verdict, failed, unknown in validated_df.collect():
        assert failed == ",".join(
            name for name, value in zip("ab", (a, b)) if value == 2
        )
        assert unknown == ",".join(
            name for name, value in zip("ab", (a, b)) if value is None
        )
        assert verdict == (
            "rejected" if failed else "unclassified" if unknown else "accepted"
        )


def test_order_rules_classify_edge_cases(spark):
    cases = [
        (make_order(row_id="x", segment=None, product_name=None), "accepted"),
        (make_order(ship_date="1/1/2000", city=" "), "accepted"),
        (
            make_order(sales="5000", quantity="20.9", discount="0.9", profit="-2000"),
            "accepted",
        ),
        (make_order(quantity="0.9"), "rejected"),
        (make_order(sales="NaN"), "rejected"),
        (make_order(order_date="2/30/2022"), "rejected"),
        (make_order(sales="$5"), "unclassified"),
        (make_order(order_id=None), "unclassified"),
        ((None,) * 21, "rejected"),
    ]
    validated_df = validate_orders(
        make_raw_records(spark, *(values for values, _ in cases))
    )
    assert [row.verdict for row in sorted(validated_df.collect())] == [
        verdict for _, verdict in cases
    ]


def test_rule_set_supports_hundreds_of_rules(spark):
    rules = RuleSet(Range("id", lower_bound) for lower_bound in range(400))
    assert collect_sorted(
        spark.range(398, 400).select(rules.verdict, rules.n_failed)
    ) == [
        ("accepted", 0),
        ("rejected", 1),
    ]


def test_invalid_rules_are_skipped_and_logged(spark, caplog):
    rules_df = make_df(
        spark, [(rule_id, *rule) for rule_id, rule in enumerate(RULES)], "rule_sets"
    )
    with caplog.at_level(logging.WARNING, "ordersift"):
        loaded_rules = rule_table.load_rule_sets(rules_df, FIELD_TYPES)
    assert set(loaded_rules.skipped) == {
        n for n, rule in enumerate(RULES) if rule[0] == "unusable"
    }
    assert "unusable" not in loaded_rules.sets
    assert len(caplog.records) == len(loaded_rules.skipped)
    assert "there is no column 'City'" in caplog.text


def test_oversized_rule_table_raises(spark):
    rules_df = make_df(
        spark, [(rule_id, *rule) for rule_id, rule in enumerate(RULES)], "rule_sets"
    )
    with pytest.raises(ValueError, match="at most 2"):
        rule_table.load_rule_sets(rules_df, FIELD_TYPES, most_rules=2)


def test_stored_current_rule_set_matches_order_rules(spark, sample_tables):
    loaded_rules = rule_table.load_rule_sets(
        read_table(spark, sample_tables, "rule_sets"), FIELD_TYPES
    )
    validated_df = ORDER_RULES.judge(cast_orders(raw_orders(spark, sample_tables)))
    assert validated_df.filter(
        validated_df.verdict != loaded_rules.sets["current"].verdict
    ).isEmpty()


def test_only_unambiguous_errors_are_repaired(spark):
    raw_df = make_raw_records(
        spark,
        make_order(
            region="\N{NO-BREAK SPACE}WEST", order_id="qa\N{EN DASH}2022-100200 "
        ),
        make_order(sales="$1,234.50", discount="15%"),
        make_order(order_date="2022-01-02 10:30"),
        make_order(region="Wset"),
        make_order(order_date="25/1/2022"),
        make_order(sales="1,234"),
        make_order(),
    )
    columns = [
        "line_id",
        "old_verdict",
        "mended_fields",
        "order_date",
        "sales",
        "discount",
    ]
    assert collect_sorted(recoverable_records(raw_df), *columns) == [
        (0, "rejected", "order_id,region", date(2022, 3, 9), 100.5, 0.1),
        (1, "unclassified", "discount,sales", date(2022, 3, 9), 1234.5, 0.15),
        (2, "rejected", "order_date", date(2022, 1, 2), 100.5, 0.1),
    ]


def test_day_first_upload_is_detected_even_when_it_is_the_largest(spark):
    month_first_rows = [
        (n, 1, *make_order(order_date=f"3/{n}/2022")) for n in range(1, 21)
    ]
    day_first_rows = [
        (100 + n, 2, *make_order(order_date=f"{n}/3/2022")) for n in range(1, 31)
    ]
    raw_df = make_df(spark, month_first_rows + day_first_rows, "raw_orders")
    assert collect_sorted(upload_audits.detect_rule_spikes(raw_df)) == [
        (2, "order_date", 30, 18, 0.6, 0.0)
    ]
    assert collect_sorted(upload_audits.detect_day_first_uploads(raw_df)) == [
        (2, 30, 18, 0, 11)
    ]
