"""Recover records that fail validation only because of formatting.

Only unambiguous issues are repaired: surrounding whitespace, case, look-alike characters, ISO
dates, currency symbols and percentages. Typos and day-first dates are not corrected.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.operators.rules import (
    ACCEPTED,
    Membership,
    Pattern,
    Range,
    Rule,
    filter_by_verdict,
)
from ordersift.orders import FIELDS, MEASURES, ORDER_RULES, validate_orders, original

REPAIRABLE_FIELDS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "region",
    "product_id",
    "category",
    *MEASURES,
)

_WHITESPACE = " \t\r\n\N{NO-BREAK SPACE}"
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_DASHES = "\N{HYPHEN}\N{EN DASH}\N{EM DASH}\N{MINUS SIGN}"


def repair_orders(records: DataFrame) -> DataFrame:
    """Normalize each repairable field of the raw records to the format its rule and type expect."""
    rules = {
        rule.column: rule for rule in ORDER_RULES if rule.column in REPAIRABLE_FIELDS
    }
    trimmed = records.withColumns(
        {name: F.btrim(name, F.lit(_WHITESPACE)) for name in rules}
    )
    return trimmed.withColumns(
        {name: _repair_field(rule, F.col(name)) for name, rule in rules.items()}
    )


def recoverable_records(records: DataFrame) -> DataFrame:
    """Return the records that are accepted only after repair, with their typed fields.

    `old_verdict` is the verdict before repair; `mended_fields` lists the fields whose text changed.
    """
    invalid = validate_orders(records, keep_text=True).filter(
        F.col("verdict") != ACCEPTED
    )
    raw = invalid.select("line_id", "verdict", *map(original, FIELDS))
    raw = raw.toDF("line_id", "old_verdict", *FIELDS)
    raw = raw.withColumns({f"old_{name}": F.col(name) for name in REPAIRABLE_FIELDS})
    accepted = filter_by_verdict(
        validate_orders(repair_orders(raw), keep_text=True), ACCEPTED
    )

    def name_if_changed(name: str) -> Column:
        return F.when(F.col(original(name)) != F.col(f"old_{name}"), name)

    changed_fields = F.concat_ws(",", *map(name_if_changed, sorted(REPAIRABLE_FIELDS)))
    return accepted.select(
        "line_id", "old_verdict", changed_fields.alias("mended_fields"), *FIELDS
    )


def _repair_field(rule: Rule, text: Column) -> Column:
    match rule:
        case Pattern():
            return F.when(rule.test(text), text).otherwise(_normalize_id(text))
        case Membership():
            return _normalize_category(text, rule.allowed)
        case Range():
            return _normalize_number(text, is_share=rule.column == "discount")
    return _normalize_date(text)


def _normalize_id(text: Column) -> Column:
    return F.translate(
        text,
        string.ascii_lowercase + _FULL_WIDTH_DIGITS + _DASHES,
        string.ascii_uppercase + string.digits + "-" * len(_DASHES),
    )


def _normalize_category(text: Column, allowed: Sequence[str]) -> Column:
    canonical = F.map_from_arrays(
        F.lit([value.lower() for value in allowed]), F.lit(list(allowed))
    )
    return F.coalesce(F.try_element_at(canonical, F.lower(text)), text)


def _normalize_number(text: Column, is_share: bool) -> Column:
    if is_share:
        return F.regexp_replace(text, r"^([0-9.]+)%\z", "$1e-2")
    # Strip commas only if a decimal point follows; otherwise they could be decimal separators.
    is_amount = text.rlike(r"^-?\$?(?:[0-9.]+|[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]+)\z")
    return F.when(is_amount, F.translate(text, "$,", "")).otherwise(text)


def _normalize_date(text: Column) -> Column:
    date_text = F.regexp_replace(text, r"[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?\z", "")
    return F.regexp_replace(
        date_text, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$2/$3/$1"
    )
