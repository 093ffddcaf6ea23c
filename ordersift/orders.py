"""Schema and validation rules for the 21-field order record."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.casts import cast_text
from ordersift.operators.rules import (
    ACCEPTED,
    Membership,
    NotNull,
    Pattern,
    Range,
    RuleSet,
    filter_by_verdict,
)

# The fields of an order file, in file order, with the type each has after validation.
FIELD_TYPES = {
    "row_id": "int",
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "ship_mode": "string",
    "customer_id": "string",
    "customer_name": "string",
    "segment": "string",
    "country": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "region": "string",
    "product_id": "string",
    "category": "string",
    "sub_category": "string",
    "product_name": "string",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
}
FIELDS = tuple(FIELD_TYPES)
MEASURES = ("sales", "quantity", "discount", "profit")
CATEGORICAL_FIELDS = (
    "order_id",
    "order_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
)
CAST_FIELDS = tuple(
    name for name, type_name in FIELD_TYPES.items() if type_name != "string"
)

TEXT_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
TYPED_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in FIELD_TYPES.items()
)

# The ID formats, required fields, allowed values and ranges of a valid record.
ORDER_RULES = RuleSet(
    [
        Pattern("order_id", r"^[A-Z]{2}-[0-9]{4}-[0-9]{6}$"),
        NotNull("order_date"),
        NotNull("ship_date"),
        Membership(
            "ship_mode", ("Second Class", "Standard Class", "First Class", "Same Day")
        ),
        Pattern("customer_id", r"^[A-Za-z]{2}-[0-9]{5}$"),
        NotNull("customer_name"),
        NotNull("country"),
        NotNull("city"),
        NotNull("state"),
        NotNull("postal_code"),
        Membership("region", ("South", "West", "Central", "East")),
        Pattern("product_id", r"^[A-Z]{2,3}-[A-Z]{2,3}-[0-9]{8}$"),
        Membership("category", ("Furniture", "Office Supplies", "Technology")),
        NotNull("sub_category"),
        Range("sales", 0, 5000),
        Range("quantity", 1, 20),
        Range("discount", 0, 0.9),
        Range("profit", -2000, 2000),
    ]
)
_TEXT_RULES = RuleSet(rule for rule in ORDER_RULES if rule.column not in CAST_FIELDS)
_CAST_RULES = RuleSet(rule for rule in ORDER_RULES if rule.column in CAST_FIELDS)


def original(field: str) -> str:
    """Return the name of a field's raw text column after `cast_orders(..., keep_text=True)`."""
    return f"{field}_text" if field in CAST_FIELDS else field


def cast_orders(df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Cast the raw string fields to their schema types. Unparseable values become null."""
    raw_columns = (
        {original(field): F.col(field) for field in CAST_FIELDS} if keep_text else {}
    )
    return df.withColumns({**_build_cast_exprs(), **raw_columns})


def validate_orders(df: DataFrame, keep_text: bool = False) -> DataFrame:
    """Cast the raw string fields and add each record's `verdict` from the order rules."""
    return ORDER_RULES.judge(cast_orders(df, keep_text))


def get_valid_orders(df: DataFrame) -> DataFrame:
    """Return the typed records that pass every order rule.

    String rules run first, so they are pushed down to the scan and rows they drop are never cast.
    """
    typed_df = cast_orders(df.filter(_TEXT_RULES.passes))
    return filter_by_verdict(_CAST_RULES.judge(typed_df), ACCEPTED)


@cache
def _build_cast_exprs() -> dict[str, Column]:
    return {field: cast_text(F.col(field), FIELD_TYPES[field]) for field in CAST_FIELDS}
