"""Predict the profit of an order line from features available at the time of sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import is_finite
from ordersift.operators.regression import GroupedRegression
from ordersift.orders import MEASURES


def build_profit_regression() -> GroupedRegression:
    """Build a weighted regression of profit for each product group.

    Profit is sales minus cost, and within a group cost scales with the list price. Residuals grow
    with that price, so lines are weighted inversely to it to keep a few large ones from dominating
    the fit.
    """
    sales = F.col("sales")
    discount = F.col("discount")
    list_price = F.when(
        (discount > 0) & (discount < 1), sales / (1 - discount)
    ).otherwise(sales)
    return GroupedRegression(
        keys=["category", "sub_category"],
        features=[sales, list_price, F.col("quantity").cast("double"), F.lit(1.0)],
        weight=1 / (1 + F.abs(list_price)),
    )


def predict_held_out(orders: DataFrame, is_held_out: Column) -> DataFrame:
    """Return the held-out rows with `predicted_profit` from a model trained on the other rows.

    Rows with a non-finite measure are excluded from both training and prediction.
    """
    for measure in MEASURES:
        orders = orders.filter(is_finite(F.col(measure).cast("double")))
    is_held_out = is_held_out.eqNullSafe(True)
    regression = build_profit_regression()
    model = regression.fit(orders.filter(~is_held_out), "profit")
    return regression.predict(model, orders.filter(is_held_out), "predicted_profit")
