"""DuckDB reference SQL for the exact queries in `profiles`."""

from ordersift.queries.common_sql import (
    ACCEPTED_CTES,
    FIELDS,
    VALIDATED_CTES,
    MEASURES,
    statistics_sql,
    column_names_sql,
    names,
    format_mask_sql,
    snapped,
    unpivot_sql,
)

EXACT_QUANTILES = f"""
WITH {VALIDATED_CTES}
SELECT column_name, unnest([1, 10, 250, 500, 750, 990, 999]) AS per_mille,
    unnest(quantile_cont(v, [0.001, 0.01, 0.25, 0.5, 0.75, 0.99, 0.999])) AS quantile,
    count(*) AS n_values
FROM {unpivot_sql("typed", MEASURES, "", "DOUBLE")} WHERE isfinite(v) GROUP BY column_name
"""

_FORMAT_COLUMNS = (
    "order_id, order_date, ship_date, customer_id, postal_code, product_id"
)
VALUE_FORMATS = f"""
SELECT column_name, {format_mask_sql("v")} AS shape, count(*) AS n_rows, count(DISTINCT v) AS n_distinct,
    min(v) AS example
FROM {unpivot_sql("raw_orders", _FORMAT_COLUMNS)} WHERE v IS NOT NULL GROUP BY ALL
"""

REPEATABLE_COLUMNS = f"""
WITH counts AS (
    SELECT *, count(*) AS n FROM {unpivot_sql("raw_orders", FIELDS)} WHERE v IS NOT NULL GROUP BY ALL)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS n_present, count(v) AS n_distinct,
    count(*) FILTER (n = 1) AS n_once, coalesce(max(n), 0) AS max_repeats,
    max_repeats > 1 AS is_repeatable
FROM {column_names_sql(FIELDS)} LEFT JOIN counts USING (column_name) GROUP BY column_name
"""

_FINITE_VALUE_COUNTS = """count(*) FILTER (isfinite(v)) AS n_values,
    count(line_id) - count(*) FILTER (isfinite(v)) AS n_other"""

PROFILE_BY_VERDICT = f"""
WITH {VALIDATED_CTES},
    cells AS (
        SELECT unnest(['accepted', 'rejected', 'unclassified', 'all']) AS verdict, column_name
        FROM {column_names_sql(MEASURES)})
SELECT c.verdict, c.column_name, {_FINITE_VALUE_COUNTS},
    {statistics_sql("mean, median, minimum, maximum, std_dev, skewness, kurtosis")}
FROM cells c LEFT JOIN {unpivot_sql("judged", MEASURES, "verdict, line_id", "DOUBLE")} m
    ON m.column_name = c.column_name AND c.verdict IN (m.verdict, 'all')
GROUP BY 1, 2
"""

_NUMERIC = ["row_id", *names(MEASURES)]
PROFILE_PER_UPLOAD = f"WITH {VALIDATED_CTES} " + " UNION ALL ".join(f"""
    SELECT upload_id, '{name}' AS column_name, count(p) AS n_present,
        count(*) - count(p) AS n_missing, count(DISTINCT p) AS n_distinct,
        {statistics_sql("mean, std_dev, skewness, kurtosis")}
    FROM (
        SELECT upload_id, {name if name in _NUMERIC else "NULL"}::DOUBLE AS v,
            if(isnan(v), NULL, {name}) AS p
        FROM typed)
    GROUP BY upload_id""" for name in names(FIELDS))


def _mode_per_customer(column: str) -> str:
    return f"""(
        SELECT customer_id, {column} AS {column}_mode FROM accepted GROUP BY 1, 2
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY count(*) DESC, {column}) = 1)"""


PROFILE_PER_CUSTOMER = f"""
WITH {ACCEPTED_CTES}
SELECT * FROM (
    SELECT customer_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
        avg(sales) AS sales_mean,
        if(count(*) > 1 AND min(sales) = max(sales), 0, stddev_samp(sales)) AS sales_std_dev,
        median(sales) AS sales_median, median(profit) AS profit_median
    FROM accepted GROUP BY customer_id)
JOIN {_mode_per_customer("quantity")} USING (customer_id)
JOIN {_mode_per_customer("sub_category")} USING (customer_id)
"""

PROFILE_INCREMENTAL_MERGE = f"""
WITH {VALIDATED_CTES},
    dated AS (
        SELECT *, year(uploaded_at)::INT AS own_year FROM typed JOIN uploads USING (upload_id))
SELECT load_year, column_name, {_FINITE_VALUE_COUNTS},
    {statistics_sql("mean, minimum, maximum, std_dev, skewness, kurtosis")}
FROM (SELECT DISTINCT own_year AS load_year FROM dated)
JOIN {unpivot_sql("dated", MEASURES, "own_year, line_id", "DOUBLE")} ON own_year <= load_year
GROUP BY 1, 2
"""

_VARIABLES = "sales, quantity, discount"
PROFIT_TRENDS_BY_CATEGORY = f"""
WITH {ACCEPTED_CTES}
SELECT category, sub_category, column_name, count(*) AS n_rows,
    if(min(v) < max(v) AND min(y) < max(y), {snapped("corr(y, v)")}, NULL) AS r,
    if(min(v) < max(v), {snapped("regr_slope(y, v)")}, NULL) AS slope,
    if(min(v) < max(v), {snapped("regr_intercept(y, v)")}, NULL) AS intercept
FROM {unpivot_sql("accepted", _VARIABLES, "category, sub_category, profit AS y", "DOUBLE")}
GROUP BY 1, 2, 3
"""
