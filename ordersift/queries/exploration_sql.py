"""DuckDB reference SQL for the `exploration` queries. Which rows are sampled is unspecified."""

from ordersift.queries.common_sql import (
    SHEET_NUMERIC_COLUMNS,
    SHEET_STRING_COLUMNS,
    statistics_sql,
    column_names_sql,
    names,
    rounded,
    unpivot_sql,
)


def _profile_sql(table: str, columns_by_type: dict[str, str]) -> str:
    def profile_column(name: str, type_name: str) -> str:
        is_numeric = type_name in ("int", "bigint", "double")
        value_expr = (
            f"if(isnan({name}), NULL, {name})" if type_name == "double" else name
        )
        mode = f"""(
            SELECT p FROM (SELECT {value_expr} AS p FROM {table}) WHERE p IS NOT NULL
            GROUP BY p ORDER BY count(*) DESC, p LIMIT 1)"""
        mode_text = (
            f"strftime({mode}, '%Y-%m-%d %H:%M:%S')"
            if type_name == "timestamp"
            else mode
        )
        return f"""
        SELECT '{name}' AS column_name, '{type_name}' AS data_type, count(p) AS n_present,
            count(*) - count(p) AS n_missing,
            {rounded("(count(*) - count(p)) / nullif(count(*), 0) * 100")} AS missing_pct,
            {statistics_sql("mean, median, minimum, maximum, std_dev, skewness, kurtosis", rounded)},
            {mode if is_numeric else "NULL"}::DOUBLE AS mode_number,
            {"NULL" if is_numeric else mode_text}::VARCHAR AS mode_text
        FROM (SELECT {value_expr} AS p, {name if is_numeric else "NULL"}::DOUBLE AS v FROM {table})"""

    return " UNION ALL ".join(
        profile_column(name, type_name)
        for type_name, columns in columns_by_type.items()
        for name in names(columns)
    )


def _bins_sql(table: str, axis: str, n_bins: int) -> str:
    """Build a subquery of `n_bins` equal-width bins per column, spanning the range of `axis`."""
    return f"""(
        SELECT column_name, bin_no, lo + bin_no * ((hi - lo) / {n_bins}) AS lower_edge,
            if(bin_no = {n_bins - 1}, hi, lo + (bin_no + 1) * ((hi - lo) / {n_bins})) AS upper_edge,
            if(bin_no = {n_bins - 1}, 'inf'::DOUBLE, upper_edge) AS beyond
        FROM (
            SELECT column_name, if(min({axis}) = max({axis}), 0.5e0, 0) AS margin,
                min({axis}) - margin AS lo, max({axis}) + margin AS hi,
                unnest(range({n_bins}))::INT AS bin_no
            FROM {table} GROUP BY column_name))"""


def sheet_histograms_sql(n_bins: int) -> str:
    return f"""
    WITH finite AS (FROM {unpivot_sql("order_sheet", SHEET_NUMERIC_COLUMNS, "", "DOUBLE")} WHERE isfinite(v))
    SELECT b.column_name, bin_no, lower_edge, upper_edge, count(v) AS n_values
    FROM {_bins_sql("finite", "v", n_bins)} b LEFT JOIN finite f
        ON f.column_name = b.column_name AND v >= lower_edge AND v < beyond
    GROUP BY ALL"""


def _density_sql(points_sql: str) -> str:
    return f"""
    WITH points AS ({points_sql})
    SELECT p.column_name, bx.bin_no AS x_bin, b_y.bin_no AS y_bin, count(*) AS n_points
    FROM points p
    JOIN {_bins_sql("points", "x", 50)} bx
        ON bx.column_name = p.column_name AND x >= bx.lower_edge AND x < bx.beyond
    JOIN {_bins_sql("points", "y", 50)} b_y
        ON b_y.column_name = p.column_name AND y >= b_y.lower_edge AND y < b_y.beyond
    GROUP BY ALL"""


COLUMN_PROFILE = _profile_sql(
    "order_sheet",
    {
        "bigint": "row_id, quantity",
        "double": "postal_code, sales, discount, profit, fx_rate, rebate",
        "string": SHEET_STRING_COLUMNS,
        "boolean": "is_returned",
    },
)

PROFILE_OTHER_TABLE = _profile_sql(
    "lineitem",
    {
        "bigint": "l_orderkey, l_partkey, l_suppkey",
        "int": "l_linenumber",
        "double": "l_quantity, l_extendedprice, l_discount, l_tax",
        "string": "l_returnflag, l_linestatus",
        "timestamp": "l_shipdate",
    },
)

CORRELATION_MATRIX = f"""
WITH finite AS (FROM {unpivot_sql("order_sheet", SHEET_NUMERIC_COLUMNS, "row_no", "DOUBLE")} WHERE isfinite(v)),
    pairs AS (
        SELECT x.column_name AS column_x, y.column_name AS column_y, count(*) AS n,
            if(min(x.v) < max(x.v) AND min(y.v) < max(y.v), {rounded("corr(x.v, y.v)")}, NULL) AS r
        FROM finite x JOIN finite y USING (row_no) GROUP BY 1, 2)
SELECT column_x, column_y, coalesce(n, 0) AS n_pairs, r, if(abs(r) >= 0.2e0, r, NULL) AS r_strong
FROM (SELECT column_name column_x, unnest({names(SHEET_NUMERIC_COLUMNS)}) column_y
    FROM {column_names_sql(SHEET_NUMERIC_COLUMNS)})
LEFT JOIN pairs USING (column_x, column_y)
"""

NUMERIC_HISTOGRAMS = sheet_histograms_sql(30)

TOP_CATEGORIES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v)::INT AS place,
    v AS field_value, count(*) AS n_rows
FROM {unpivot_sql("order_sheet", SHEET_STRING_COLUMNS)} WHERE v IS NOT NULL
GROUP BY column_name, v QUALIFY place <= 10
"""

_CATEGORICAL = SHEET_STRING_COLUMNS.replace("ship_date,", "")
CATEGORY_SURVEY = f"""
WITH counts AS (
        SELECT column_name, v, count(*) AS n, min(row_no) AS first_row
        FROM {unpivot_sql("order_sheet", _CATEGORICAL, "row_no")} GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS place,
            greatest(count(*) OVER (PARTITION BY column_name) - 5, 0) AS before_last
        FROM counts WHERE v IS NOT NULL)
SELECT column_name, 'distinct' AS section, 1 AS place, NULL::VARCHAR AS field_value, count(v) AS n
FROM {column_names_sql(_CATEGORICAL)} LEFT JOIN counts USING (column_name) GROUP BY column_name
UNION ALL
SELECT column_name, 'first',
    row_number() OVER (PARTITION BY column_name ORDER BY first_row)::INT AS place, v, n
FROM counts QUALIFY place <= 20
UNION ALL
SELECT column_name, 'most', place::INT, v, n FROM ranked WHERE place <= 5
UNION ALL
SELECT column_name, 'least', (place - before_last)::INT, v, n FROM ranked WHERE place > before_last
"""

INDEX_POINTS = f"""
SELECT row_no, column_name, v AS y
FROM {unpivot_sql("order_sheet", SHEET_NUMERIC_COLUMNS, "row_no", "DOUBLE")} WHERE isfinite(v)
"""

TARGET_POINTS = f"""
SELECT row_no, column_name, v AS x, profit AS y
FROM {unpivot_sql("order_sheet", SHEET_NUMERIC_COLUMNS, "row_no, profit", "DOUBLE")}
WHERE isfinite(v) AND isfinite(profit) AND column_name <> 'profit'
"""

SCATTER_DENSITY = _density_sql(TARGET_POINTS)

INDEX_DENSITY = _density_sql(f"SELECT *, row_no::DOUBLE AS x FROM ({INDEX_POINTS})")
