"""DuckDB reference SQL for the `learning` queries. The two fitted models have no SQL equivalent."""

from ordersift.queries.common_sql import (
    FIELDS,
    VALIDATED_CTES,
    MEASURES,
    SHEET_STRING_COLUMNS,
    format_mask_sql,
    unpivot_sql,
)

_LEARNED_RULES_CTES = f"""
    counts AS (
        SELECT column_name, v, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total
        FROM {unpivot_sql("order_sheet", SHEET_STRING_COLUMNS)} WHERE v IS NOT NULL GROUP BY 1, 2),
    memberships AS (
        SELECT column_name, 'membership' AS kind, list(v ORDER BY v) AS allowed
        FROM counts WHERE 200 * n >= total
        GROUP BY column_name, total HAVING count(*) <= 20 AND 100 * sum(n) >= 95 * total),
    learned AS (
        SELECT column_name, 'not_null' AS kind FROM {unpivot_sql("order_sheet", FIELDS)}
        GROUP BY column_name
        HAVING 100 * count(*) FILTER (v IS NULL OR v IN ('nan', '-nan')
            AND column_name IN ('postal_code', 'sales', 'discount', 'profit')) <= count(*)
        UNION ALL BY NAME
        FROM memberships
        UNION ALL BY NAME
        SELECT column_name, 'shape' AS kind, {format_mask_sql("v")} AS shape
        FROM counts ANTI JOIN memberships USING (column_name)
        GROUP BY column_name, shape, total HAVING 100 * sum(n) >= 95 * total
        UNION ALL BY NAME
        SELECT column_name, 'range' AS kind, list(v ORDER BY v)[(count(*) + 999) // 1000] AS low,
            list(v ORDER BY v)[(999 * count(*) + 999) // 1000] AS high
        FROM {unpivot_sql("order_sheet", MEASURES, "", "DOUBLE")} WHERE isfinite(v)
        GROUP BY column_name)"""

SUGGEST_RULES = f"""
WITH {_LEARNED_RULES_CTES}
SELECT column_name, kind, coalesce(array_to_string(allowed, '|'), shape) AS argument, low, high
FROM learned
"""

LEARNED_RULES_VALIDATION = f"""
WITH {VALIDATED_CTES}, {_LEARNED_RULES_CTES},
    cells AS (
        SELECT line_id, column_name, t.v, r.v AS written
        FROM {unpivot_sql("typed", FIELDS, "line_id")} t
        JOIN {unpivot_sql("raw_orders", FIELDS, "line_id")} r USING (line_id, column_name)),
    outcomes AS (
        SELECT line_id, kind, CASE kind
            WHEN 'not_null' THEN v IS NOT NULL
                AND NOT (v = 'nan' AND column_name IN ('sales', 'discount', 'profit'))
            WHEN 'membership' THEN list_contains(allowed, written)
            WHEN 'shape' THEN {format_mask_sql("written")} = shape
            ELSE try_cast(v AS DOUBLE) BETWEEN low AND high END AS ok
        FROM cells JOIN learned USING (column_name))
SELECT line_id,
    CASE WHEN bool_or(NOT ok) THEN 'rejected' WHEN count(kind) > count(ok) THEN 'unclassified'
        ELSE 'accepted' END AS learned_verdict,
    count(*) FILTER (NOT ok)::INT AS n_failed, verdict
FROM judged LEFT JOIN outcomes USING (line_id) GROUP BY line_id, verdict
"""

_CLIPPING_PASSES = ", ".join(
    f"""kept_{n + 1} AS MATERIALIZED (
        SELECT column_name, v FROM kept_{n} WINDOW w AS (PARTITION BY column_name)
        QUALIFY min(v) OVER w = max(v) OVER w
            OR abs(v - avg(v) OVER w) <= 4 * stddev_samp(v) OVER w)"""
    for n in range(10)
)
_SIZES = " UNION ".join(
    f"SELECT column_name, count(*) AS n FROM kept_{n} GROUP BY 1" for n in range(11)
)

CLIPPED_RANGE_LIMITS = f"""
WITH {VALIDATED_CTES},
    kept_0 AS MATERIALIZED (FROM {unpivot_sql("typed", MEASURES, "", "DOUBLE")} WHERE isfinite(v)),
    {_CLIPPING_PASSES}
SELECT * FROM (
    SELECT column_name, (count(*) - 1)::INT AS n_rounds, min(n) n_kept, max(n) - min(n) AS n_dropped
    FROM ({_SIZES}) GROUP BY ALL)
JOIN (SELECT column_name, min(v) AS low, max(v) high FROM kept_10 GROUP BY ALL) USING (column_name)
"""
