"""DuckDB reference SQL for the queries in `quality`."""

from ordersift.queries.common_sql import (
    ACCEPTED_CTES,
    FIELDS,
    VALIDATED_CTES,
    MEASURES,
    RULES,
    VERDICT_COUNTS,
    join_rule_names,
    names,
    snapped,
    unpivot_sql,
)

CAST_FAILURE_SUMMARY = f"WITH {VALIDATED_CTES} " + " UNION ALL ".join(rf"""
    SELECT '{name}' AS column_name, count(*) FILTER (raw.{name} IS NULL) AS n_absent,
        count(raw.{name}) FILTER ({name} IS NULL) AS n_unreadable, count({name}) AS n_typed,
        count({name}) FILTER (
            typeof({name}) = 'INTEGER' AND regexp_matches(raw.{name}, '\.[0-9]*[1-9]')) n_truncated,
        count(*) FILTER (NOT isfinite({name})) AS n_not_finite
    FROM typed""" for name in names(f"row_id, order_date, ship_date, {MEASURES}"))

RULE_FAILURE_SUMMARY = f"""
WITH {VALIDATED_CTES},
    outcomes AS (
        SELECT line_id, len(failed) + len(undecided) AS n_bad, unnest(checks, recursive := true)
        FROM judged)
SELECT rule AS rule_name, kind, count(*) FILTER (ok) AS n_passed, count(*) FILTER (NOT ok) n_failed,
    count(line_id) FILTER (ok IS NULL) AS n_unknown,
    count(*) FILTER (ok IS NOT TRUE AND n_bad = 1) AS n_sole_cause
FROM (VALUES {", ".join(str(rule[:2]) for rule in RULES)}) rules (rule, kind)
LEFT JOIN outcomes USING (rule) GROUP BY ALL
"""

RULE_FAILURE_COMBINATIONS = f"""
WITH {VALIDATED_CTES}
SELECT {join_rule_names("failed")} AS failed_rules, {join_rule_names("undecided")} AS unknown_rules,
    count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads, min(line_id) AS first_line_id
FROM judged WHERE verdict <> 'accepted' GROUP BY ALL
"""

TOP_OFFENDING_VALUES = f"""
WITH {VALIDATED_CTES}
SELECT rule AS rule_name,
    row_number() OVER (PARTITION BY rule ORDER BY count(*) DESC, written NULLS FIRST)::INT AS place,
    written AS raw_value, count(*) AS n_rows
FROM (SELECT unnest(checks, recursive := true) FROM judged)
WHERE ok IS NOT TRUE GROUP BY rule, written QUALIFY place <= 10
"""

LOAD_RECONCILIATION = f"""
WITH {VALIDATED_CTES}
SELECT upload_id, object_key, count(line_id) AS n_records, {VERDICT_COUNTS},
    coalesce(sum(sales) FILTER (isfinite(sales) AND verdict = 'accepted'), 0) AS sales_accepted,
    coalesce(sum(sales) FILTER (isfinite(sales) AND verdict = 'rejected'), 0) AS sales_rejected,
    coalesce(sum(sales) FILTER (isfinite(sales) AND verdict = 'unclassified'), 0) sales_unclassified
FROM uploads FULL JOIN judged USING (upload_id) GROUP BY ALL
"""

REJECT_HOTSPOTS = f"""
WITH {VALIDATED_CTES},
    counts AS (
        SELECT column_name, v, count(*) AS n_rows, count(*) FILTER (verdict <> 'accepted') AS lost
        FROM {unpivot_sql("judged", "customer_id, product_id, state", "verdict")}
        WHERE v IS NOT NULL GROUP BY ALL)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY lost DESC, v)::INT place,
    v AS field_value, n_rows, lost AS n_not_accepted, lost / n_rows AS not_accepted_share
FROM counts WHERE lost > 0 QUALIFY place <= 10
"""

UNENFORCED_DOMAIN_AUDIT = f"""
WITH {ACCEPTED_CTES}
SELECT column_name, v AS field_value, count(*) AS n_rows, min(line_id) AS first_line_id
FROM {unpivot_sql("accepted", "segment, sub_category, postal_code", "line_id")}
WHERE CASE column_name
    WHEN 'segment' THEN v IN ('Consumer', 'Corporate', 'Home Office')
    WHEN 'postal_code' THEN regexp_full_match(v, '[0-9]{{5}}')
    ELSE v IN ('Bookcases', 'Chairs', 'Labels', 'Tables', 'Storage', 'Furnishings', 'Art', 'Phones',
        'Binders', 'Appliances', 'Paper', 'Accessories', 'Envelopes', 'Fasteners', 'Supplies',
        'Machines', 'Copiers') END IS NOT TRUE
GROUP BY ALL
"""

RANGE_RULE_HISTOGRAMS = f"""
WITH {VALIDATED_CTES},
    limits (column_name, lo, hi) AS (
        VALUES ('sales', 0e0, 5000e0), ('quantity', 1e0, 20e0), ('discount', 0e0, 0.9e0),
            ('profit', -2000e0, 2000e0)),
    bins AS (SELECT *, (hi - lo) / 50 AS width, unnest(range(-1, 51))::INT AS bin_no FROM limits)
SELECT bins.column_name, bin_no, {VERDICT_COUNTS}
FROM bins LEFT JOIN {unpivot_sql("judged", MEASURES, "verdict", "DOUBLE")} measured
    ON bins.column_name = measured.column_name AND NOT isnan(v) AND CASE bin_no
        WHEN -1 THEN v < lo WHEN 50 THEN v > hi WHEN 49 THEN v BETWEEN lo + 49 * width AND hi
        ELSE v >= lo + bin_no * width AND v < lo + (bin_no + 1) * width END
GROUP BY ALL
"""

REPEATED_SILVER_ROWS = f"""
WITH {ACCEPTED_CTES}
SELECT min(line_id) AS first_line_id, order_id, product_id, count(*) AS n_copies,
    count(DISTINCT upload_id) AS n_uploads
FROM accepted GROUP BY {", ".join(names(FIELDS)[1:])} HAVING count(*) > 1
"""

_FUNCTIONAL_DEPENDENCIES = {
    "order_id": "order_date, customer_id, postal_code",
    "customer_id": "customer_name, segment",
    "product_id": "category, sub_category",
    "state": "region",
}
CONTRADICTING_ORDERS = f"WITH {ACCEPTED_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, k AS key_value, column_name, count(*) AS n_values,
        first(v ORDER BY n DESC, v) AS usual_value, sum(n)::BIGINT AS n_rows,
        (sum(n) - max(n))::BIGINT AS n_dissenting
    FROM (SELECT *, count(*) AS n FROM {unpivot_sql("accepted", fields, f"{key} AS k")} GROUP BY ALL)
    WHERE v IS NOT NULL GROUP BY k, column_name HAVING count(*) > 1"""
    for key, fields in _FUNCTIONAL_DEPENDENCIES.items()
)

REUPLOAD_CHANGES = f"""
WITH {VALIDATED_CTES},
    pairs AS (
        SELECT upload_id, lag(upload_id) OVER (
            PARTITION BY bucket, object_key ORDER BY uploaded_at, upload_id) AS previous_upload_id
        FROM uploads QUALIFY previous_upload_id IS NOT NULL),
    contents AS (
        SELECT p.upload_id, previous_upload_id, verdict = 'accepted' AS is_accepted,
            count(*) FILTER (j.upload_id = previous_upload_id) AS a,
            count(*) FILTER (j.upload_id = p.upload_id) AS b
        FROM pairs p LEFT JOIN judged j ON j.upload_id IN (p.upload_id, previous_upload_id)
        GROUP BY 1, 2, 3, {", ".join(f"raw.{name}" for name in names(FIELDS))})
SELECT upload_id, previous_upload_id, sum(least(a, b))::BIGINT AS n_kept,
    sum(greatest(b - a, 0))::BIGINT AS n_added, sum(greatest(a - b, 0))::BIGINT AS n_removed,
    sum(if(is_accepted, a, 0))::BIGINT AS accepted_before,
    sum(if(is_accepted, b, 0))::BIGINT AS accepted_after
FROM contents GROUP BY ALL
"""

_DRIFT_FIELDS = "ship_mode, segment, state, region, category, sub_category"
UPLOAD_CATEGORY_DRIFT = f"""
WITH counts AS (
        SELECT *, count(*) AS n FROM {unpivot_sql("raw_orders", _DRIFT_FIELDS, "upload_id")}
        GROUP BY ALL),
    whole AS (
        SELECT column_name, v, sum(n) AS total, total / (SELECT count(*) FROM raw_orders) AS share
        FROM counts GROUP BY 1, 2),
    sizes AS (SELECT upload_id, column_name, sum(n)::BIGINT AS n_rows FROM counts GROUP BY ALL)
SELECT s.upload_id, s.column_name, n_rows,
    {snapped("sum(abs(coalesce(n, 0) / n_rows - share)) / 2")} AS distance,
    count(*) FILTER (n = total) AS n_own_values
FROM sizes s JOIN whole w USING (column_name) LEFT JOIN counts c
    ON c.upload_id = s.upload_id AND c.column_name = s.column_name AND c.v IS NOT DISTINCT FROM w.v
GROUP BY 1, 2, 3
"""

UPLOAD_RULE_SPIKES = f"""
WITH {VALIDATED_CTES},
    counts AS (
        SELECT upload_id, c.rule AS rule_name, count(*) AS n_records,
            count(*) FILTER (c.ok IS NOT TRUE) AS n_kept_out
        FROM (SELECT upload_id, unnest(checks) AS c FROM judged) GROUP BY ALL)
SELECT u.*, u.n_kept_out / u.n_records AS share, sum(o.n_kept_out) / sum(o.n_records) AS usual_share
FROM counts u JOIN counts o ON o.rule_name = u.rule_name AND o.upload_id <> u.upload_id
GROUP BY 1, 2, 3, 4 HAVING u.n_kept_out >= 10 AND share >= 10 * usual_share
"""

DAY_FIRST_UPLOADS = rf"""
WITH {VALIDATED_CTES}
SELECT upload_id, count(*) AS n_records, count(swapped) FILTER (order_date IS NULL) AS n_day_first,
    count(order_date) FILTER (swapped IS NULL) AS n_month_first,
    count(*) FILTER (verdict = 'accepted' AND swapped <> order_date) AS n_misdated
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(raw.order_date, '\d\d?/\d\d?/\d{{4}}')
            AND raw.order_date NOT LIKE '%/0000'
        THEN try_strptime(raw.order_date, '%d/%m/%Y')::DATE END AS swapped
    FROM judged)
GROUP BY 1 HAVING n_day_first > n_month_first
"""

LATE_ARRIVING_ORDERS = f"""
WITH {ACCEPTED_CTES}
SELECT strftime(order_date, '%Y-%m') AS order_month,
    date_diff('month', order_date, uploaded_at::DATE)::INT AS months_late,
    count(*) AS n_rows, sum(sales) AS sales_total
FROM accepted JOIN uploads USING (upload_id) GROUP BY ALL
"""
