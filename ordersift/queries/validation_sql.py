"""DuckDB reference SQL for the queries in `validation`."""

from ordersift.queries.common_sql import (
    FIELDS,
    VALIDATED_CTES,
    LINE_END,
    MEASURES,
    join_rule_names,
    judged,
    names,
    unpivot_sql,
)

CAST_ORDER_TYPES = f"WITH {VALIDATED_CTES} SELECT line_id, {FIELDS} FROM typed"

ORDER_VERDICTS = f"""
WITH {VALIDATED_CTES}
SELECT line_id, verdict, len(failed)::INT AS n_failed, len(undecided)::INT AS n_unknown FROM judged
"""

ACCEPTED_ORDERS = f"WITH {VALIDATED_CTES} SELECT line_id, {FIELDS} FROM judged WHERE verdict = 'accepted'"

REJECTED_ORDERS = f"WITH {VALIDATED_CTES} SELECT line_id, {FIELDS} FROM judged WHERE verdict = 'rejected'"

REJECTS_WITH_REASONS = f"""
WITH {VALIDATED_CTES}
SELECT line_id, upload_id, {join_rule_names("failed")} AS failed_rules, {join_rule_names("undecided")} unknown_rules
FROM judged WHERE verdict = 'rejected'
"""

UNCLASSIFIED_ORDERS = f"""
WITH {VALIDATED_CTES}
SELECT line_id, {join_rule_names("undecided")} AS unknown_rules,
    CASE len([c FOR c IN checks IF c.ok IS NULL AND c.written IS NULL])
        WHEN len(undecided) THEN 'absent' WHEN 0 THEN 'unreadable' ELSE 'both' END AS cause,
    {FIELDS}
FROM judged WHERE verdict = 'unclassified'
"""

_NORMALIZED_ID = """translate(
    t, 'abcdefghijklmnopqrstuvwxyz０１２３４５６７８９‐–—−', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789----')"""
_CANONICAL_VALUES = """['Second Class', 'Standard Class', 'First Class', 'Same Day', 'South', 'West',
    'Central', 'East', 'Furniture', 'Office Supplies', 'Technology']"""
# Repair expression for each field, where `t` is the trimmed raw value.
_REPAIRS = {
    "order_id, product_id": _NORMALIZED_ID,
    "customer_id": f"if(regexp_full_match(t, '[A-Za-z]{{2}}-[0-9]{{5}}'), t, {_NORMALIZED_ID})",
    "ship_mode, region, category": f"""coalesce(
        [s FOR s IN {_CANONICAL_VALUES} IF lower(s) = lower(t)][1], t)""",
    "order_date, ship_date": r"""regexp_replace(
        regexp_replace(t, '[ T]\d\d?:\d\d(:\d\d)?$', ''), '^(\d{4})-(\d\d)-(\d\d)$', '\2/\3/\1')""",
    "sales, quantity, profit": r"""if(
        regexp_full_match(t, '-?\$?([0-9.]+|\d{1,3}(,\d{3})+\.\d+)'), translate(t, '$,', ''), t)""",
    "discount": "if(regexp_full_match(t, '[0-9.]+%'), replace(t, '%', 'e-2'), t)",
}
_REPAIRED_FIELDS = {
    name: rf"[{repair_expr} FOR t IN [trim(raw.{name}, e' \t\r\n' || chr(160))]][1]"
    for fields, repair_expr in _REPAIRS.items()
    for name in names(fields)
}
_CHANGED_FIELDS = ", ".join(
    f"if({expr} <> raw.{name}, '{name}', NULL)"
    for name, expr in sorted(_REPAIRED_FIELDS.items())
)
RECOVERABLE_ORDERS = f"""
WITH mended AS (
        WITH {VALIDATED_CTES}
        SELECT line_id, verdict AS old_verdict, concat_ws(',', {_CHANGED_FIELDS}) AS mended_fields,
            {", ".join(f"{_REPAIRED_FIELDS.get(name, f'raw.{name}')} AS {name}" for name in names(FIELDS))}
        FROM judged WHERE verdict <> 'accepted'),
    {judged("mended")}
SELECT line_id, old_verdict, mended_fields, {FIELDS} FROM judged WHERE verdict = 'accepted'
"""

LOSSLESS_SPLIT = f"""
WITH {VALIDATED_CTES} SELECT line_id, coalesce(layer, 'reject') AS layer, {FIELDS} FROM judged
"""

TRIAL_RUN_PREVIEW = f"""
WITH {VALIDATED_CTES}
SELECT line_id, layer, {FIELDS} FROM judged WHERE layer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layer ORDER BY line_id) <= if(layer = 'silver', 10, 50)
"""

RESTART_AFTER_STOP = (
    f"WITH {VALIDATED_CTES} SELECT line_id, layer FROM judged WHERE layer IS NOT NULL"
)

REJECT_EXPORT_CSV = f"""
WITH {VALIDATED_CTES}
SELECT {", ".join(f"nullif(raw.{name}, '') AS {name}" for name in names(FIELDS))}
FROM judged WHERE verdict <> 'accepted'
"""

_NUMERIC = ["row_id", *names(MEASURES)]
_TEXTUAL = [
    name for name in names(FIELDS) if name not in (*_NUMERIC, "order_date", "ship_date")
]
_RULE_SET_VERDICT_CTES = rf"""
    usable AS (
        SELECT * REPLACE (
            if(ends_with(regex, '$'), regex[:-2] || '{LINE_END}$', regex) AS regex,
            list_filter(allowed, lambda entry: entry IS NOT NULL) AS allowed,
            if(NOT isnan(low), low, '-inf'::DOUBLE) AS low,
            if(NOT isnan(high), high, 'inf'::DOUBLE) AS high)
        FROM rule_sets
        WHERE CASE kind
            WHEN 'not_null' THEN true
            WHEN 'pattern' THEN column_name IN {_TEXTUAL}
                AND try(regexp_matches('', regex)) IS NOT NULL
            WHEN 'membership' THEN column_name IN {_TEXTUAL} AND allowed IS NOT NULL
            WHEN 'range' THEN column_name IN {_NUMERIC} END),
    outcomes AS (
        SELECT line_id, rule_set, CASE
            WHEN kind = 'not_null' THEN v IS NOT NULL
            WHEN kind = 'pattern' THEN regexp_matches(v, regex)
            WHEN kind = 'membership' THEN list_contains(allowed, v)
            ELSE try_cast(v AS DOUBLE) BETWEEN low AND high END AS ok
        FROM {unpivot_sql("typed", FIELDS, "line_id")} JOIN usable USING (column_name)),
    set_verdicts AS (
        SELECT line_id, rule_set,
            CASE WHEN bool_or(NOT ok) THEN 'rejected' WHEN bool_or(ok IS NULL) THEN 'unclassified'
                ELSE 'accepted' END AS verdict,
            count(*) FILTER (NOT ok)::INT AS n_failed
        FROM outcomes GROUP BY ALL)"""

RULE_SET_VALIDATION = (
    f"WITH {VALIDATED_CTES}, {_RULE_SET_VERDICT_CTES} SELECT * FROM set_verdicts"
)

REVALIDATE_AFTER_RULE_CHANGE = f"""
WITH {VALIDATED_CTES}, {_RULE_SET_VERDICT_CTES}
SELECT line_id, judged.verdict AS old_verdict, coalesce(proposed.verdict, 'accepted') AS new_verdict
FROM judged LEFT JOIN (FROM set_verdicts WHERE rule_set = 'proposed') proposed USING (line_id)
WHERE old_verdict <> new_verdict
"""

VALIDATE_OTHER_TABLE = f"""
WITH checked AS (
    SELECT o_orderkey, o_orderdate IS NOT NULL AS a,
        regexp_full_match(o_orderpriority, '[1-5]-[A-Z]+{LINE_END}') AS b,
        o_orderstatus IN ('F', 'O', 'P') AS c, o_totalprice BETWEEN 0 AND 450000 AS d
    FROM orders)
SELECT o_orderkey,
    CASE a AND b AND c AND d WHEN true THEN 'accepted' WHEN false THEN 'rejected'
        ELSE 'unclassified' END AS verdict,
    concat_ws(',', if(NOT a, 'o_orderdate', NULL), if(NOT b, 'o_orderpriority', NULL),
        if(NOT c, 'o_orderstatus', NULL), if(NOT d, 'o_totalprice', NULL)) AS failed_rules
FROM checked
"""
