"""DuckDB reference SQL for the `loads` queries."""

from ordersift.queries.common_sql import (
    ACCEPTED_CTES,
    FIELDS,
    VALIDATED_CTES,
    NOTICE_ENTRIES_CTE,
    PARSED_FILES_CTES,
    VERDICT_COUNTS,
    judged,
    route_objects_sql,
)

_TRIGGERED = route_objects_sql("(FROM entries WHERE entry_no = 1)")

ROUTE_NOTICES = f"""
WITH {NOTICE_ENTRIES_CTE} SELECT notice_id, input_path, output_path, reject_path FROM {_TRIGGERED}
"""

OUTPUT_FOLDER_CONFLICTS = f"""
WITH folders AS (
    SELECT output_path, count(DISTINCT object_key) AS n_keys, min(object_key) AS first_key
    FROM {route_objects_sql("uploads")} GROUP BY ALL)
SELECT * FROM (
    SELECT *, (SELECT count(*) - 1 FROM folders i WHERE starts_with(i.output_path, o.output_path))
        AS n_nested
    FROM folders o)
WHERE n_keys > 1 OR n_nested > 0
"""

# `wanted` holds the latest loadable file for each output path.
VALIDATED_FILES_CTES = f"""{PARSED_FILES_CTES}, {judged("file_records")},
    wanted AS (
        SELECT file_id, output_path, reject_path
        FROM {route_objects_sql("order_files")} JOIN headers USING (file_id) WHERE len(header) = 21
        QUALIFY row_number() OVER (
            PARTITION BY output_path ORDER BY uploaded_at DESC, file_id DESC) = 1)"""

NEWEST_FILES_BY_FOLDER = f"""
WITH {VALIDATED_FILES_CTES}
SELECT if(layer = 'silver', output_path, reject_path) AS folder, {FIELDS}
FROM judged JOIN wanted USING (file_id) WHERE layer IS NOT NULL
"""

_RUNS_CTES = f"""{VALIDATED_FILES_CTES}, {NOTICE_ENTRIES_CTE},
    counts AS (
        SELECT file_id, {VERDICT_COUNTS}
        FROM headers LEFT JOIN judged USING (file_id) WHERE len(header) = 21 GROUP BY ALL),
    resolved AS (
        SELECT notice_id, sent_at, output_path, file_id
        FROM {_TRIGGERED} t LEFT JOIN order_files f
            ON f.bucket = t.bucket AND f.object_key = t.object_key AND uploaded_at <= sent_at
        QUALIFY row_number() OVER (
            PARTITION BY notice_id ORDER BY uploaded_at DESC, file_id DESC) = 1),
    runs AS (
        SELECT *,
            CASE WHEN file_id IS NULL THEN 'missing' WHEN n_accepted IS NULL THEN 'bad_header'
                ELSE 'loaded' END AS status,
            status = 'loaded' AND row_number() OVER (PARTITION BY output_path, n_accepted IS NULL
                ORDER BY sent_at DESC, notice_id DESC) = 1 AS is_current
        FROM resolved LEFT JOIN counts USING (file_id))"""

NOTICE_TRIGGERED_LOAD = f"""
WITH {_RUNS_CTES} SELECT notice_id, file_id, status, n_accepted, n_rejected, is_current FROM runs
"""

MISSED_FILES_BACKFILL = f"""
WITH {_RUNS_CTES}, held AS (SELECT output_path, file_id AS held_file_id FROM runs WHERE is_current)
SELECT output_path, file_id, held_file_id, n_accepted, n_rejected
FROM wanted JOIN counts USING (file_id) LEFT JOIN held USING (output_path)
WHERE file_id IS DISTINCT FROM held_file_id
"""

_STORED_CTES = f"""{VALIDATED_CTES},
    newest AS (
        FROM {route_objects_sql("uploads")} QUALIFY row_number() OVER (
            PARTITION BY output_path ORDER BY uploaded_at DESC, upload_id DESC) = 1),
    stored AS (
        SELECT *, if(layer = 'silver', output_path, reject_path) AS folder
        FROM judged JOIN newest USING (upload_id) WHERE layer IS NOT NULL)"""

REUPLOAD_OVERWRITE = (
    f"WITH {_STORED_CTES} SELECT line_id, upload_id, folder FROM stored"
)

SILVER_CONSOLIDATION = f"""
WITH {_STORED_CTES}
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS n_rows,
    count(DISTINCT folder) AS n_folders, sum(sales) AS sales_total
FROM stored WHERE layer = 'silver' GROUP BY ALL
"""

_MONTH = "strftime(order_date, '%Y-%m') AS order_month"
_SALES, _PROFIT = (
    f"sum(a.{name}::DECIMAL(18, 6))::DOUBLE" for name in ("sales", "profit")
)
_SALES_AGGREGATES = f"""count(*) AS n_lines, count(*) FILTER (a.profit < 0) AS n_loss_lines,
    sum(quantity)::BIGINT AS units, {_SALES} AS sales, {_PROFIT} AS profit,
    {_PROFIT} / nullif({_SALES}, 0) AS margin"""

SILVER_TO_GOLD = f"""
WITH {ACCEPTED_CTES}
SELECT {_MONTH}, region, category, sub_category, {_SALES_AGGREGATES} FROM accepted a GROUP BY ALL
"""

GOLD_PRODUCT_PERFORMANCE = f"""
WITH {ACCEPTED_CTES}
SELECT product_id, {_SALES_AGGREGATES}, avg(discount) AS mean_discount FROM accepted a GROUP BY ALL
"""

GOLD_CUSTOMER_VALUE = f"""
WITH {ACCEPTED_CTES}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_id) AS n_orders, {_SALES_AGGREGATES}
FROM accepted a GROUP BY ALL
"""

GOLD_SHIPPING_TIMES = f"""
WITH {ACCEPTED_CTES}
SELECT {_MONTH}, ship_mode, count(*) AS n_lines,
    count(*) FILTER (waited < 0) AS n_shipped_before_order,
    avg(waited) FILTER (waited >= 0) AS mean_days,
    (max(waited) FILTER (waited >= 0))::INT AS most_days
FROM (SELECT *, ship_date - order_date AS waited FROM accepted) GROUP BY ALL
"""
