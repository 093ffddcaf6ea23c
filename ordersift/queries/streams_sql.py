"""DuckDB reference SQL for the final results of the queries in `streams`."""

from ordersift.queries.common_sql import (
    FIELDS,
    VALIDATED_CTES,
    NOTICE_ENTRIES_CTE,
    SHEET_NUMERIC_COLUMNS,
    VERDICT_COUNTS,
    statistics_sql,
    route_objects_sql,
    unpivot_sql,
)

STREAM_VALIDATE_ORDERS = f"""
WITH {VALIDATED_CTES} SELECT line_id, layer, {FIELDS} FROM judged WHERE layer IS NOT NULL
"""

STREAM_DAILY_QUALITY = f"""
WITH {VALIDATED_CTES}
SELECT coalesce(order_date::VARCHAR, 'unknown') AS order_day, {VERDICT_COUNTS},
    n_accepted / count(*) AS accepted_share
FROM judged GROUP BY order_day
"""

_CATALOG_COLUMNS = (
    "ship_mode, segment, country, city, state, region, category, sub_category"
)
STREAM_VALUE_CATALOG = f"""
SELECT column_name, v AS field_value, count(*) AS n_rows, min(line_id) AS first_line_id,
    arg_min(upload_id, line_id) AS first_upload_id
FROM {unpivot_sql("raw_orders", _CATALOG_COLUMNS, "line_id, upload_id")} WHERE v IS NOT NULL GROUP BY ALL
"""

STREAM_COLUMN_PROFILE = f"""
SELECT column_name, count(*) FILTER (NOT isnan(v)) AS n_present, count(*) - n_present AS n_missing,
    {statistics_sql("mean, minimum, maximum, std_dev, skewness, kurtosis")}
FROM {unpivot_sql("order_sheet", SHEET_NUMERIC_COLUMNS, "", "DOUBLE")} GROUP BY column_name
"""

STREAM_NOTICE_DEDUP = f"""
WITH {NOTICE_ENTRIES_CTE},
    decoded AS (
        SELECT bucket, event_time, try(url_decode(replace(object_key, '+', ' '))) AS object_key
        FROM entries
        WHERE event_time IS NOT NULL AND regexp_full_match(object_key, '([^%]|%[0-9A-Fa-f]{{2}})*'))
SELECT DISTINCT input_path, event_time, output_path, reject_path FROM {route_objects_sql("decoded")}
"""
