"""DuckDB reference SQL for the `files` queries. Queries on corrupt bytes have no SQL equivalent."""

from ordersift.queries.common_sql import (
    FIELDS,
    NUMBER,
    PARSED_FILES_CTES,
    is_signed_number,
    names,
)

CSV_HEADER_CHECK = f"""
WITH {PARSED_FILES_CTES},
    compared AS (
        SELECT file_id, len(header)::INT AS header_fields, list_filter(
            [translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz__')
                FOR h IN header],
            lambda h, i: h <> {names(FIELDS)}[i]) AS renamed
        FROM headers)
SELECT file_id, header_fields, header_fields = 21 AS is_loadable,
    if(is_loadable, len(renamed), NULL)::INT AS n_renamed,
    if(is_loadable, len([h FOR h IN renamed IF list_contains({names(FIELDS)}, h)]), NULL)::INT
        AS n_misplaced
FROM compared
"""

CSV_RECORD_SHAPES = f"""
WITH {PARSED_FILES_CTES}
SELECT file_id, count(vals) AS n_records, count(*) FILTER (len(vals) < 21) AS n_short,
    count(*) FILTER (len(vals) > 21) AS n_long,
    coalesce(sum(len([v FOR v IN vals[22:] IF v <> ''])), 0)::BIGINT AS n_values_cut,
    count(*) FILTER (contains(array_to_string(vals, ''), chr(10))) AS n_multiline
FROM headers LEFT JOIN (FROM parsed WHERE record_no > 1) USING (file_id)
WHERE len(header) = 21 GROUP BY ALL
"""

CSV_INFER_TYPES = f"""
WITH {PARSED_FILES_CTES},
    cells AS (
        SELECT file_id, field_no, nullif(header[field_no], '') AS header_name, record_no,
            vals[field_no] AS v, record_no IS NOT NULL AND coalesce(v, '') IN (
                '', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan') AS is_missing
        FROM (SELECT *, generate_subscripts(header, 1)::INT AS field_no FROM headers)
        LEFT JOIN (FROM parsed WHERE record_no > 1) USING (file_id))
SELECT file_id, field_no, header_name,
    CASE
        WHEN count(record_no) = 0 THEN 'string'
        WHEN bool_and(NOT is_missing AND {is_signed_number("v", "[0-9]+")}
            AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_missing OR {is_signed_number("v", NUMBER + "|(?i:inf|infinity)")}) THEN 'double'
        WHEN bool_and(NOT is_missing AND lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (is_missing) AS n_missing
FROM cells GROUP BY 1, 2, 3
"""
