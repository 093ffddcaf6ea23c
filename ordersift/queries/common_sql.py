"""DuckDB SQL fragments shared by several queries.

The SQL favors readability over speed and is independent of the Spark code: rules and field lists
are deliberately duplicated, so that a bug on either side shows up as a result mismatch.
"""

FIELDS = """row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, postal_code, region, product_id, category, sub_category, product_name,
    sales, quantity, discount, profit"""
MEASURES = "sales, quantity, discount, profit"
SHEET_NUMERIC_COLUMNS = (
    "row_id, postal_code, sales, quantity, discount, profit, fx_rate, rebate"
)
SHEET_STRING_COLUMNS = """order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, state, region, product_id, category, sub_category, product_name"""

_WHITESPACE = r"[ \t\n\x0B\f\r]*"
LINE_END = r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?"
NUMBER = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def names(columns: str) -> list[str]:
    return [name.strip() for name in columns.split(",")]


def unpivot_sql(
    table: str, columns: str, id_columns: str = "", type_name: str = "VARCHAR"
) -> str:
    """Build a subquery that unpivots `columns` into (`column_name`, `v`) rows."""
    selects = (
        f"SELECT '{name}' AS column_name, {name}::{type_name} AS v, {id_columns} FROM {table}"
        for name in names(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def column_names_sql(columns: str) -> str:
    """Build a subquery with one `column_name` row per column."""
    return f"(SELECT unnest({names(columns)}) AS column_name)"


def is_signed_number(expr: str, number_pattern: str) -> str:
    return f"regexp_full_match({expr}, '{_WHITESPACE}[+-]?({number_pattern}){_WHITESPACE}')"


def format_mask_sql(expr: str) -> str:
    for char_range, mask_char in (("A-Z", "A"), ("a-z", "a"), ("0-9", "9")):
        expr = f"regexp_replace({expr}, '[{char_range}]', '{mask_char}', 'g')"
    return expr


def snapped(figure: str) -> str:
    return f"CASE WHEN abs({figure}) <= 1e-9 THEN 0 ELSE {figure} END"


def rounded(figure: str) -> str:
    return f"(round_even(({figure}) * 100, 0) / 100 + 0)"


def statistics_sql(stat_names: str, postprocess=snapped) -> str:
    """Build aggregate expressions for the named statistics over the finite values of `v`."""
    v = "CASE WHEN isfinite(v) THEN v END"

    def guard_statistic(min_count: int, figure: str) -> str:
        return f"CASE WHEN count({v}) >= {min_count} THEN if(min({v}) = max({v}), 0, {figure}) END"

    # DuckDB uses raw power sums, so mean-center the values first for numerical stability.
    centered = f"list_transform([(list({v}), avg({v}))], lambda g: [x - g[2] FOR x IN g[1]])[1]"
    statistics = {
        "mean": f"if(min({v}) = max({v}), min({v}), avg({v}))",
        "median": f"(quantile_disc({v}, 0.5) - quantile_disc(-{v}, 0.5)) / 2",
        "minimum": f"min({v})",
        "maximum": f"max({v})",
        "std_dev": guard_statistic(2, f"stddev_samp({v})"),
        "skewness": guard_statistic(3, f"list_skewness({centered})"),
        "kurtosis": guard_statistic(4, f"list_kurtosis({centered})"),
    }
    return ", ".join(
        f"{postprocess(statistics[name])} AS {name}" for name in names(stat_names)
    )


def _cast_int(expr: str) -> str:
    integer_part = (
        rf"regexp_replace({expr}, '(?s)^{_WHITESPACE}([+-]?)([0-9]*).*', '\10\2')"
    )
    is_number = is_signed_number(expr, r"[0-9]+|[0-9]*\.[0-9]*")
    return f"CASE WHEN {is_number} THEN try_cast({integer_part} AS INTEGER) END"


def _cast_double(expr: str) -> str:
    numeric_part = f"regexp_extract({expr}, '[+-]?{NUMBER}')"
    return f"""CASE
        WHEN {is_signed_number(expr, NUMBER + "[dDfF]?")} THEN try_cast({numeric_part} AS DOUBLE)
        WHEN {is_signed_number(expr, "(?i)nan")} THEN 'nan'::DOUBLE
        WHEN {is_signed_number(expr, "(?i)inf|infinity")} THEN if('-' IN {expr}, '-inf', 'inf')::DOUBLE
    END"""


def _cast_date(expr: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            AND {expr} NOT LIKE '%/0000'
        THEN try_strptime({expr}, '%m/%d/%Y')::DATE
    END"""


def _matches_pattern(column: str, regex: str) -> str:
    return f"regexp_full_match({column}, '{regex}{LINE_END}')"


_REQUIRED = "order_date, ship_date, customer_name, country, city, state, sub_category, postal_code"
RULES = [
    ("order_id", "pattern", _matches_pattern("order_id", "[A-Z]{2}-[0-9]{4}-[0-9]{6}")),
    ("customer_id", "pattern", _matches_pattern("customer_id", "[A-Za-z]{2}-[0-9]{5}")),
    (
        "product_id",
        "pattern",
        _matches_pattern("product_id", "[A-Z]{2,3}-[A-Z]{2,3}-[0-9]{8}"),
    ),
    *((name, "not_null", f"{name} IS NOT NULL") for name in names(_REQUIRED)),
    (
        "ship_mode",
        "membership",
        "ship_mode IN ('Second Class', 'Standard Class', 'First Class', 'Same Day')",
    ),
    ("region", "membership", "region IN ('South', 'West', 'Central', 'East')"),
    (
        "category",
        "membership",
        "category IN ('Furniture', 'Office Supplies', 'Technology')",
    ),
    ("sales", "range", "sales BETWEEN 0 AND 5000"),
    ("quantity", "range", "quantity BETWEEN 1 AND 20"),
    ("discount", "range", "discount BETWEEN 0 AND 0.9e0"),
    ("profit", "range", "profit BETWEEN -2000 AND 2000"),
]

VERDICT_COUNTS = """count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict = 'rejected') AS n_rejected,
    count(*) FILTER (verdict = 'unclassified') AS n_unclassified"""


def judged(source: str) -> str:
    """Build the `typed` and `judged` CTEs, which cast and validate raw string records.

    `raw` is the untyped row and `checks` lists each rule's result. `failed` and `undecided` list
    the rules that evaluated to false and NULL, respectively.
    """
    checks = ", ".join(
        f"{{rule: '{name}', ok: {predicate}, written: raw.{name}}}"
        for name, _, predicate in RULES
    )
    return f"""
    typed AS MATERIALIZED (
        SELECT r AS raw, r.* REPLACE (
            {_cast_int("r.row_id")} AS row_id, {_cast_int("r.quantity")} AS quantity,
            {_cast_date("r.order_date")} AS order_date, {_cast_date("r.ship_date")} AS ship_date,
            {_cast_double("r.sales")} AS sales, {_cast_double("r.discount")} AS discount,
            {_cast_double("r.profit")} AS profit)
        FROM {source} r),
    judged AS (
        SELECT *,
            list_sort([c.rule FOR c IN checks IF NOT c.ok]) AS failed,
            list_sort([c.rule FOR c IN checks IF c.ok IS NULL]) AS undecided,
            CASE WHEN len(failed) > 0 THEN 'rejected' WHEN len(undecided) > 0 THEN 'unclassified'
                ELSE 'accepted' END AS verdict,
            CASE verdict WHEN 'accepted' THEN 'silver' WHEN 'rejected' THEN 'reject' END AS layer
        FROM (SELECT *, [{checks}] AS checks FROM typed))"""


VALIDATED_CTES = judged("raw_orders")
ACCEPTED_CTES = (
    f"{VALIDATED_CTES}, accepted AS (SELECT * FROM judged WHERE verdict = 'accepted')"
)


def join_rule_names(rules: str) -> str:
    return f"coalesce(array_to_string({rules}, ','), '')"


def route_objects_sql(objects: str) -> str:
    """Build a subquery of the monitored CSV objects with their input, output and reject paths."""
    relative_path = """regexp_extract(object_key, '(?s)^bronce/(.*/)', 1)
        || replace(split_part(object_key, '/', -1), '.csv', '') || '/'"""
    return f"""(
        SELECT *, 's3://' || bucket || '/' || object_key AS input_path,
            's3://' || bucket || '/silver/' || {relative_path} AS output_path,
            's3://' || bucket || '/reject/' || {relative_path} AS reject_path
        FROM {objects}
        WHERE starts_with(object_key, 'bronce/retail/') AND ends_with(object_key, '.csv'))"""


_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_BY_POSITION = ", ".join(
    f"nullif(vals[{i}], '') AS {field}" for i, field in enumerate(names(FIELDS), 1)
)

# `parsed` holds every record in `order_files`, `headers` holds each file's header row, and
# `file_records` holds the data rows of files with a 21-field header.
PARSED_FILES_CTES = rf"""
    split AS (
        SELECT file_id, list_filter(
            regexp_extract_all(
                regexp_replace(body, '^\x{{FEFF}}', '') || chr(10),
                '({_CSV_FIELD}(?:,{_CSV_FIELD})*)\r?\n', 1),
            lambda record: record <> '') AS records
        FROM order_files),
    parsed AS (
        SELECT file_id, record_no, [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(record || ',', '({_CSV_FIELD}),', 1)] AS vals
        FROM (
            SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
            FROM split)),
    headers AS (
        SELECT file_id, coalesce(vals, []) AS header
        FROM order_files LEFT JOIN (FROM parsed WHERE record_no = 1) USING (file_id)),
    file_records AS (
        SELECT file_id, {_BY_POSITION}
        FROM parsed JOIN headers USING (file_id) WHERE len(header) = 21 AND record_no > 1)"""

NOTICE_ENTRIES_CTE = """
    entries AS (
        SELECT notice_id, sent_at, entry_no, entry ->> '$.eventName' AS event_name,
            entry ->> '$.eventTime' AS event_time, entry ->> '$.s3.bucket.name' AS bucket,
            entry ->> '$.s3.object.key' AS object_key
        FROM (
            SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
            FROM (
                SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.Records[*]') items
                FROM arrival_notices))
        WHERE starts_with(event_name, 'ObjectCreated:') AND bucket IS NOT NULL)"""
