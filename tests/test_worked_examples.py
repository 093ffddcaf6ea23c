"""Test queries on ties, nulls and edge cases against hand-computed results. Data is synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from ordersift.queries import exploration, files, loads, quality
from tests.awkward_tables import BOM
from tests.builders import (
    VALID_ORDER,
    HEADER,
    REJECTED_OVERRIDES,
    add_to_table,
    make_csv_body,
    entry,
    timestamp_at_hour,
    make_order,
    payload,
)
from tests.comparison import assert_same_rows, collect_sorted


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the given rows to tables and runs a query on them."""

    def run_query(query, **tables) -> DataFrame:
        for table_name, rows in tables.items():
            add_to_table(tmp_path, table_name, rows)
        return query(spark, str(tmp_path))

    return run_query


def make_sheet_rows(**columns: list) -> list[tuple]:
    """Build sheet rows numbered in input order, in descending `row_no`; other columns are null."""
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [(row_no, *map(row.get, VALID_ORDER)) for row_no, row in enumerate(rows)][
        ::-1
    ]


def make_stored_file_rows(*bodies: str) -> list[tuple]:
    return [
        (file_id, "lake", "a.csv", timestamp_at_hour(0), body)
        for file_id, body in enumerate(bodies)
    ]


def records(*uploads: list[tuple]) -> list[tuple]:
    rows = [
        (upload_id, *values)
        for upload_id, orders in enumerate(uploads)
        for values in orders
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def make_notification_rows(*payloads: str) -> list[tuple]:
    return [
        (notice_id, timestamp_at_hour(0), text)
        for notice_id, text in enumerate(payloads)
    ]


def test_top_categories_rank_ties_by_code_point_and_count_blanks_but_not_nulls(ask):
    cities = [
        None,
        None,
        None,
        "z",
        "z",
        "é",
        "a",
        "B",
        "",
        " ",
        "a ",
        "c",
        "d",
        "e",
        "f",
    ]
    top_df = ask(exploration.top_categories, order_sheet=make_sheet_rows(city=cities))
    ranked_ties = enumerate(["", " ", "B", "a", "a ", "c", "d", "e", "f"], start=2)
    assert_same_rows(
        top_df.collect(), [("city", 1, "z", 2), *(("city", *r, 1) for r in ranked_ties)]
    )


def test_category_survey_includes_null_in_first_values_and_orders_least_frequent_by_rank(
    ask,
):
    cities = ["g", None, "b", "b", "f", None, "a", "e", "d", "c", "g", "g"]
    survey_rows = ask(
        exploration.category_survey, order_sheet=make_sheet_rows(city=cities)
    ).collect()

    def get_section(column: str, section: str) -> list[tuple]:
        return [row[3:] for row in sorted(survey_rows) if row[:2] == (column, section)]

    assert get_section("city", "distinct") == [(None, 7)]
    assert get_section("city", "first") == [
        ("g", 3),
        (None, 2),
        ("b", 2),
        *((c, 1) for c in "faedc"),
    ]
    assert get_section("city", "most") == [
        ("g", 3),
        ("b", 2),
        ("a", 1),
        ("c", 1),
        ("d", 1),
    ]
    assert get_section("city", "least") == [(city, 1) for city in "acdef"]
    assert (
        get_section("state", "distinct") == [(None, 0)]
        and get_section("state", "most") == []
    )


def test_routing_strips_every_csv_extension_and_replaces_only_first_layer_prefix(ask):
    keys = ["bronce/retail/a.csv.b.csv", "bronce/retail/d.csv/bronce/x+%41.csv"]
    notifications = make_notification_rows(
        *(payload(entry(key), entry("bronce/retail/second.csv")) for key in keys)
    )
    runs_df = ask(loads.route_notices, arrival_notices=notifications)
    assert collect_sorted(runs_df, "output_path", "reject_path") == [
        ("s3://lake/silver/retail/a.b/", "s3://lake/reject/retail/a.b/"),
        tuple(
            f"s3://lake/{layer}/retail/d.csv/bronce/x+%41/"
            for layer in ("silver", "reject")
        ),
    ]


def test_routing_allows_duplicate_json_keys_but_requires_single_valid_json_value(ask):
    s3_record = entry("bronce/retail/a.csv")
    valid_json = payload(s3_record)
    routed_payloads = [
        f" {valid_json}\n",
        '{"x": 1, "x": 2, ' + valid_json[1:],
        '{"Records": [], ' + valid_json[1:],
        valid_json.replace('"key"', '"key": "bronce/retail/earlier.csv", "key"'),
        payload(s3_record, 7, None, {"s3": "text"}),
    ]
    ignored_payloads = [
        f'{valid_json},"end"',
        f'{valid_json},"end"]',
        f"{valid_json}]",
        valid_json * 2,
        valid_json[:-1],
        f"[{valid_json}]",
    ]
    ignored_payloads += [
        valid_json.replace('"', "'"),
        json.dumps(valid_json),
        payload(json.dumps(s3_record)),
    ]
    runs_df = ask(
        loads.route_notices,
        arrival_notices=make_notification_rows(*routed_payloads, *ignored_payloads),
    )
    expected = [
        (notice_id, "s3://lake/bronce/retail/a.csv")
        for notice_id in range(len(routed_payloads))
    ]
    assert collect_sorted(runs_df, "notice_id", "input_path") == expected


def test_headers_are_compared_by_position_after_normalising(ask):
    unnormalised_header = BOM + HEADER.title().replace("_", " ").replace(
        "Sub C", "Sub-C"
    )
    mismatched_header = HEADER.replace("city,state", "state,city").replace(
        "profit", '"gain, net"'
    )
    file_rows = make_stored_file_rows(
        unnormalised_header, mismatched_header, "," * 20, HEADER + ",", "\r\n"
    )
    assert collect_sorted(ask(files.csv_header_check, order_files=file_rows)) == [
        (0, 21, True, 0, 0),
        (1, 21, True, 3, 2),
        (2, 21, True, 21, 0),
        (3, 22, False, None, None),
        (4, 0, False, None, None),
    ]


def test_record_with_trailing_comma_counts_as_long_but_not_truncated(ask):
    edge_case_records = (
        make_order(city="two\nlines"),
        ("short",),
        (),
        make_order() + (None,),
        make_order() + ("x", None, "y"),
    )
    file_rows = make_stored_file_rows(
        make_csv_body(make_order(), *edge_case_records), HEADER, "a,b\n1,2,3"
    )
    shapes_df = ask(files.csv_record_shapes, order_files=file_rows)
    assert collect_sorted(shapes_df) == [(0, 5, 1, 2, 2, 1), (1, 0, 0, 0, 0, 0)]


def test_missing_values_and_overflow_widen_inferred_types(ask):
    body = f"a,b,c,d,,f,g\n +1 ,1,{2**63},TRUE,true,-Inf\n2,NA,1,false,,1e3"
    assert collect_sorted(
        ask(files.csv_infer_types, order_files=make_stored_file_rows(body, "only"))
    ) == [
        (0, 1, "a", "bigint", 0),
        (0, 2, "b", "double", 1),
        (0, 3, "c", "double", 0),
        (0, 4, "d", "boolean", 0),
        (0, 5, None, "string", 1),
        (0, 6, "f", "double", 0),
        (0, 7, "g", "double", 2),
        (1, 1, "only", "string", 0),
    ]


def test_folders_conflict_on_shared_stem_or_nesting_but_not_on_reupload_or_across_buckets(
    ask,
):
    file_names = [
        "a.csv.csv",
        "a.csv",
        "b.csv",
        "b/c.csv",
        "b/c/d.csv",
        "bb.csv",
        "e.csv",
        "e.csv",
    ]
    uploads = [
        (i, "lake", f"bronce/retail/{name}", timestamp_at_hour(i))
        for i, name in enumerate(file_names)
    ]
    uploads.append((99, "other", "bronce/retail/e.csv", timestamp_at_hour(0)))
    assert collect_sorted(ask(loads.output_folder_conflicts, uploads=uploads)) == [
        ("s3://lake/silver/retail/a/", 2, "bronce/retail/a.csv", 0),
        ("s3://lake/silver/retail/b/", 1, "bronce/retail/b.csv", 2),
        ("s3://lake/silver/retail/b/c/", 1, "bronce/retail/b/c.csv", 1),
    ]


def test_reuploads_are_compared_as_multisets_in_timestamp_and_id_order(ask):
    valid_order = make_order()
    null_segment_order = make_order(segment=None)
    rejected_order = make_order(**REJECTED_OVERRIDES)
    uploads = [
        (upload_id, "lake", "x", timestamp_at_hour(hour))
        for upload_id, hour in enumerate([2, 1, 2])
    ]
    raw_orders = records(
        [valid_order, null_segment_order, rejected_order, rejected_order],
        [valid_order, valid_order, valid_order, null_segment_order],
        [],
    )
    changes_df = ask(quality.reupload_changes, uploads=uploads, raw_orders=raw_orders)
    assert collect_sorted(changes_df) == [(0, 1, 2, 2, 2, 4, 2), (2, 0, 0, 0, 4, 2, 0)]


def test_order_conflicts_ignore_nulls_and_rejects_and_break_ties_by_smallest_value(ask):
    orders = [
        make_order(),
        make_order(segment=None, postal_code="00001"),
        make_order(segment="X", **REJECTED_OVERRIDES),
    ]
    assert collect_sorted(
        ask(quality.contradicting_orders, raw_orders=records(orders))
    ) == [("order_id", "QA-2022-100200", "postal_code", 2, "00001", 2, 1)]


def test_arrival_lag_is_measured_in_calendar_months_for_accepted_records(ask):
    upload_times = [
        datetime(2022, 3, 31, 23, 59),
        datetime(2022, 4, 1),
        datetime(2023, 1, 1),
    ]
    uploads = [
        (i, "lake", f"bronce/retail/{i}.csv", ts) for i, ts in enumerate(upload_times)
    ]
    raw_orders = records(
        [make_order(), make_order()],
        [make_order(), make_order(**REJECTED_OVERRIDES)],
        [make_order()],
    )
    late_orders_df = ask(
        quality.late_arriving_orders, uploads=uploads, raw_orders=raw_orders
    )
    expected = [
        ("2022-03", 0, 2, 201.0),
        ("2022-03", 1, 1, 100.5),
        ("2022-03", 10, 1, 100.5),
    ]
    assert collect_sorted(late_orders_df) == expected


def test_scatter_grid_spans_finite_points_and_last_bin_includes_upper_bound(ask):
    sales = [0.0, 2.0, 1.9, 100.0, 100.0, 900.0, float("nan")]
    profit = [5.0, 5.0, 5.0, 5.0, 5.0, float("inf"), 5.0]
    grid_df = ask(
        exploration.scatter_density,
        order_sheet=make_sheet_rows(sales=sales, profit=profit),
    )
    assert collect_sorted(grid_df) == [
        ("sales", 0, 25, 2),
        ("sales", 1, 25, 1),
        ("sales", 49, 25, 2),
    ]


def test_index_grid_spans_only_rows_with_non_null_values(ask):
    grid_df = ask(
        exploration.index_density,
        order_sheet=make_sheet_rows(sales=[None, 50.0, 1.0, 0.0, None]),
    )
    assert collect_sorted(grid_df) == [
        ("sales", 0, 49, 1),
        ("sales", 25, 1, 1),
        ("sales", 49, 0, 1),
    ]
