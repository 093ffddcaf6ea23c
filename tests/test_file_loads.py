"""Test loading each file into its own output folders. All keys, notices and orders are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordersift.orders import TYPED_SCHEMA
from ordersift.plans import file_loads
from ordersift.plans.landed_files import sync_landing, work_off_queue
from ordersift.queries import inputs
from ordersift.queries.loads_sql import NEWEST_FILES_BY_FOLDER
from ordersift.retries import RetryPolicy
from ordersift.sources.request_queue import request_queue
from ordersift.sources.routed_folders import RoutedFolders
from tests.awkward_tables import KEYS
from tests.builders import (
    REJECTED_OVERRIDES,
    make_csv_body,
    entry,
    make_df,
    timestamp_at_hour,
    make_order,
    payload,
    write_files,
)
from tests.comparison import (
    assert_matches_sql,
    get_query_plan,
    collect_sorted,
    snapshot_files,
)

GOOD = make_order()
BAD = make_order(**REJECTED_OVERRIDES)


@pytest.fixture
def lake(spark, tmp_path) -> RoutedFolders:
    return RoutedFolders(
        spark, f"{tmp_path}/root [1]", RetryPolicy(first_wait_seconds=0)
    )


def upload(
    lake: RoutedFolders, hour: int, orders_by_name: dict[str, list[tuple]]
) -> dict:
    """Load a version of each file uploaded at `hour` and return the load status by file name."""
    uploads, records = [], []
    for name, orders in orders_by_name.items():
        upload_id = 100 * hour + len(uploads)
        uploads.append(
            (upload_id, "lake", f"bronce/retail/{name}", timestamp_at_hour(hour))
        )
        records += [
            (1000 * upload_id + n, upload_id, *values)
            for n, values in enumerate(orders)
        ]
    versions_df = file_loads.get_upload_versions(
        make_df(lake.spark, uploads, "uploads")
    )
    results_df = file_loads.load_uploads(
        versions_df, make_df(lake.spark, records, "raw_orders"), lake
    )
    return collect_statuses(results_df, "object_key")


def collect_statuses(results_df, path_column: str) -> dict[str, str]:
    return {
        row[path_column].partition("/retail/")[2]: row.status
        for row in results_df.collect()
    }


def count_rows_by_upload(lake: RoutedFolders) -> list[tuple]:
    stored_df = lake.read("upload_id bigint", "silver", "reject")
    return collect_sorted(stored_df.groupBy("folder", "upload_id").count())


def get_local_path(lake: RoutedFolders, folder: str = "") -> Path:
    return Path(lake.root.removeprefix("file:"), folder)


def test_new_version_overwrites_only_its_own_folders(lake, set_conf):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    upload(
        lake, 1, {"a.csv": [GOOD] * 35 + [BAD], "a/b.csv": [GOOD, BAD], "c.csv": [GOOD]}
    )
    assert (
        len(list(get_local_path(lake, "lake/silver/retail/a").glob("*.parquet"))) >= 4
    )
    nested_before = snapshot_files(get_local_path(lake, "lake/silver/retail/a/b"))

    upload(lake, 2, {"a.csv": [GOOD] * 2, "c.csv": []})
    assert count_rows_by_upload(lake) == [
        ("s3://lake/reject/retail/a/b/", 101, 1),
        ("s3://lake/silver/retail/a/", 200, 2),
        ("s3://lake/silver/retail/a/b/", 101, 1),
    ]
    assert (
        snapshot_files(get_local_path(lake, "lake/silver/retail/a/b")) == nested_before
    )
    for folder, row_counts in {"silver/retail/a": [2], "reject/retail/a": [0]}.items():
        parts = get_local_path(lake, f"lake/{folder}").glob("*.parquet")
        assert [pq.read_metadata(part).num_rows for part in parts] == row_counts
    superseded_parts = get_local_path(lake, "_superseded").rglob("*.parquet")
    assert sum(pq.read_metadata(part).num_rows for part in superseded_parts) == 37


def test_duplicate_or_stale_upload_is_noop(lake):
    upload(lake, 2, {"a.csv": [GOOD]})
    before = snapshot_files(get_local_path(lake, "lake"))
    upload(lake, 2, {"a.csv": [GOOD]})
    upload(lake, 1, {"a.csv": [BAD]})
    assert snapshot_files(get_local_path(lake, "lake")) == before


def test_partially_failed_load_succeeds_on_rerun(lake):
    blocking_file = get_local_path(lake, "lake/reject")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    assert upload(lake, 1, {"a.csv": [GOOD, BAD]}) == {"a.csv": "failed"}
    assert lake.held().isEmpty() and not list(
        get_local_path(lake, "lake/silver").rglob("*.parquet")
    )

    blocking_file.unlink()
    upload(lake, 1, {"a.csv": [GOOD, BAD]})
    assert [n_rows for _, _, n_rows in count_rows_by_upload(lake)] == [1, 1]


def test_failed_overwrite_preserves_previous_version_and_does_not_block_other_files(
    lake, tmp_path
):
    upload(lake, 1, {"a.csv": [GOOD] * 3 + [BAD], "b.csv": [GOOD]})
    silver_path, reject_path = (
        get_local_path(lake, f"lake/{layer}/retail/a") for layer in ("silver", "reject")
    )
    before = snapshot_files(silver_path)
    reject_path.rename(tmp_path / "aside")
    reject_path.touch()

    new_versions = {"a.csv": [GOOD] * 60 + [BAD] * 60, "b.csv": [GOOD] * 2}
    assert upload(lake, 2, new_versions) == {"a.csv": "failed", "b.csv": "loaded"}
    assert snapshot_files(silver_path) == before
    assert collect_sorted(lake.held(), "source") == [("100",), ("201",)]
    assert collect_sorted(lake.problems(), "source", "status") == [("200", "failed")]


def test_queued_requests_succeed_or_fail_independently(spark, tmp_path):
    blocking_files = [
        tmp_path / f"lake/reject/retail/{name}" for name in ("flaky", "stuck")
    ]
    write_files(tmp_path, dict.fromkeys(blocking_files, ""))
    bodies = {
        f"{name}.csv": make_csv_body(GOOD, GOOD, BAD)
        for name in ("_good ñ", "flaky", "stuck")
    }
    write_files(
        tmp_path / "lake/bronce/retail", bodies | {"narrow.csv": "a,b", "../up.csv": ""}
    )
    retry_delays = []

    def fake_sleep(seconds: float) -> None:
        if not retry_delays:
            blocking_files[0].unlink()
        retry_delays.append(seconds)

    def enqueue_and_process(event_time: str, *names: str):
        objects = [("lake", f"bronce/retail/{name}", event_time) for name in names]
        objects = make_df(
            spark, objects, "bucket string, object_key string, event_time string"
        )
        request_queue(spark, f"{tmp_path}/queue").append(
            file_loads.filter_watched_objects(objects)
        )
        lake = RoutedFolders(spark, str(tmp_path), RetryPolicy(sleep=fake_sleep))
        return work_off_queue(f"{tmp_path}/queue", str(tmp_path), lake)

    results_df = enqueue_and_process(
        "2022-03-13T10:00:00Z", *bodies, "narrow.csv", "absent.csv", "../up.csv"
    )
    assert collect_statuses(results_df, "input_path") == {
        "_good ñ.csv": "loaded",
        "flaky.csv": "loaded",
        "stuck.csv": "failed",
        "narrow.csv": "bad_header",
        "absent.csv": "missing",
        "../up.csv": "missing",
    }
    assert retry_delays == [10, 20]
    assert set(
        collect_sorted(
            results_df.filter("status = 'loaded'"), "n_accepted", "n_rejected"
        )
    ) == {(2, 1)}

    blocking_files[1].unlink()
    rerun_statuses = collect_statuses(
        enqueue_and_process("2022-03-14T10:00:00Z", "flaky.csv", "narrow.csv"),
        "input_path",
    )
    assert rerun_statuses == {
        "stuck.csv": "loaded",
        "flaky.csv": "unchanged",
        "narrow.csv": "bad_header",
    }


@pytest.mark.parametrize(
    ("most_ids", "pushed"), [(9, "In(upload_id"), (1, "OrEqual(upload_id")]
)
def test_small_load_pushes_down_upload_id_filter(
    spark, sample_tables, lake, monkeypatch, most_ids, pushed
):
    monkeypatch.setattr(file_loads, "MOST_IDS_IN_FILTER", most_ids)
    monkeypatch.setattr(lake, "load", lambda versions, records, *_: records)
    versions_df = file_loads.get_upload_versions(
        inputs.uploads(spark, sample_tables)
    ).limit(3)
    scanned_df = file_loads.load_uploads(
        versions_df, inputs.raw_orders(spark, sample_tables), lake
    )
    assert pushed in get_query_plan(scanned_df).partition("PushedFilters")[2]


def test_load_overwrites_existing_batch_job_output(spark, lake):
    existing_df = spark.range(5).toDF("upload_id")
    existing_df.write.parquet(str(get_local_path(lake, "lake/silver/retail/a")))
    upload(lake, 1, {"a.csv": [GOOD]})
    assert count_rows_by_upload(lake) == [("s3://lake/silver/retail/a/", 100, 1)]


def test_sync_loads_new_and_modified_files(lake):
    bronze_path = get_local_path(lake, "lake/bronce/retail")
    write_files(
        bronze_path,
        {f"{name}.csv": make_csv_body(make_order(city=name)) for name in "abc"},
    )
    assert (
        collect_sorted(sync_landing(lake.root, lake, files_per_load=2), "status")
        == [("loaded",)] * 3
    )

    write_files(
        bronze_path,
        {"a.csv": make_csv_body(make_order(city="corrected")), "b.csv": "too,narrow"},
    )
    os.utime(bronze_path / "a.csv", (0, 0))
    rejected = {"b.csv": "bad_header"}
    assert (
        collect_statuses(sync_landing(lake.root, lake), "path")
        == {"a.csv": "loaded"} | rejected
    )
    assert collect_statuses(sync_landing(lake.root, lake), "path") == rejected
    assert collect_sorted(lake.read("city string", "silver"), "city") == [
        ("b",),
        ("c",),
        ("corrected",),
    ]


def test_malicious_object_keys_cannot_escape_lake_root(lake, tmp_path):
    upload(lake, 1, {key.removeprefix("bronce/retail/"): [GOOD] for key in KEYS})
    layers = {
        path.relative_to(get_local_path(lake)).parts[:2]
        for path in tmp_path.rglob("*.parquet")
    }
    assert layers == {("lake", "silver"), ("lake", "reject"), ("_ledger", "loads")}


def test_failed_run_preserves_existing_output(spark, lake):
    key = "bronce/retail/a.csv"
    versions = [
        (1, "lake", key, timestamp_at_hour(1), make_csv_body(GOOD)),
        (2, "lake", key, timestamp_at_hour(3), "a;b\n"),
    ]
    files_df = make_df(spark, versions, "order_files")
    for hour, status in [(0, "missing"), (2, "loaded"), (4, "bad_header")]:
        notices_df = make_df(
            spark,
            [(hour, timestamp_at_hour(hour), payload(entry(key)))],
            "arrival_notices",
        )
        results_df = file_loads.load_announced_files(notices_df, files_df, lake)
        assert collect_sorted(results_df, "status") == [(status,)]
    assert collect_sorted(lake.read("quantity int", "silver")) == [
        ("s3://lake/silver/retail/a/", 2)
    ]


@pytest.mark.parametrize("by_ledger", [True, False])
def test_notice_load_with_backfill_is_complete_and_idempotent(
    spark, awkward_tables, lake, by_ledger
):
    files_df = inputs.order_files(spark, awkward_tables)
    notices_df = inputs.arrival_notices(spark, awkward_tables)
    file_loads.load_announced_files(notices_df, files_df, lake)
    assert not file_loads.backfill(
        files_df, lake, None if by_ledger else notices_df
    ).isEmpty()
    stored_df = lake.read(TYPED_SCHEMA, "silver", "reject")
    assert_matches_sql(stored_df, NEWEST_FILES_BY_FOLDER, awkward_tables)

    before = snapshot_files(get_local_path(lake, "lake"))
    file_loads.load_announced_files(notices_df, files_df, lake)
    assert file_loads.backfill(files_df, lake).isEmpty()
    assert snapshot_files(get_local_path(lake, "lake")) == before


def test_consolidation_overwrites_target_without_modifying_source(lake, tmp_path):
    target = tmp_path / "by-month"
    (target / "order_month=1999-01").mkdir(parents=True)
    upload(
        lake,
        1,
        {"a.csv": [GOOD, GOOD, BAD], "a/b.csv": [make_order(order_date="12/1/2023")]},
    )
    before = snapshot_files(get_local_path(lake))

    assert file_loads.consolidate_silver(lake, TYPED_SCHEMA, str(target)).count() == 3
    partitions = sorted(folder.name for folder in target.glob("order_month=*"))
    assert partitions == ["order_month=2022-03", "order_month=2023-12"]
    assert snapshot_files(get_local_path(lake)) == before
