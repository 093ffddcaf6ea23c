"""Test that small-file loads avoid a staging folder or task per file. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from ordersift.orders import TYPED_SCHEMA
from ordersift.plans import file_loads
from ordersift.plans.landed_files import sync_landing, work_off_queue
from ordersift.retries import RetryPolicy
from ordersift.sources import listing, routed_folders
from ordersift.sources.listing import list_files
from ordersift.sources.request_queue import request_queue
from ordersift.sources.routed_folders import RoutedFolders
from tests.builders import (
    make_csv_body,
    entry,
    make_df,
    timestamp_at_hour,
    make_order,
    payload,
    write_files,
)
from tests.comparison import collect_sorted
from tests.test_file_loads import (
    BAD,
    GOOD,
    count_rows_by_upload,
    get_local_path,
    upload,
)


@pytest.fixture
def lake(spark, tmp_path) -> RoutedFolders:
    return RoutedFolders(spark, f"{tmp_path}/root", RetryPolicy(first_wait_seconds=0))


@pytest.fixture
def names(spark) -> list[str]:
    return [f"{n}.csv" for n in range(40 + 4 * spark.sparkContext.defaultParallelism)]


@pytest.fixture
def staged_folders(lake, monkeypatch) -> set:
    """Capture the staging folders that exist just before a load publishes its files."""
    seen = set()
    original_run_rows = RetryPolicy.run_rows

    def spy_run_rows(policy, attempt, work):
        seen.update(
            path
            for path in get_local_path(lake, "_staging").rglob("*")
            if path.is_dir()
        )
        return original_run_rows(policy, attempt, work)

    monkeypatch.setattr(RetryPolicy, "run_rows", spy_run_rows)
    return seen


def test_uploads_use_one_staging_folder_per_task(lake, names, staged_folders):
    assert upload(lake, 1, dict.fromkeys(names, [GOOD, BAD])) == dict.fromkeys(
        names, "loaded"
    )
    assert 0 < len(staged_folders) < len(names) / 2
    assert [n_rows for _, _, n_rows in count_rows_by_upload(lake)] == [1] * 2 * len(
        names
    )


def test_publish_is_idempotent(lake, monkeypatch):
    upload(lake, 1, {"a.csv": [GOOD, BAD]})
    original_publish = routed_folders._publish
    monkeypatch.setattr(
        routed_folders,
        "_publish",
        lambda *args: original_publish(*args) and original_publish(*args),
    )
    assert upload(lake, 2, {"a.csv": [GOOD] * 2}) == {"a.csv": "loaded"}
    assert count_rows_by_upload(lake) == [("s3://lake/silver/retail/a/", 200, 2)]


def test_deeply_nested_wide_folder_is_listed_in_parallel(spark, tmp_path, names):
    paths = [f"a/b/c/{name}/part" for name in names]
    write_files(tmp_path, dict.fromkeys([*paths, "a/top"], "x"))
    files_df = list_files(spark, [f"file:{tmp_path}"])
    assert collect_sorted(files_df, "path") == sorted(
        (f"file:{tmp_path}/{p}",) for p in [*paths, "a/top"]
    )
    n_tasks = files_df.select(F.spark_partition_id()).distinct().count()
    assert n_tasks > spark.sparkContext.defaultParallelism / 2


def test_consolidation_keeps_file_listing_on_executors(lake, names, tmp_path):
    upload(lake, 1, dict.fromkeys(names, [GOOD, GOOD, BAD]))
    assert lake.read(TYPED_SCHEMA, "silver").inputFiles() == []
    consolidated_df = file_loads.consolidate_silver(
        lake, TYPED_SCHEMA, f"{tmp_path}/by-month"
    )
    assert collect_sorted(consolidated_df.groupBy("folder").count(), "count") == [
        (2,)
    ] * len(names)


def test_sync_packs_small_files_into_shared_partitions(
    spark, lake, names, monkeypatch, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 2**20)
    bodies = dict.fromkeys(names, make_csv_body(GOOD, BAD)) | {
        "large.csv": make_csv_body(*[GOOD] * 2000)
    }
    write_files(get_local_path(lake, "lake/bronce/retail"), bodies)
    original_load, partition_counts = lake.load, []

    def spy_load(versions, records, *args, **kwargs):
        partition_counts.append(records.rdd.getNumPartitions())
        return original_load(versions, records, *args, **kwargs)

    monkeypatch.setattr(lake, "load", spy_load)
    row_counts = collect_sorted(
        sync_landing(lake.root, lake), "n_accepted", "n_rejected"
    )
    assert row_counts == [(1, 1)] * len(names) + [(2000, 0)]
    assert partition_counts == [spark.sparkContext.defaultParallelism + 1]


def test_queue_load_uses_one_staging_folder_per_task(
    spark, lake, names, staged_folders
):
    write_files(
        get_local_path(lake, "lake/bronce/retail"),
        dict.fromkeys(names, make_csv_body(GOOD, GOOD, BAD)),
    )
    objects = [
        ("lake", f"bronce/retail/{name}", "2022-03-13T10:00:00Z") for name in names
    ]
    objects = make_df(
        spark, objects, "bucket string, object_key string, event_time string"
    )
    request_queue(spark, f"{lake.root}/queue").append(
        file_loads.filter_watched_objects(objects)
    )
    results_df = work_off_queue(f"{lake.root}/queue", lake.root, lake)
    assert collect_sorted(results_df, "status", "n_accepted", "n_rejected") == [
        ("loaded", 2, 1)
    ] * len(names)
    assert 0 < len(staged_folders) < len(names) / 2


def test_queue_load_bypasses_spark_file_scan_for_small_plain_files(
    spark, lake, names, monkeypatch
):
    bodies = dict.fromkeys(names, make_csv_body(GOOD, GOOD, BAD))
    bodies |= {
        "large.csv": make_csv_body(*[GOOD] * 2000),
        "odd.csv": make_csv_body(make_order(city="a\rb")),
    }
    write_files(get_local_path(lake, "lake/bronce/retail"), bodies)
    objects = [
        ("lake", f"bronce/retail/{name}", "2022-03-13T10:00:00Z") for name in bodies
    ]
    objects = make_df(
        spark, objects, "bucket string, object_key string, event_time string"
    )
    request_queue(spark, f"{lake.root}/queue").append(
        file_loads.filter_watched_objects(objects)
    )
    original_load, scanned_files = lake.load, []

    def spy_load(versions, records, *args, **kwargs):
        scanned_files.extend(path.rpartition("/")[2] for path in records.inputFiles())
        return original_load(versions, records, *args, **kwargs)

    monkeypatch.setattr(lake, "load", spy_load)
    results_df = work_off_queue(f"{lake.root}/queue", lake.root, lake)
    assert collect_sorted(results_df, "n_accepted", "n_rejected") == [
        (1, 0),
        *[(2, 1)] * len(names),
        (2000, 0),
    ]
    assert sorted(scanned_files) == ["large.csv", "odd.csv"]


def test_notice_load_uses_one_staging_folder_per_task(
    spark, lake, names, staged_folders
):
    keys = list(enumerate(f"bronce/retail/{name}" for name in names))
    files = [
        (n, "lake", key, timestamp_at_hour(1), make_csv_body(GOOD, GOOD, BAD))
        for n, key in keys
    ]
    notices = [(n, timestamp_at_hour(2), payload(entry(key))) for n, key in keys]
    results_df = file_loads.load_announced_files(
        make_df(spark, notices, "arrival_notices"),
        make_df(spark, files, "order_files"),
        lake,
    )
    assert collect_sorted(results_df, "status", "n_accepted", "n_rejected") == [
        ("loaded", 2, 1)
    ] * len(names)
    assert 0 < len(staged_folders) < len(names) / 2


def test_notice_load_scales_write_tasks_with_input_size(
    spark, lake, names, monkeypatch
):
    body = make_csv_body(GOOD, GOOD, BAD)
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        listing, "_TASK_BYTES", len(names) * len(body) / (2.5 * n_cores)
    )
    original_write_parts = routed_folders.write_parts
    partition_counts = []

    def spy_write_parts(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_write_parts(df, *args)

    monkeypatch.setattr(routed_folders, "write_parts", spy_write_parts)
    keys = list(enumerate(f"bronce/retail/{name}" for name in names))
    files_df = make_df(
        spark,
        [(n, "lake", key, timestamp_at_hour(1), body) for n, key in keys],
        "order_files",
    )
    notices = [(n, timestamp_at_hour(2), payload(entry(key))) for n, key in keys]
    results_df = file_loads.load_announced_files(
        make_df(spark, notices, "arrival_notices"), files_df, lake
    )
    assert collect_sorted(results_df, "status", "n_accepted", "n_rejected") == [
        ("loaded", 2, 1)
    ] * len(names)
    assert partition_counts == [3 * n_cores]
    assert len(list(get_local_path(lake, "lake").rglob("*.parquet"))) == 2 * len(names)
