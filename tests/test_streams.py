"""Tests that streaming results match batch results after incremental input, restarts and replays."""

import logging
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from ordersift.operators.columns import numeric_columns
from ordersift.orders import FIELDS, TYPED_SCHEMA
from ordersift.queries import inputs, streams_sql
from ordersift.queries.loads_sql import NEWEST_FILES_BY_FOLDER
from ordersift.queries.streams import CATALOGUED_FIELDS
from ordersift.sources.landing import build_landing_path, list_landed_files
from ordersift.sources.layers import Layers
from ordersift.sources.request_queue import request_queue
from ordersift.sources.routed_folders import RoutedFolders
from ordersift.sources.tables import stream_table
from ordersift.streaming import monitors, run_requests
from ordersift.streaming.live_table import LiveTable
from ordersift.streaming.validation import validate_arriving_files, validate_records
from tests.builders import (
    SCHEMAS,
    add_to_table,
    make_csv_body,
    make_df,
    timestamp_at_hour,
    make_order,
    write_files,
)
from tests.comparison import assert_matches_sql, collect_sorted, snapshot_files


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash after the last micro-batch was written."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(awkward_tables, tmp_path):
    """Stream a table in two halves, restarting before the second half and replaying the first."""

    def run_with_replay(
        table_name: str, start_query: Callable[[str], StreamingQuery], write_input=None
    ) -> None:
        rows = pq.read_table(f"{awkward_tables}/{table_name}.parquet").to_pylist()
        rows = [tuple(row.values()) for row in rows]
        write_input = write_input or (
            lambda batch: add_to_table(tmp_path, table_name, batch)
        )
        checkpoint = tmp_path / "checkpoint"
        write_input(rows[::2])
        start_query(str(checkpoint)).awaitTermination()
        delete_last_commit(checkpoint)
        write_input(rows[1::2])
        start_query(str(checkpoint)).awaitTermination()

    return run_with_replay


def test_records_are_appended_exactly_once(spark, feed, awkward_tables, tmp_path):
    layers = Layers.below(str(tmp_path))

    def start_query(checkpoint: str) -> StreamingQuery:
        return validate_records(
            inputs.raw_order_stream(spark, str(tmp_path)), layers, checkpoint
        )

    feed("raw_orders", start_query)
    stored_df = layers.read(spark, f"line_id bigint, {TYPED_SCHEMA}")
    stored_df = stored_df.select("line_id", "layer", *FIELDS)
    assert_matches_sql(stored_df, streams_sql.STREAM_VALIDATE_ORDERS, awkward_tables)


def test_daily_quality_does_not_double_count_records(
    spark, feed, awkward_tables, tmp_path
):
    table = monitors.daily_quality_table(f"{tmp_path}/days")

    def start_query(checkpoint: str) -> StreamingQuery:
        stream_df = inputs.raw_order_stream(spark, str(tmp_path))
        return monitors.track_daily_quality(stream_df, table, checkpoint)

    feed("raw_orders", start_query)
    assert_matches_sql(
        table.read(spark), streams_sql.STREAM_DAILY_QUALITY, awkward_tables
    )


def test_value_catalog_handles_late_arriving_first_record(
    spark, feed, awkward_tables, tmp_path
):
    table = monitors.value_catalog_table(f"{tmp_path}/values")

    def start_query(checkpoint: str) -> StreamingQuery:
        stream_df = inputs.raw_order_stream(spark, str(tmp_path))
        return monitors.track_values(stream_df, CATALOGUED_FIELDS, table, checkpoint)

    feed("raw_orders", start_query)
    assert_matches_sql(
        table.read(spark), streams_sql.STREAM_VALUE_CATALOG, awkward_tables
    )


def test_running_profile_resumes_from_saved_state(
    spark, feed, awkward_tables, tmp_path
):
    path = f"{tmp_path}/profile"

    def start_query(checkpoint: str) -> StreamingQuery:
        stream_df = stream_table(
            spark, str(tmp_path), "order_sheet", SCHEMAS["order_sheet"]
        )
        return monitors.track_profile(
            stream_df, numeric_columns(stream_df, ["row_no"]), path, checkpoint
        )

    feed("order_sheet", start_query)
    profile_df = monitors.read_profile(spark, path)
    assert_matches_sql(profile_df, streams_sql.STREAM_COLUMN_PROFILE, awkward_tables)

    Path(path, "turn=1/_SUCCESS").unlink()
    previous_df = monitors.read_profile(spark, path)
    assert previous_df.count() == profile_df.count() and collect_sorted(
        previous_df
    ) != collect_sorted(profile_df)


def test_run_requests_are_deduplicated(spark, feed, awkward_tables, tmp_path):
    queue_path = f"{tmp_path}/queue"
    dead_letter_path = f"{tmp_path}/unreadable"

    def start_query(checkpoint: str) -> StreamingQuery:
        notices_df = inputs.notice_stream(spark, str(tmp_path))
        return run_requests.queue_run_requests(
            notices_df, queue_path, dead_letter_path, checkpoint
        )

    feed("arrival_notices", start_query)
    queued_df = request_queue(spark, queue_path).read()
    assert_matches_sql(queued_df, streams_sql.STREAM_NOTICE_DEDUP, awkward_tables)
    dead_letters = {
        notice.payload for notice in spark.read.parquet(dead_letter_path).collect()
    }
    assert {None, "", "{}"} < dead_letters and any(
        "%zz" in payload for payload in dead_letters if payload
    )


def test_files_can_arrive_out_of_order(spark, feed, awkward_tables, tmp_path):
    landing_dir = tmp_path / "landing"
    root = f"{tmp_path}/lake"

    def write_landing_files(files: list[tuple]) -> None:
        for file_id, bucket, key, timestamp, body in files:
            micros = int((timestamp - timestamp_at_hour(0)).total_seconds() * 1e6)
            write_files(
                landing_dir, {build_landing_path(bucket, key, micros, file_id): body}
            )

    def start_query(checkpoint: str) -> StreamingQuery:
        return validate_arriving_files(
            spark, str(landing_dir), root, checkpoint, files_per_batch=25
        )

    feed("order_files", start_query, write_landing_files)
    stored_df = RoutedFolders(spark, root).read(TYPED_SCHEMA, "silver", "reject")
    assert_matches_sql(stored_df, NEWEST_FILES_BY_FOLDER, awkward_tables)


def test_unversioned_files_are_routed_by_path(spark, tmp_path, caplog):
    names = ["retail/web/x 1+%.csv", "retail/x.CSV", "other/x.csv"]
    file_contents = dict.fromkeys(names, make_csv_body(make_order()))
    write_files(
        tmp_path / "in/lake/bronce", file_contents | {"retail/narrow.csv": "a,b\n"}
    )
    paths = [f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint")]
    with caplog.at_level(logging.WARNING, "ordersift"):
        validate_arriving_files(spark, *paths).awaitTermination()
    stored_df = RoutedFolders(spark, paths[1]).read("quantity int", "silver", "reject")
    assert collect_sorted(stored_df) == [("s3://lake/silver/retail/web/x 1+%/", 2)]
    assert "retail/narrow.csv: its header has 2 fields" in caplog.text


def test_new_and_overwritten_files_are_loaded_or_reported_as_skipped(spark, tmp_path):
    root = str(tmp_path / "root")
    bronze_dir = tmp_path / "root/lake/bronce/retail"
    names = ["a", "_b", "_eu/x", "2024-01-01T10:00"]
    write_files(
        bronze_dir,
        {f"{n}.csv": make_csv_body(make_order(city=n)) for n in names}
        | {"empty.csv": ""},
    )
    lake = RoutedFolders(spark, root)

    def ingest_and_read_cities() -> set[str]:
        validate_arriving_files(
            spark, root, root, f"{tmp_path}/checkpoint"
        ).awaitTermination()
        return {row.city for row in lake.read("city string", "silver").collect()}

    assert ingest_and_read_cities() == set(names)
    files_before = snapshot_files(
        tmp_path / "root/lake/silver/retail/2024-01-01T10%3A00"
    )
    write_files(bronze_dir, {"a.csv": make_csv_body(make_order(city="corrected"))})
    assert ingest_and_read_cities() == {"corrected", *names[1:]}
    assert (
        snapshot_files(tmp_path / "root/lake/silver/retail/2024-01-01T10%3A00")
        == files_before
    )

    ((source, reason),) = collect_sorted(lake.problems(), "source", "reason")
    assert source.endswith("/empty.csv") and reason == "its header has 0 fields"
    assert list_landed_files(spark, root, "bronce/retail/").count() == len(names) + 1


def test_upsert_rewrites_only_changed_shards_and_recovers_from_partial_write(
    spark, tmp_path
):
    table = LiveTable(str(tmp_path), "k int, v string", ["k"], n_shards=4)
    table.upsert(make_df(spark, [(k, "old") for k in range(20)], table.schema), 0)
    snapshots = {shard: snapshot_files(shard) for shard in tmp_path.glob("shard=*")}
    updates_df = make_df(spark, [(3, "new")], table.schema)
    table.upsert(updates_df, 1)
    (rewritten_shard,) = (
        shard for shard, files in snapshots.items() if snapshot_files(shard) != files
    )

    for file in rewritten_shard.glob("*.parquet"):
        file.unlink()
    table.upsert(updates_df, 1)
    assert dict(table.read(spark).collect()) == {
        k: "new" if k == 3 else "old" for k in range(20)
    }
