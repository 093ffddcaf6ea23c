"""Test that the journal backing the ledger and queue stays cheap to read as batches accumulate."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.sources.journal import Journal
from ordersift.sources.request_queue import request_queue
from tests.builders import make_df
from tests.comparison import collect_sorted, snapshot_files

SCHEMA = "day string, n bigint"


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    """Return a journal in which the fourth append to partition 'a' just triggered compaction."""
    journal = Journal(
        spark, f"{tmp_path}/[j]", SCHEMA, "p", F.col("day"), DataFrame.distinct, 3
    )
    for batch in ([("a", 1), ("b", 1)], [("a", 1)], [], [("a", 2)], [("a", 3)]):
        journal.append(make_df(spark, batch, SCHEMA))
    return journal


def test_partition_over_file_limit_is_compacted_into_one_file(journal):
    assert collect_sorted(journal.read()) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    assert len(journal.read(["a"]).inputFiles()) == 1


def test_interrupted_compaction_loses_no_data(spark, journal, tmp_path):
    Path(journal.path, "p=a").rename(tmp_path / "lost")
    partition_b_before = snapshot_files(Path(journal.path, "p=b"))
    assert journal.read().count() == 4
    journal.append(make_df(spark, [("a", 4)], SCHEMA))
    assert [n for _, n in collect_sorted(journal.read(["a"]))] == [1, 2, 3, 4]
    assert snapshot_files(Path(journal.path, "p=b")) == partition_b_before


def test_queue_lookup_prunes_partitions_to_batch_event_days(spark, tmp_path):
    queue = request_queue(spark, str(tmp_path))

    def make_requests_df(*event_times: str) -> DataFrame:
        return make_df(
            spark,
            [("in", event_time, "out", "reject") for event_time in event_times],
            queue.schema,
        )

    queue.append(
        make_requests_df(
            "2021-01-01T08:00Z", "2022-06-30T09:00Z", "2024-12-31T23:59Z", "noon"
        )
    )
    files = queue.read_beside(
        make_requests_df("2021-01-01T10:00Z", "2024-12-31T00:00Z")
    ).inputFiles()
    partitions = {Path(file).parent.name for file in files}
    assert partitions == {"event_day=2021-01-01", "event_day=2024-12-31"}
