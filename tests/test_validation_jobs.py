"""Tests for the datasets written by the batch jobs. All orders are synthetic."""

import logging
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordersift.operators.rules import VERDICTS, Membership, RuleSet
from ordersift.orders import FIELD_TYPES, ORDER_RULES, TYPED_SCHEMA, validate_orders
from ordersift.plans import validation
from ordersift.plans.gold import GOLD_TABLES, build_gold
from ordersift.queries.validation import accepted_orders
from ordersift.retries import RetryPolicy
from ordersift.sources import storage, tables
from ordersift.sources.layers import Layers
from ordersift.workspace import cached
from tests.builders import (
    HEADER,
    UNCLASSIFIED_OVERRIDES,
    REJECTED_OVERRIDES,
    make_csv_body,
    make_order,
    make_raw_records,
    write_files,
)
from tests.comparison import collect_sorted, snapshot_files

MIXED_ORDERS = (
    make_order(city="kept"),
    make_order(city="refused", **REJECTED_OVERRIDES),
    make_order(city="lost", **UNCLASSIFIED_OVERRIDES),
)


@pytest.fixture
def layers(tmp_path) -> Layers:
    return Layers.below(f"{tmp_path}/out [1]")


def read_cities(spark, layers: Layers) -> list[tuple]:
    return collect_sorted(layers.read(spark, "city string"))


def validate(spark, input_path: str, layers: Layers, **options) -> validation.RunReport:
    paths = input_path, layers.output_path, layers.reject_path
    return validation.validate_files(spark, "test", *paths, **options)


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def test_run_overwrites_both_datasets(spark, tmp_path, layers, caplog):
    layers.overwrite(
        validate_orders(
            make_raw_records(spark, make_order(), make_order(**REJECTED_OVERRIDES))
        )
    )
    file_contents = {
        "a.csv": make_csv_body(*MIXED_ORDERS, header=HEADER.upper()),
        "b.csv": "only,two\n1,2\n",
    }
    with caplog.at_level(logging.WARNING, "ordersift"):
        report = validate(spark, write_files(tmp_path / "in", file_contents), layers)
    assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]
    assert (report.n_accepted, report.n_rejected, report.n_unclassified) == (1, 1, 1)
    assert "b.csv: its header has 2 fields" in caplog.text


def test_each_record_is_read_once_for_both_datasets(spark, layers):
    raw_df = make_raw_records(spark, *MIXED_ORDERS)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    layers.overwrite(validate_orders(raw_df.mapInArrow(count_rows, raw_df.schema)))
    assert n_read.value == len(MIXED_ORDERS)


def test_staged_files_are_moved_without_rewriting(spark, layers, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared [1] 100%25+ñ"
    staged_inodes = set()
    monkeypatch.setattr(
        "ordersift.sources.layers.shared_folder", lambda _: str(shared_dir)
    )

    def get_inodes(directory) -> set[int]:
        return {file.stat().st_ino for file in Path(directory).rglob("*.parquet")}

    validated_df = validate_orders(make_raw_records(spark, *MIXED_ORDERS))
    layers.overwrite(
        validated_df,
        between_writes=lambda: staged_inodes.update(get_inodes(shared_dir)),
    )
    assert staged_inodes and staged_inodes <= get_inodes(layers.reject_path)
    assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]


@pytest.mark.parametrize("obstacle", [None, "no renames", "second rename refused"])
def test_success_marker_is_written_only_after_all_rows(
    spark, layers, monkeypatch, obstacle
):
    layers.overwrite(validate_orders(make_raw_records(spark, make_order(city="old"))))
    success_marker = Path(layers.output_path, "_SUCCESS")
    marker_states = []

    def mock_rename(*args) -> None:
        marker_states.append(success_marker.exists())
        if obstacle and len(marker_states) == 2:
            raise OSError("refused")
        storage.rename(*args)

    monkeypatch.setattr(tables, "rename", mock_rename)
    if obstacle == "no renames":
        monkeypatch.setattr(storage, "_RENAMING_SCHEMES", ())
    layers.overwrite(
        validate_orders(
            make_raw_records(spark, *[make_order(city="new")] * 9).repartition(3)
        )
    )
    assert read_cities(spark, layers) == [("silver", "new")] * 9
    assert success_marker.exists() and not any(marker_states)
    assert bool(marker_states) == (obstacle != "no renames")


def test_overwrite_refreshes_cached_dataset(spark, layers):
    layers.overwrite(validate_orders(make_raw_records(spark, make_order(city="old"))))
    with cached(layers.read(spark, "city string")) as cached_df:
        assert cached_df.count() == 1
        layers.overwrite(validate_orders(make_raw_records(spark, *MIXED_ORDERS)))
        assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]


def test_read_error_preserves_existing_datasets(spark, layers):
    raw_df = make_raw_records(spark, *MIXED_ORDERS)
    layers.overwrite(validate_orders(raw_df))
    failing_expr = F.when(F.col("line_id") < 2, "new").otherwise(
        F.raise_error("unreadable")
    )
    with pytest.raises(Exception, match="unreadable"):
        layers.overwrite(
            validate_orders(raw_df.repartition(2).withColumn("city", failing_expr))
        )
    assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]


def test_run_drops_extra_fields_and_records_all_skipped_files(spark, tmp_path):
    file_contents = {f"{i}.csv": "" for i in range(30)}
    file_contents["wide.csv"] = make_csv_body(make_order() + ("x",) * 250_000)
    layers = Layers.below(str(tmp_path))
    validate(spark, write_files(tmp_path / "in", file_contents), layers)
    assert read_cities(spark, layers) == [("silver", "Sampleton")]
    skipped_df = spark.read.json(f"{layers.reject_path}/{validation.SKIPPED_FILES}")
    assert collect_sorted(skipped_df.groupBy("reason").count()) == [
        ("its header has 0 fields", 30)
    ]


def test_unclassified_records_can_be_kept(spark, tmp_path, layers):
    input_path = (
        write_files(tmp_path / "in", {"a.csv": make_csv_body(*MIXED_ORDERS)}) + "/a.csv"
    )
    validate(spark, input_path, layers, keep_unclassified=True)
    assert read_cities(spark, layers) == [
        ("reject", "lost"),
        ("reject", "refused"),
        ("silver", "kept"),
    ]


@pytest.mark.parametrize(
    "bodies", [{"a.csv": HEADER}, {"a.csv": "x\n1"}, {"a.csv": ""}, {}]
)
def test_empty_datasets_have_typed_schema(spark, tmp_path, bodies):
    layers = Layers.below(str(tmp_path))
    assert validate(spark, write_files(tmp_path / "in", bodies), layers).n_accepted == 0
    for path in (layers.output_path, layers.reject_path):
        stored_df = spark.read.parquet(path)
        assert stored_df.dtypes == list(FIELD_TYPES.items()) and stored_df.isEmpty()


@pytest.mark.parametrize(
    ("silver", "reject"), [("in", "r"), ("s", "s/r"), (".", "../r"), ("s", "s")]
)
def test_overlapping_paths_raise(spark, tmp_path, silver, reject):
    input_dir = write_files(tmp_path / "in", {"a.csv": HEADER})
    with pytest.raises(ValueError, match="overlap"):
        validate(
            spark, input_dir, Layers(f"{tmp_path}/{silver}", f"{tmp_path}/{reject}")
        )
    assert (tmp_path / "in/a.csv").exists()


def test_lossless_split_raises_on_row_count_mismatch(spark, layers, monkeypatch):
    original_read = Layers.read
    monkeypatch.setattr(
        Layers, "read", lambda *args: original_read(*args).filter("city != 'lost'")
    )
    with pytest.raises(
        validation.ReconciliationError, match="3 records were read, but 2"
    ):
        validation.split_without_loss(make_raw_records(spark, *MIXED_ORDERS), layers)


def test_preview_does_not_limit_written_rows(spark, layers):
    preview_df = validation.trial_run(
        make_raw_records(spark, *MIXED_ORDERS * 60), "line_id", layers
    )
    assert Counter(row.layer for row in preview_df.collect()) == {
        "silver": 10,
        "reject": 50,
    }
    assert layers.read(spark, TYPED_SCHEMA).count() == 120


def test_retry_recovers_from_failure_between_writes(spark, layers):
    layers.overwrite(
        validate_orders(
            make_raw_records(spark, make_order(city="old", **REJECTED_OVERRIDES))
        )
    )
    raw_df = make_raw_records(spark, *MIXED_ORDERS)
    with pytest.raises(InterruptedError):
        validation.simulate_restart(raw_df, layers, RetryPolicy(retries=0))
    assert read_cities(spark, layers) == [("reject", "old"), ("silver", "kept")]

    validation.simulate_restart(raw_df, layers, RetryPolicy(first_wait_seconds=0))
    assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]


def test_simulated_restart_on_new_paths_reads_each_record_once(spark, layers):
    raw_df, n_read = with_read_counter(make_raw_records(spark, *MIXED_ORDERS))
    validation.simulate_restart(raw_df, layers, RetryPolicy(first_wait_seconds=0))
    assert n_read.value == len(MIXED_ORDERS)


def test_retries_failing_before_reject_write_preserve_existing_rejects(spark, layers):
    validated_df = validate_orders(make_raw_records(spark, *MIXED_ORDERS))
    layers.overwrite(validated_df)
    files_before = snapshot_files(Path(layers.reject_path))

    def interrupt() -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        layers.overwrite(
            validated_df,
            between_writes=interrupt,
            retry=RetryPolicy(first_wait_seconds=0),
        )
    assert snapshot_files(Path(layers.reject_path)) == files_before


@pytest.mark.parametrize("schemes", [("file",), ()])
def test_retry_overwrites_both_datasets_without_rereading_input(
    spark, layers, monkeypatch, schemes
):
    monkeypatch.setattr(storage, "_RENAMING_SCHEMES", schemes)

    def append_unexpected_rows(seconds: float) -> None:
        for path in (layers.output_path, layers.reject_path):
            make_raw_records(spark, make_order(city="stray")).write.parquet(
                path, "append"
            )

    raw_df, n_read = with_read_counter(make_raw_records(spark, *MIXED_ORDERS))
    validation.simulate_restart(
        raw_df, layers, RetryPolicy(retries=1, sleep=append_unexpected_rows)
    )
    assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]
    assert n_read.value == len(MIXED_ORDERS)


@pytest.mark.parametrize("stop_at", range(1, 13))
def test_retry_recovers_from_failure_at_any_rename(spark, layers, monkeypatch, stop_at):
    rename_calls, silver_states = [], []

    def mock_rename(*args) -> None:
        rename_calls.append(args)
        if len(rename_calls) == stop_at:
            raise RuntimeError("stopped")
        storage.rename(*args)

    def record_silver_state(seconds: float) -> None:
        n_rows = layers.read_layer(spark, "silver", "city string").count()
        silver_states.append((Path(layers.output_path, "_SUCCESS").exists(), n_rows))

    monkeypatch.setattr(tables, "rename", mock_rename)
    raw_df = make_raw_records(spark, *MIXED_ORDERS * 2).repartitionByRange(2, "line_id")
    validation.simulate_restart(raw_df, layers, RetryPolicy(sleep=record_silver_state))
    assert (
        read_cities(spark, layers)
        == [("reject", "refused")] * 2 + [("silver", "kept")] * 2
    )
    assert len(silver_states) == 2 and all(
        n_rows == 2 for has_marker, n_rows in silver_states if has_marker
    )


def test_retry_rereads_input_when_written_files_are_missing(spark, layers):
    def overwrite_silver(seconds: float) -> None:
        tables.store(
            make_raw_records(spark, make_order(city="stray")), layers.output_path
        )

    retry_policy = RetryPolicy(retries=1, sleep=overwrite_silver)
    validation.simulate_restart(
        make_raw_records(spark, *MIXED_ORDERS), layers, retry_policy
    )
    assert read_cities(spark, layers) == [("reject", "refused"), ("silver", "kept")]


def test_simulated_restart_exhausts_retries_on_read_error(spark, layers):
    failing_expr = F.when(F.col("line_id") < 2, "new").otherwise(
        F.raise_error("unreadable")
    )
    delays = []
    raw_df = (
        make_raw_records(spark, *MIXED_ORDERS)
        .repartition(2)
        .withColumn("city", failing_expr)
    )
    with pytest.raises(Exception, match="unreadable"):
        validation.simulate_restart(raw_df, layers, RetryPolicy(sleep=delays.append))
    assert delays == [10, 20]


@pytest.mark.parametrize(("key", "n_copies"), [(None, 2), (7, 2), (7, 0)])
def test_retry_preserves_blank_records_and_null_or_duplicate_ids(
    spark, layers, key, n_copies
):
    raw_df = make_raw_records(
        spark, *(*MIXED_ORDERS, (None,) * len(FIELD_TYPES)) * n_copies
    )
    raw_df = raw_df.withColumn("line_id", F.lit(key).cast("bigint"))
    validation.simulate_restart(raw_df, layers, RetryPolicy(first_wait_seconds=0))
    stored_rows = collect_sorted(layers.read(spark, "line_id bigint"))
    assert (
        stored_rows == [("reject", key)] * 2 * n_copies + [("silver", key)] * n_copies
    )


def test_default_policy_retries_twice_with_backoff_then_raises():
    delays = []
    errors = iter([OSError("first"), OSError("second"), OSError("third")])

    def failing_job():
        raise next(errors)

    with pytest.raises(OSError, match="third"):
        RetryPolicy(sleep=delays.append).run(failing_job)
    assert delays == [10, 20]


def test_quarantine_preserves_raw_values(spark, tmp_path):
    raw_df = make_raw_records(
        spark, make_order(), make_order(order_date="soon", sales="$5", quantity="3.7")
    )
    validation.quarantine_rejects(raw_df, str(tmp_path))
    columns = ["order_date", "sales", "quantity", "failed_rules", "unknown_rules"]
    stored_rows = collect_sorted(spark.read.parquet(str(tmp_path)), *columns)
    assert stored_rows == [("soon", "$5", "3.7", "order_date", "sales")]


def test_exported_rejects_can_be_reloaded(spark, tmp_path, layers):
    validation.export_for_correction(
        make_raw_records(spark, *MIXED_ORDERS), f"{tmp_path}/back"
    )
    report = validate(spark, f"{tmp_path}/back", layers)
    assert (report.n_accepted, report.n_rejected, report.n_unclassified) == (0, 1, 1)
    assert report.refused.isEmpty()


def test_revalidation_moves_records_between_datasets(spark, layers):
    raw_df = make_raw_records(spark, *MIXED_ORDERS)
    layers.overwrite(validate_orders(raw_df))
    new_rules = RuleSet([Membership("city", ("lost",))])
    changes_df = validation.revalidate(
        raw_df, "line_id", ORDER_RULES, new_rules, layers
    )
    assert collect_sorted(changes_df) == [
        (0, "accepted", "rejected"),
        (2, "unclassified", "accepted"),
    ]
    assert read_cities(spark, layers) == [
        ("reject", "kept"),
        ("reject", "refused"),
        ("silver", "lost"),
    ]


def test_revalidation_reads_each_record_once(spark, layers):
    raw_df, n_read = with_read_counter(make_raw_records(spark, *MIXED_ORDERS))
    changes_df = validation.revalidate(
        raw_df, "line_id", ORDER_RULES, RuleSet([]), layers
    )
    assert collect_sorted(changes_df) == [
        (1, "rejected", "accepted"),
        (2, "unclassified", "accepted"),
    ]
    assert n_read.value == len(MIXED_ORDERS)


@pytest.mark.parametrize(
    ("key", "schemes"), [(None, ("file",)), (7, ("file",)), (7, ())]
)
def test_revalidation_reports_all_verdict_changes_with_null_or_duplicate_keys(
    spark, layers, monkeypatch, key, schemes
):
    monkeypatch.setattr(storage, "_RENAMING_SCHEMES", schemes)
    value_by_verdict = dict(zip(VERDICTS, ["West", "North", None]))
    transitions = [*product(VERDICTS, repeat=2)] * 2
    orders = [
        make_order(
            region=value_by_verdict[old], segment=value_by_verdict[new], city=old
        )
        for old, new in transitions
    ]
    raw_df = make_raw_records(spark, *orders).withColumn(
        "line_id", F.lit(key).cast("bigint")
    )
    new_rules = RuleSet([Membership("segment", ("West",))])

    changes_df = validation.revalidate(
        raw_df.coalesce(1), "line_id", ORDER_RULES, new_rules, layers
    )
    assert collect_sorted(changes_df) == [
        (key, old, new) for old, new in sorted(transitions) if old != new
    ]
    assert read_cities(spark, layers) == sorted(
        [*product(["silver", "reject"], VERDICTS)] * 2
    )
    silver_df = spark.read.parquet(
        storage.without_globs(layers.output_path), mergeSchema=True
    )
    assert silver_df.columns == raw_df.columns


def test_revalidation_of_empty_input_clears_both_datasets(spark, layers):
    layers.overwrite(validate_orders(make_raw_records(spark, *MIXED_ORDERS)))
    changes_df = validation.revalidate(
        make_raw_records(spark), "line_id", ORDER_RULES, RuleSet([]), layers
    )
    assert collect_sorted(changes_df) == read_cities(spark, layers) == []


def test_gold_line_counts_reconcile_with_silver(spark, sample_tables, tmp_path):
    silver_df = accepted_orders(spark, sample_tables)
    build_gold(silver_df, str(tmp_path))
    gold_dfs = (
        spark.read.parquet(f"{tmp_path}/{table.__name__}") for table in GOLD_TABLES
    )
    assert {df.groupBy().sum("n_lines").first()[0] for df in gold_dfs} == {
        silver_df.count()
    }
