"""Batch validation jobs that split raw records into the silver and reject datasets.

Every job overwrites its outputs, so it is safe to rerun after a failure at any point. Casting and
validation never shuffle the records.
"""

import logging
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.functions.routing import REJECT, SILVER
from ordersift.operators.rules import (
    REJECTED,
    UNCLASSIFIED,
    Membership,
    Rule,
    RuleSet,
    Shape,
    filter_by_verdict,
)
from ordersift.operators.suggestions import compile_suggestions, suggest_rules
from ordersift.orders import (
    FIELD_TYPES,
    FIELDS,
    MEASURES,
    ORDER_RULES,
    validate_orders,
    original,
    cast_orders,
)
from ordersift.retries import RetryPolicy
from ordersift.sources.csv_files import write_text_table
from ordersift.sources.csv_intake import run_with_full_scan_fallback
from ordersift.sources.layers import Layers, require_disjoint_paths
from ordersift.sources.order_files import read_order_files
from ordersift.sources.tables import store
from ordersift.workspace import materialize, create_work_folder

log = logging.getLogger(__name__)

PREVIEW_ROWS = {SILVER: 10, REJECT: 50}
SKIPPED_FILES = "_refused/files"


class ReconciliationError(RuntimeError):
    """The stored row count does not match the input row count."""


@dataclass(frozen=True)
class RunReport:
    """A run's record counts by verdict, and its skipped files (`refused`) with the reasons."""

    n_accepted: int
    n_rejected: int
    n_unclassified: int
    refused: DataFrame


def validate_files(
    spark: SparkSession,
    job_name: str,
    input_path: str,
    output_path: str,
    reject_path: str,
    keep_unclassified: bool = False,
    multi_line: bool = True,
) -> RunReport:
    """Validate the order CSV files at `input_path` into two Parquet datasets of 21 typed fields.

    Unclassified records are counted but not written unless `keep_unclassified` is set. Skipped
    files are listed as JSON in the reject dataset's `SKIPPED_FILES` folder, which readers of that
    dataset ignore. If the input cannot be read, both datasets are left unchanged.
    """
    log.info(
        "%s: validating %s into %s and %s",
        job_name,
        input_path,
        output_path,
        reject_path,
    )
    require_disjoint_paths(spark, input_path, output_path, reject_path)

    def run(whole: bool) -> RunReport:
        files = read_order_files(spark, input_path, multi_line, whole)
        validated = validate_orders(files.records.select(*FIELDS))
        counts = Layers(output_path, reject_path).overwrite(
            validated, keep_unclassified
        )
        files.refused.hint("rebalance").write.json(f"{reject_path}/{SKIPPED_FILES}")
        log.info("%s: done with %s", job_name, counts)
        return RunReport(**counts, refused=files.refused)

    return run_with_full_scan_fallback(run)


def split_without_loss(records: DataFrame, layers: Layers) -> DataFrame:
    """Write every record, reconcile the row counts and return the stored records.

    Unclassified records are written to the reject dataset.
    """
    counts = layers.overwrite(validate_orders(records), keep_unclassified=True)
    stored = layers.read(records.sparkSession, cast_orders(records).schema)
    n_read = sum(counts.values())
    n_stored = stored.count()
    if n_read != n_stored:
        raise ReconciliationError(
            f"{n_read} records were read, but {n_stored} are stored"
        )
    return stored


def trial_run(
    records: DataFrame, order_by: str, layers: Layers | None = None
) -> DataFrame:
    """Write both datasets in full, by default to a work folder, and return a preview of each."""
    spark = records.sparkSession
    layers = layers or Layers.below(create_work_folder(spark, "trial-run"))
    layers.overwrite(validate_orders(records))
    schema = cast_orders(records).schema
    silver, reject = (
        layers.read_layer(spark, layer, schema).orderBy(order_by).limit(n_rows)
        for layer, n_rows in PREVIEW_ROWS.items()
    )
    return silver.union(reject)


def simulate_restart(
    records: DataFrame, layers: Layers, retry: RetryPolicy = RetryPolicy()
) -> None:
    """Test recovery on real storage by injecting a failure between the two writes and retrying.

    This is the worst point to fail, since it leaves new accepted rows alongside stale rejects. The
    retry overwrites both datasets from the first attempt's staged data, so the input is read once.
    """
    validated = validate_orders(records)
    attempts = count(1)

    def fail_first_attempt() -> None:
        if next(attempts) == 1:
            raise InterruptedError("The drill stopped the run after the silver dataset")

    layers.overwrite(validated, between_writes=fail_first_attempt, retry=retry)


def quarantine_rejects(records: DataFrame, path: str) -> DataFrame:
    """Store and return the raw rejected records with their failed and unknown rules."""
    rejected = filter_by_verdict(
        validate_orders(records, keep_text=True), REJECTED
    ).select(
        *(F.col(original(name)).alias(name) for name in records.columns),
        ORDER_RULES.failed_rules.alias("failed_rules"),
        ORDER_RULES.unknown_rules.alias("unknown_rules"),
    )
    return store(rejected, path)


def export_for_correction(records: DataFrame, path: str) -> None:
    """Write the raw values of all non-accepted records as order CSV files that can be reloaded."""
    invalid = filter_by_verdict(
        validate_orders(records, keep_text=True), REJECTED, UNCLASSIFIED
    )
    write_text_table(invalid.select(*map(original, FIELDS)).toDF(*FIELDS), path)


def evaluate_rule_sets(
    df: DataFrame, rule_sets: dict[str, RuleSet], key: str
) -> DataFrame:
    """Return each row's `verdict` and `n_failed` for each `rule_set`, in a single pass."""
    results = F.array(
        *(
            F.struct(F.lit(name), rules.verdict, rules.n_failed)
            for name, rules in rule_sets.items()
        )
    )
    results = results.cast(
        "array<struct<rule_set string, verdict string, n_failed int>>"
    )
    # Use a separate projection so that checks shared by several rule sets are evaluated only once.
    evaluated = df.select(key, results.alias("results")).filter(F.lit(bool(rule_sets)))
    return evaluated.select(key, F.inline_outer("results"))


def revalidate(
    records: DataFrame, key: str, old_rules: RuleSet, new_rules: RuleSet, layers: Layers
) -> DataFrame:
    """Rebuild both datasets under new rules, and return the records whose verdict has changed.

    Starts from the raw records, because previously unclassified records are in neither dataset.
    The input is read and cast once for both datasets and the list of changes.
    """
    baseline = old_rules.judge(cast_orders(records)).withColumnRenamed(
        "verdict", "old_verdict"
    )
    verdict_changes = None

    def capture_changes(changed: DataFrame) -> None:
        nonlocal verdict_changes
        new_verdict = F.col("verdict").alias("new_verdict")
        verdict_changes = materialize(changed.select(key, "old_verdict", new_verdict))

    layers.overwrite(new_rules.judge(baseline), on_changes=capture_changes)
    return verdict_changes


def learn_rules(df: DataFrame, path: str) -> DataFrame:
    """Infer rules for the order fields from an exploration table, then store and return them."""
    return store(suggest_rules(df.select(*FIELDS), MEASURES), path)


def compare_with_learned_rules(
    records: DataFrame, key: str, suggestions: DataFrame
) -> DataFrame:
    """Return each record's `verdict`, plus `learned_verdict` and `n_failed` from suggested rules.

    Exploration treats dates as strings, so a learned date format is checked against the raw value.
    """

    def retarget(rule: Rule) -> Rule:
        is_text_rule = isinstance(rule, Shape | Membership)
        return replace(rule, column=original(rule.column)) if is_text_rule else rule

    learned = RuleSet(map(retarget, compile_suggestions(suggestions, FIELD_TYPES)))
    return validate_orders(records, keep_text=True).select(
        key,
        learned.verdict.alias("learned_verdict"),
        learned.n_failed.alias("n_failed"),
        "verdict",
    )
