"""Queries that cast, validate and split order records."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators.rules import (
    REJECTED,
    Membership,
    NotNull,
    Pattern,
    Range,
    RuleSet,
    filter_by_verdict,
)
from ordersift.orders import (
    FIELD_TYPES,
    FIELDS,
    ORDER_RULES,
    validate_orders,
    get_valid_orders,
    cast_orders,
)
from ordersift.plans import quality, validation
from ordersift.plans.repairs import recoverable_records
from ordersift.queries.inputs import raw_orders
from ordersift.retries import RetryPolicy
from ordersift.sources.csv_files import read_by_position
from ordersift.sources.layers import Layers
from ordersift.sources.rule_table import RuleCatalog, load_rule_sets
from ordersift.sources.tables import read_table
from ordersift.workspace import create_work_folder

# Rules for the `orders` table, which has one row per order and a different schema from the files.
ORDER_HEAD_RULES = RuleSet(
    [
        NotNull("o_orderdate"),
        Pattern("o_orderpriority", r"^[1-5]-[A-Z]+$"),
        Membership("o_orderstatus", ("F", "O", "P")),
        Range("o_totalprice", 0, 450_000),
    ]
)


def cast_order_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast all 21 fields of each record. Unparseable values become null instead of raising."""
    return cast_orders(_load_records(spark, sf_dir))


def order_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's verdict with its counts of failed and unknown rules."""
    return cast_orders(raw_orders(spark, sf_dir)).select(
        "line_id",
        ORDER_RULES.verdict.alias("verdict"),
        ORDER_RULES.n_failed.alias("n_failed"),
        ORDER_RULES.n_unknown.alias("n_unknown"),
    )


def accepted_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed records that pass every rule, including duplicates."""
    return get_valid_orders(_load_records(spark, sf_dir))


def rejected_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reject dataset: the typed records that fail at least one rule."""
    return filter_by_verdict(validate_orders(_load_records(spark, sf_dir)), REJECTED)


def rejects_with_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the rejected records and return the rules that each one violated."""
    quarantined_df = validation.quarantine_rejects(
        raw_orders(spark, sf_dir), create_work_folder(spark, "rejects")
    )
    return quarantined_df.select(
        "line_id", "upload_id", "failed_rules", "unknown_rules"
    )


def unclassified_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records that are neither accepted nor rejected, with the cause for each."""
    return quality.find_unclassified_records(raw_orders(spark, sf_dir))


def recoverable_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records that would be accepted after normalizing whitespace, case and formats."""
    return recoverable_records(raw_orders(spark, sf_dir))


def lossless_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route unclassified records to the rejects so none are dropped, and return both datasets."""
    layers = Layers.below(create_work_folder(spark, "lossless"))
    output_df = validation.split_without_loss(_load_records(spark, sf_dir), layers)
    return output_df.select("line_id", "layer", *FIELDS)


def trial_run_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 10 accepted and 50 rejected records of a full run with default paths."""
    preview_df = validation.trial_run(_load_records(spark, sf_dir), order_by="line_id")
    return preview_df.select("line_id", "layer", *FIELDS)


def restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored record's layer after a run is interrupted between writes and retried."""
    layers = Layers.below(create_work_folder(spark, "restart"))
    validation.simulate_restart(
        _load_records(spark, sf_dir), layers, RetryPolicy(first_wait_seconds=0)
    )
    return layers.read(spark, "line_id bigint").select("line_id", "layer")


def reject_export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export non-accepted records to CSV for their senders to correct, and read them back."""
    export_dir = create_work_folder(spark, "corrections")
    validation.export_for_correction(raw_orders(spark, sf_dir), export_dir)
    return read_by_position(spark, [export_dir], FIELDS).select(*FIELDS)


def rule_set_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's verdict under every rule set in the `rule_sets` table."""
    typed_df = cast_orders(raw_orders(spark, sf_dir))
    return validation.evaluate_rule_sets(
        typed_df, _load_rule_catalog(spark, sf_dir).sets, "line_id"
    )


def revalidate_after_rule_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load history under current rules, revalidate with 'proposed', and return changed verdicts."""
    records = _load_records(spark, sf_dir)
    layers = Layers.below(create_work_folder(spark, "revalidation"))
    layers.overwrite(validate_orders(records))
    proposed_rules = _load_rule_catalog(spark, sf_dir).sets.get("proposed", RuleSet([]))
    return validation.revalidate(
        records, "line_id", ORDER_RULES, proposed_rules, layers
    )


def validate_other_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the verdict and failed rules for each row of the `orders` table."""
    return read_table(spark, sf_dir, "orders").select(
        "o_orderkey",
        ORDER_HEAD_RULES.verdict.alias("verdict"),
        ORDER_HEAD_RULES.failed_rules.alias("failed_rules"),
    )


def _load_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return raw_orders(spark, sf_dir).select("line_id", *FIELDS)


def _load_rule_catalog(spark: SparkSession, sf_dir: str) -> RuleCatalog:
    return load_rule_sets(read_table(spark, sf_dir, "rule_sets"), FIELD_TYPES)
