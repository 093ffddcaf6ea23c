"""Data quality reports for the order feed."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators.dependencies import find_dependency_violations
from ordersift.operators.drift import compute_frequency_drift
from ordersift.orders import ORDER_RULES, get_valid_orders, cast_orders
from ordersift.plans import quality, upload_audits
from ordersift.queries.inputs import raw_orders, uploads

HOTSPOT_FIELDS = ("customer_id", "product_id", "state")
DRIFT_FIELDS = ("ship_mode", "segment", "state", "region", "category", "sub_category")
# Functional dependencies: records that share a key should have the same values in these fields.
DETERMINED_FIELDS = {
    "order_id": ("order_date", "customer_id", "postal_code"),
    "customer_id": ("customer_name", "segment"),
    "product_id": ("category", "sub_category"),
    "state": ("region",),
}


def cast_failure_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing, unparseable, truncated and non-finite values for each typed field."""
    return quality.count_cast_failures(raw_orders(spark, sf_dir))


def rule_failure_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each rule's outcomes and the records that would be accepted without that rule."""
    return quality.count_rule_outcomes(
        cast_orders(raw_orders(spark, sf_dir)), ORDER_RULES
    )


def rule_failure_combinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count invalid records per set of violated rules to tell shifted columns from typos."""
    return quality.count_failure_combinations(raw_orders(spark, sf_dir))


def top_offending_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent invalid raw values for each rule."""
    return quality.find_top_invalid_values(raw_orders(spark, sf_dir))


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile accepted, rejected and silently dropped records and sales for each upload."""
    return upload_audits.reconcile_uploads(
        uploads(spark, sf_dir), raw_orders(spark, sf_dir)
    )


def reject_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers, products and states by number of non-accepted records."""
    return quality.find_failure_hotspots(raw_orders(spark, sf_dir), HOTSPOT_FIELDS)


def unenforced_domain_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unexpected segments, sub-categories and postal codes in accepted records."""
    return quality.find_unexpected_values(raw_orders(spark, sf_dir))


def range_rule_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of each measure by verdict, with extra bins for out-of-range values."""
    return quality.build_range_histograms(raw_orders(spark, sf_dir))


def repeated_silver_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate accepted records, within an upload or across uploads."""
    return quality.find_duplicate_records(raw_orders(spark, sf_dir))


def contradicting_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders, customers, products and states with conflicting values in accepted records."""
    return find_dependency_violations(
        get_valid_orders(raw_orders(spark, sf_dir)), DETERMINED_FIELDS
    )


def reupload_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each re-uploaded file with its previous version."""
    return upload_audits.compare_upload_versions(
        uploads(spark, sf_dir), raw_orders(spark, sf_dir)
    )


def upload_category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each upload's drift from the full feed. A bad export can pass all row-level rules."""
    return compute_frequency_drift(raw_orders(spark, sf_dir), "upload_id", DRIFT_FIELDS)


def upload_rule_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find uploads with at least 10x a rule's baseline violation rate, a sign of a bad export."""
    return upload_audits.detect_rule_spikes(raw_orders(spark, sf_dir))


def day_first_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find uploads with day-first dates and count their records accepted with the wrong date."""
    return upload_audits.detect_day_first_uploads(raw_orders(spark, sf_dir))


def late_arriving_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate accepted records by order month and arrival delay in months."""
    return upload_audits.arrival_delays(
        uploads(spark, sf_dir), raw_orders(spark, sf_dir)
    )
