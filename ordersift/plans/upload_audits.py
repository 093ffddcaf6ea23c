"""Upload-level audits that reconcile record outcomes and detect faulty exports.

`records` are raw string records with their source `upload_id`. `uploads` has one row per upload,
with its `bucket`, `object_key` and `uploaded_at`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.casts import to_date
from ordersift.functions.values import fingerprint, finite, format_year_month
from ordersift.operators.joins import join_lookup
from ordersift.operators.ranking import with_previous_value
from ordersift.operators.rules import (
    ACCEPTED,
    VERDICTS,
    is_failed_or_unknown,
    verdict_counts,
)
from ordersift.orders import (
    FIELDS,
    ORDER_RULES,
    validate_orders,
    original,
    get_valid_orders,
    cast_orders,
)
from ordersift.workspace import checkpoint_eagerly


def reconcile_uploads(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Return record counts and finite sales totals by verdict for every upload in either table."""
    sales = [
        F.sum(F.when(F.col("verdict") == verdict, finite(F.col("sales")))).alias(
            f"sales_{verdict}"
        )
        for verdict in VERDICTS
    ]
    per_upload = validate_orders(records).groupBy("upload_id")
    totals = per_upload.agg(F.count("*").alias("n_records"), *verdict_counts(), *sales)
    return (
        uploads.select("upload_id", "object_key")
        .join(totals, "upload_id", "full")
        .fillna(0)
    )


def compare_upload_versions(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Count unchanged, added, removed and accepted records between consecutive upload versions.

    Only records from the compared uploads are validated, and only their fingerprints are shuffled.
    """
    history = with_previous_value(
        uploads,
        ["bucket", "object_key"],
        ["uploaded_at", "upload_id"],
        "upload_id",
        "previous",
    )
    pairs = history.filter("previous IS NOT NULL").selectExpr(
        "upload_id AS pair", "previous"
    )
    pairs = checkpoint_eagerly(pairs)
    # An upload is the new version in at most one pair and the old version in at most one other.
    sides = pairs.selectExpr(
        "pair", "stack(2, pair, true, previous, false) AS (upload_id, is_new)"
    )

    is_new = F.col("is_new")
    is_accepted = F.col("verdict") == ACCEPTED
    paired_records = join_lookup(records, sides, ["upload_id"])
    per_fingerprint = (
        validate_orders(
            paired_records.withColumn("content", fingerprint(*map(F.col, FIELDS)))
        )
        .groupBy("pair", "content")
        .agg(
            F.count_if(~is_new).alias("before"),
            F.count_if(is_new).alias("after"),
            F.count_if(~is_new & is_accepted).alias("accepted_before"),
            F.count_if(is_new & is_accepted).alias("accepted_after"),
        )
    )
    n_unchanged = F.sum(F.least("before", "after"))
    changes = per_fingerprint.groupBy("pair").agg(
        n_unchanged.alias("n_kept"),
        (F.sum("after") - n_unchanged).alias("n_added"),
        (F.sum("before") - n_unchanged).alias("n_removed"),
        F.sum("accepted_before").alias("accepted_before"),
        F.sum("accepted_after").alias("accepted_after"),
    )
    report = pairs.join(changes, "pair", "left").fillna(0)
    return report.withColumnsRenamed(
        {"pair": "upload_id", "previous": "previous_upload_id"}
    )


def detect_rule_spikes(
    records: DataFrame, spike_factor: float = 10, min_violations: int = 10
) -> DataFrame:
    """Find uploads where a rule's violation rate spikes, indicating a broken export.

    The rule's `share` must be at least `spike_factor` times its `usual_share` in all other uploads.
    Excluding the upload from its own baseline keeps a very large one from masking its spike.
    """
    violation_counts = (
        F.count_if(is_failed_or_unknown(outcome)).alias(rule.column)
        for rule, outcome in zip(ORDER_RULES, ORDER_RULES.outcomes)
    )
    per_upload = cast_orders(records).groupBy("upload_id")
    counts = checkpoint_eagerly(
        per_upload.agg(F.count("*").alias("n_records"), *violation_counts)
    )
    per_rule = counts.unpivot(
        ["upload_id", "n_records"], None, "rule_name", "n_kept_out"
    )
    # Safe to broadcast: there is one total per rule, regardless of the number of uploads.
    totals = per_rule.groupBy("rule_name").agg(
        F.sum("n_records").alias("all_records"),
        F.sum("n_kept_out").alias("all_kept_out"),
    )
    rates = per_rule.join(F.broadcast(totals), "rule_name").selectExpr(
        "upload_id",
        "rule_name",
        "n_records",
        "n_kept_out",
        "n_kept_out / n_records AS share",
        "try_divide(all_kept_out - n_kept_out, all_records - n_records) AS usual_share",
    )
    is_spike = F.col("share") >= spike_factor * F.col("usual_share")
    return rates.filter(is_spike & (F.col("n_kept_out") >= min_violations))


def detect_day_first_uploads(records: DataFrame) -> DataFrame:
    """Find uploads where more order dates parse only as day-first than only as month-first.

    In these uploads, dates up to the 12th of a month pass every rule with day and month swapped.
    `n_misdated` counts the accepted records affected.
    """
    swapped_text = F.regexp_replace(
        original("order_date"), "^([0-9]+)/([0-9]+)/", "$2/$1/"
    )
    parsed = F.col("order_date")
    swapped = F.col("swapped")
    return (
        validate_orders(records, keep_text=True)
        .withColumn("swapped", swapped_text)
        .withColumn("swapped", to_date(swapped))
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(parsed.isNull() & swapped.isNotNull()).alias("n_day_first"),
            F.count_if(parsed.isNotNull() & swapped.isNull()).alias("n_month_first"),
            F.count_if((F.col("verdict") == ACCEPTED) & (parsed != swapped)).alias(
                "n_misdated"
            ),
        )
        .filter("n_day_first > n_month_first")
    )


def arrival_delays(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate accepted records and their sales by `order_month` and arrival delay in months.

    This shows how long late-arriving data keeps changing a month's totals. Records without a
    matching upload are excluded.
    """
    joined = join_lookup(
        get_valid_orders(records),
        uploads.select("upload_id", "uploaded_at"),
        ["upload_id"],
    )
    upload_month, order_month = (
        12 * F.year(name) + F.month(name) for name in ("uploaded_at", "order_date")
    )
    month_label = format_year_month(F.col("order_date")).alias("order_month")
    return joined.groupBy(
        month_label, (upload_month - order_month).alias("months_late")
    ).agg(F.count("*").alias("n_rows"), F.sum("sales").alias("sales_total"))
