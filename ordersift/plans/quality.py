"""Data quality reports on why order records fail validation, and on bad data that passes it.

`records` are raw string records with a unique `line_id` and their source `upload_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import fingerprint, is_finite
from ordersift.operators.columns import melt, melt_numbers, melt_text
from ordersift.operators.frequencies import get_most_frequent
from ordersift.operators.histograms import Axis
from ordersift.operators.ranking import top_k
from ordersift.operators.rules import (
    ACCEPTED,
    REJECTED,
    UNCLASSIFIED,
    Membership,
    Pattern,
    Range,
    RuleSet,
    fails,
    filter_by_verdict,
    is_failed_or_unknown,
    verdict_counts,
)
from ordersift.orders import (
    CAST_FIELDS,
    FIELD_TYPES,
    FIELDS,
    ORDER_RULES,
    validate_orders,
    original,
    get_valid_orders,
    cast_orders,
)
from ordersift.sources.tables import constant_table

# Expected values for these fields. Validation does not reject other values.
SEGMENTS = ("Consumer", "Corporate", "Home Office")
SUB_CATEGORIES = (
    "Bookcases",
    "Chairs",
    "Labels",
    "Tables",
    "Storage",
    "Furnishings",
    "Art",
    "Phones",
    "Binders",
    "Appliances",
    "Paper",
    "Accessories",
    "Envelopes",
    "Fasteners",
    "Supplies",
    "Machines",
    "Copiers",
)
EXPECTED_DOMAINS = RuleSet(
    [
        Membership("segment", SEGMENTS),
        Membership("sub_category", SUB_CATEGORIES),
        Pattern("postal_code", r"^[0-9]{5}\z"),
    ]
)


def count_cast_failures(records: DataFrame) -> DataFrame:
    """Count the missing, unparseable, truncated and non-finite values in each cast field."""

    def build_counts(field: str) -> Column:
        text = F.col(original(field))
        value = F.col(field)
        type_name = FIELD_TYPES[field]
        is_truncated = (
            value.isNotNull() & text.contains(".") & text.rlike(r"\.0*+[1-9]")
        )
        return F.struct(
            F.lit(field).alias("column_name"),
            (F.count("*") - F.count(text)).alias("n_absent"),
            (F.count(text) - F.count(value)).alias("n_unreadable"),
            F.count(value).alias("n_typed"),
            F.count_if(is_truncated if type_name == "int" else F.lit(False)).alias(
                "n_truncated"
            ),
            F.count_if(
                ~is_finite(value) if type_name == "double" else F.lit(False)
            ).alias("n_not_finite"),
        )

    summary = F.array(*map(build_counts, CAST_FIELDS)).alias("fields")
    return cast_orders(records, keep_text=True).agg(summary).select(F.inline("fields"))


def find_unclassified_records(records: DataFrame) -> DataFrame:
    """Return the typed unclassified records with their unknown rules and a `cause`.

    The cause is 'absent' if the affected fields were empty, 'unreadable' if they failed to cast,
    or 'both'.
    """
    unclassified = filter_by_verdict(
        validate_orders(records, keep_text=True), UNCLASSIFIED
    )
    # No rule fails for these records, so each null in a checked field means an unknown outcome.
    rule_fields = [rule.column for rule in ORDER_RULES]
    any_missing = F.greatest(*(F.isnull(original(field)) for field in rule_fields))
    cast_fields = [field for field in rule_fields if field in CAST_FIELDS]
    any_cast_failed = F.greatest(
        *(F.isnull(field) & F.isnotnull(original(field)) for field in cast_fields)
    )
    cause = (
        F.when(~any_cast_failed, "absent")
        .when(~any_missing, "unreadable")
        .otherwise("both")
    )
    unknown_rules = ORDER_RULES.unknown_rules.alias("unknown_rules")
    return unclassified.select("line_id", unknown_rules, cause.alias("cause"), *FIELDS)


def count_rule_outcomes(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count passed, failed and unknown rows per rule, and the rows excluded by that rule alone."""
    # Few distinct outcome combinations occur, so aggregating first leaves few rows to explode.
    combinations = df.groupBy(F.array(*rules.outcomes).alias("outcomes")).count()
    n_violations = F.size(F.array_remove("outcomes", True)).alias("n_objections")
    outcomes = combinations.select(
        "count",
        n_violations,
        F.posexplode_outer("outcomes").alias("position", "outcome"),
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    outcome = F.col("outcome")
    totals = outcomes.groupBy("position").agg(
        count_where(outcome).alias("n_passed"),
        count_where(fails(outcome)).alias("n_failed"),
        count_where(outcome.isNull()).alias("n_unknown"),
        count_where(is_failed_or_unknown(outcome) & (F.col("n_objections") == 1)).alias(
            "n_sole_cause"
        ),
    )
    labels = [(position, rule.column, rule.kind) for position, rule in enumerate(rules)]
    all_rules = constant_table(
        df.sparkSession, labels, "position int, rule_name string, kind string"
    )
    return all_rules.join(totals, "position", "left").fillna(0).drop("position")


def count_failure_combinations(records: DataFrame) -> DataFrame:
    """Count non-accepted records by their exact combination of failed and unknown rules."""
    invalid = filter_by_verdict(
        validate_orders(records), REJECTED, UNCLASSIFIED
    ).withColumns(
        {
            "failed_rules": ORDER_RULES.failed_rules,
            "unknown_rules": ORDER_RULES.unknown_rules,
        }
    )
    return _count_across_uploads(invalid, ["failed_rules", "unknown_rules"])


def find_top_invalid_values(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent raw values, including null, that do not pass each rule."""
    invalid = filter_by_verdict(
        validate_orders(records, keep_text=True), REJECTED, UNCLASSIFIED
    )
    counts = (
        _explode_rule_violations(invalid, ORDER_RULES)
        .groupBy("column_name", "value")
        .count()
    )
    ranked = get_most_frequent(counts.withColumnRenamed("count", "n_rows"), k)
    return ranked.selectExpr(
        "column_name AS rule_name", "place", "value AS raw_value", "n_rows"
    )


def find_unexpected_values(
    records: DataFrame, domains: RuleSet = EXPECTED_DOMAINS
) -> DataFrame:
    """Return the values in accepted records, including null, outside the expected domains."""
    violations = _explode_rule_violations(
        get_valid_orders(records), domains, keep=["line_id"]
    )
    return violations.groupBy("column_name", F.col("value").alias("field_value")).agg(
        F.count("*").alias("n_rows"), F.min("line_id").alias("first_line_id")
    )


def find_failure_hotspots(
    records: DataFrame, columns: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the `k` values with the most non-accepted records for each column."""
    n_not_accepted = F.count_if(F.col("verdict") != ACCEPTED).alias("n_not_accepted")
    counts = (
        melt_text(validate_orders(records), columns, ["verdict"])
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("field_value"))
        .agg(F.count("*").alias("n_rows"), n_not_accepted)
        .filter("n_not_accepted > 0")
    )
    ranked = top_k(
        counts, ["column_name"], [F.desc("n_not_accepted"), F.asc("field_value")], k
    )
    share = (F.col("n_not_accepted") / F.col("n_rows")).alias("not_accepted_share")
    return ranked.select(
        "column_name", "place", "field_value", "n_rows", "n_not_accepted", share
    )


def build_range_histograms(records: DataFrame, bins: int = 50) -> DataFrame:
    """Count records by verdict in equal-width bins for each range rule.

    Bins -1 and `bins` hold the values below and above the range.
    """
    ranges = [rule for rule in ORDER_RULES if isinstance(rule, Range)]
    bounds = constant_table(
        records.sparkSession,
        [(rule.column, rule.low, rule.high) for rule in ranges],
        "column_name string, low double, high double",
    )
    axis = Axis("value", bins)
    axes = F.broadcast(bounds.select("*", *axis.between(F.col("low"), F.col("high"))))
    values = melt_numbers(
        validate_orders(records), [rule.column for rule in ranges], ["verdict"]
    )
    binned = axis.with_bin(
        values.dropna(subset="value").join(axes, "column_name"), "inside"
    )
    bin_no = F.expr(
        f"CASE WHEN value < low THEN -1 WHEN value > high THEN {bins} ELSE inside END"
    )
    counts = binned.groupBy("column_name", bin_no.alias("bin_no")).agg(
        *verdict_counts()
    )

    all_bins = bounds.selectExpr(
        "column_name", f"explode(sequence(-1, {bins})) AS bin_no"
    )
    return all_bins.join(counts, ["column_name", "bin_no"], "left").fillna(0)


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Return groups of accepted records whose typed values match in every field except `row_id`."""

    def normalize(field: str) -> Column:
        match FIELD_TYPES[field]:
            case "date":
                return F.unix_date(field)
            case "double":
                return F.col(field) + 0.0  # Normalize -0.0 to 0.0.
        return F.col(field)

    content_hash = fingerprint(
        *(normalize(field) for field in FIELDS if field != "row_id")
    )
    accepted = get_valid_orders(records).withColumn("content", content_hash)
    groups = _count_across_uploads(accepted, ["content", "order_id", "product_id"])
    return groups.filter("n_rows > 1").selectExpr(
        "first_line_id", "order_id", "product_id", "n_rows AS n_copies", "n_uploads"
    )


def _explode_rule_violations(
    typed: DataFrame, rules: RuleSet, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into a `column_name` and raw `value` per failed or unknown rule."""
    checks = {
        rule.column: F.struct(is_failed_or_unknown(outcome), original(rule.column))
        for rule, outcome in zip(rules, rules.outcomes)
    }
    melted = melt(typed, checks, "struct<objects boolean, text string>", keep)
    return melted.filter("value.objects").withColumn("value", F.col("value.text"))


def _count_across_uploads(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("upload_id").alias("n_uploads"),
        F.min("line_id").alias("first_line_id"),
    )
