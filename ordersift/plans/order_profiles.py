"""Profiles of order records by verdict, upload and customer, plus an incremental yearly profile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.functions.values import is_finite, nan_to_null, snap_to_zero
from ordersift.operators.columns import melt, melt_finite, melt_numbers, melt_text
from ordersift.operators.frequencies import count_values, mode, presence_counts
from ordersift.operators.joins import join_lookup
from ordersift.operators.moments import (
    STATISTIC_NAMES,
    STATE_SCHEMA,
    merge_states,
    moment_state_aggregates,
    derive_denoised_statistics,
    compute_states_from_counts,
)
from ordersift.operators.quantiles import compute_medians
from ordersift.operators.rules import VERDICTS
from ordersift.orders import (
    CAST_FIELDS,
    FIELD_TYPES,
    FIELDS,
    MEASURES,
    validate_orders,
    get_valid_orders,
    cast_orders,
)
from ordersift.sources.tables import constant_table, read_or_empty
from ordersift.workspace import checkpoint_eagerly, materialize

ALL_VERDICTS = "all"
MAX_COLLECTED_ROWS = 100_000

_CUSTOMER_KEYS = ["customer_id"]
_MEDIAN_COLUMNS = ("sales", "profit")
_MODE_COLUMNS = ("quantity", "sub_category")


def by_verdict(records: DataFrame) -> DataFrame:
    """Profile the distribution of each measure per verdict and overall (verdict 'all')."""
    keys = ["verdict", "column_name"]
    values = melt_numbers(validate_orders(records), MEASURES, ["verdict"])
    counts = materialize(count_values(values, keys))
    counts = counts.withColumn(
        "verdict", F.explode(F.array("verdict", F.lit(ALL_VERDICTS)))
    )

    key_pairs = [
        (verdict, name) for verdict in (*VERDICTS, ALL_VERDICTS) for name in MEASURES
    ]
    profile = (
        constant_table(
            records.sparkSession, key_pairs, "verdict string, column_name string"
        )
        .join(compute_states_from_counts(counts, keys), keys, "left")
        .join(
            compute_medians(counts.filter(is_finite(F.col("value"))), keys),
            keys,
            "left",
        )
        .withColumns(
            {**derive_denoised_statistics(), "median": snap_to_zero(F.col("median"))}
        )
        .fillna(0, ["n_values", "n_other"])
    )
    return profile.select(
        *keys, "n_values", "n_other", "mean", "median", *STATISTIC_NAMES[1:]
    )


def profile_by_upload(records: DataFrame) -> DataFrame:
    """Return missing and distinct counts per upload and typed field, plus numeric moments."""
    keys = ["upload_id", "column_name"]

    def to_numeric(field: str) -> Column:
        return (
            F.unix_date(field)
            if FIELD_TYPES[field] == "date"
            else nan_to_null(F.col(field))
        )

    def summarize_counts(values: DataFrame) -> DataFrame:
        per_column = count_values(values, keys).groupBy(*keys)
        return per_column.agg(*presence_counts(), F.count("value").alias("n_distinct"))

    typed = cast_orders(records)
    strings = melt_text(
        typed, [name for name in FIELDS if name not in CAST_FIELDS], ["upload_id"]
    )
    numbers = melt(
        typed, {name: to_numeric(name) for name in CAST_FIELDS}, "double", ["upload_id"]
    )
    counts = summarize_counts(strings).union(summarize_counts(numbers))

    measures = melt_finite(typed, ["row_id", *MEASURES], ["upload_id"])
    moments = (
        measures.groupBy(*keys)
        .agg(*moment_state_aggregates())
        .withColumns(derive_denoised_statistics())
    )
    stats = moments.select(*keys, "mean", "std_dev", "skewness", "kurtosis")
    return counts.join(stats, keys, "left")


def profile_by_customer(
    records: DataFrame, most_gathered: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Profile each customer's accepted records, with exact medians and modes at any group size.

    A customer with up to `most_gathered` records is profiled in one task, after one shuffle. Skewed
    keys, such as a walk-in account, are profiled from value counts, so their records are never
    collected in a single task.
    """
    columns = ["order_id", *_MEDIAN_COLUMNS, *_MODE_COLUMNS]
    orders = materialize(get_valid_orders(records).select(*_CUSTOMER_KEYS, *columns))
    sizes = orders.groupBy(_CUSTOMER_KEYS).count()
    skewed_keys = checkpoint_eagerly(
        sizes.filter(F.col("count") > most_gathered).select(_CUSTOMER_KEYS)
    )
    if skewed_keys.isEmpty():
        return _profile_from_rows(orders)
    unskewed = _profile_from_rows(
        join_lookup(orders, skewed_keys, _CUSTOMER_KEYS, "left_anti")
    )
    return unskewed.union(
        _profile_from_counts(
            join_lookup(orders, skewed_keys, _CUSTOMER_KEYS, "left_semi")
        )
    )


def _profile_from_rows(orders: DataFrame) -> DataFrame:
    # Shuffle the rows first, since partial aggregates would be larger than their input.
    per_customer = orders.repartition(*_CUSTOMER_KEYS).groupBy(_CUSTOMER_KEYS)
    return per_customer.agg(
        *_customer_totals(n_orders=F.size(F.collect_set("order_id")).cast("bigint")),
        *(F.median(name).alias(f"{name}_median") for name in _MEDIAN_COLUMNS),
        *(
            F.mode(name, deterministic=True).alias(f"{name}_mode")
            for name in _MODE_COLUMNS
        ),
    )


def _profile_from_counts(orders: DataFrame) -> DataFrame:
    profile = orders.groupBy(_CUSTOMER_KEYS).agg(
        *_customer_totals(F.count_distinct("order_id"))
    )
    amounts = {f"{name}_median": F.col(name) for name in _MEDIAN_COLUMNS}
    melted = melt(orders, amounts, "double", _CUSTOMER_KEYS).withColumn(
        "n_rows", F.lit(1)
    )
    medians = compute_medians(melted, [*_CUSTOMER_KEYS, "column_name"]).groupBy(
        _CUSTOMER_KEYS
    )
    profile = profile.join(
        medians.pivot("column_name", list(amounts)).max("median"), _CUSTOMER_KEYS
    )
    for name in _MODE_COLUMNS:
        counts = count_values(orders.withColumnRenamed(name, "value"), _CUSTOMER_KEYS)
        modes = counts.groupBy(_CUSTOMER_KEYS).agg(mode().alias(f"{name}_mode"))
        profile = profile.join(modes, _CUSTOMER_KEYS)
    return profile


def _customer_totals(n_orders: Column) -> list[Column]:
    is_constant = (F.count("*") > 1) & (F.min("sales") == F.max("sales"))
    return [
        F.count("*").alias("n_rows"),
        n_orders.alias("n_orders"),
        F.avg("sales").alias("sales_mean"),
        F.when(is_constant, 0.0)
        .otherwise(F.stddev_samp("sales"))
        .alias("sales_std_dev"),
    ]


class YearlyProfile:
    """A persisted profile of the measures, with a cumulative state for each load year."""

    SCHEMA = f"load_year int, column_name string, {STATE_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge(self, uploads: DataFrame, records: DataFrame) -> list[int]:
        """Merge the load years that are not yet stored, oldest first, and return those years.

        Records from stored years are ignored and may be omitted. A new year earlier than a stored
        one raises ValueError, since the later cumulative states would not include it.
        """
        stored_years = _collect_load_years(self._states())
        years = uploads.select("upload_id", F.year("uploaded_at").alias("load_year"))
        unmerged = years.filter(~F.col("load_year").isin(stored_years))
        new_records = cast_orders(join_lookup(records, unmerged, ["upload_id"]))
        values = melt_numbers(new_records, MEASURES, ["load_year"])
        per_year = checkpoint_eagerly(
            values.groupBy("load_year", "column_name").agg(*moment_state_aggregates())
        )

        new_years = _collect_load_years(per_year)
        latest = max(stored_years, default=None)
        if new_years and latest is not None and new_years[0] < latest:
            raise ValueError(
                f"{new_years[0]} cannot be merged: the profile has reached {latest}"
            )
        for year in new_years:
            previous_states = self._states().filter(F.col("load_year") == latest)
            combined = previous_states.unionByName(
                per_year.filter(F.col("load_year") == year)
            )
            # Write a single file, with one row per measure, so that each year is stored atomically.
            merged = merge_states(combined.coalesce(1), ["column_name"])
            merged.withColumn("load_year", F.lit(year)).write.parquet(
                self.path, mode="append"
            )
            latest = year
        return new_years

    def read(self) -> DataFrame:
        """Return each measure's cumulative profile up to and including each stored year."""
        profile = self._states().withColumns(derive_denoised_statistics())
        return profile.select(
            "load_year", "column_name", "n_values", "n_other", *STATISTIC_NAMES
        )

    def _states(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.SCHEMA)


def _collect_load_years(states: DataFrame) -> list[int]:
    return sorted({row.load_year for row in states.select("load_year").collect()})
