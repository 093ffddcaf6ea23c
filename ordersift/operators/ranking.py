"""Order-dependent operators for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.workspace import checkpoint_eagerly

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their one-based rank in `place`.

    `order_by` must define a total order. Each partition is reduced to its local top `k` per group
    before the final ranking. Spark does this automatically up to the window group limit threshold;
    for larger `k`, it is done explicitly here.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", rank).filter(F.col("place") <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return rank_and_limit(df, *keys)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` preceding each row in its group.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned into
    evenly sized partitions, and only each partition's last value is carried forward to later ones.
    `order_by` must define a total order within each group, and the keys must not be null.
    """
    repartitioned = df.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint_eagerly(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )

    def lag_non_null(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value_col, ignorenulls=True).over(window)

    partition_keys = [*keys, "_slice"]
    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    last_values = checkpointed.groupBy(*partition_keys).agg(
        F.max_by(value_col, sort_key).alias(value_col)
    )
    carryover = last_values.select(
        *partition_keys, lag_non_null(keys, ["_slice"]).alias("_carried")
    )
    previous = F.coalesce(lag_non_null(partition_keys, order_by), "_carried")
    return (
        checkpointed.join(carryover, partition_keys)
        .withColumn(output_col, previous)
        .drop("_slice", "_carried")
    )
