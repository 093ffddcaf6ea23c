"""Exact medians and quantiles for groups of any size, by histogram refinement without a full sort.

The first pass buckets each group's values into the cells of a fixed logarithmic grid to locate the
cell containing each target rank. Later passes subdivide only that cell, until few enough values
remain to sort. Every pass aggregates before the shuffle, and tasks sort only grid cells, never the
rows of a group. Two passes are enough for millions of distinct values, three for billions.

All functions take value counts: the group `keys`, a finite double `value`, and its count `n_rows`.
A value may appear more than once. The counts are read in every pass, so they should be
materialized.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly

FINE_CELLS = 65_536

# Cells are about 3% wide. The log of a double exceeds -750, so adding 750 keeps the signs separate.
_COARSE_CELL_EXPR = "if(value = 0, 0, int(signum(value) * 32 * (ln(abs(value)) + 750)))"


def get_values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    ranks_fn: Callable[[Column], Column],
    fine_cells: int = FINE_CELLS,
) -> DataFrame:
    """Return one row per group with `n_values` and `at_rank`, a map from zero-based rank to value.

    `ranks_fn` takes the group size and returns an array of the ranks to look up.
    """
    bucketed = counts.select(
        *keys, "value", "n_rows", F.expr(_COARSE_CELL_EXPR).alias("coarse")
    )

    def refine_cells(target_cells: DataFrame, fine_expr: str) -> DataFrame:
        """Subdivide each cell from `low` to `high` and keep the subcell containing its rank."""
        unresolved = target_cells.filter("low < high").drop("n_rows", "n_entries")
        candidates = join_lookup(bucketed, unresolved, [*keys, "coarse"])
        candidates = candidates.filter("value BETWEEN low AND high").withColumn(
            "fine", F.expr(fine_expr)
        )
        search_keys = [*keys, "coarse", "n_values", "rank", "before"]
        cells = _count_cells(candidates, search_keys, "fine", offset=F.col("before"))
        return target_cells.filter("low = high").unionByName(
            _filter_cells_by_rank(cells).drop("fine")
        )

    cells = (
        _count_cells(bucketed, keys, "coarse", offset=F.lit(0))
        .withColumn("n_values", F.sum("n_rows").over(Window.partitionBy(*keys)))
        .withColumn("rank", F.explode(F.array_distinct(ranks_fn(F.col("n_values")))))
    )
    target_cells = checkpoint_eagerly(_filter_cells_by_rank(cells))
    while not target_cells.filter(f"low < high AND n_entries > {fine_cells}").isEmpty():
        equal_width_expr = f"floor((value - low) / (high - low) * {fine_cells})"
        target_cells = checkpoint_eagerly(refine_cells(target_cells, equal_width_expr))

    # The final pass uses one cell per distinct value.
    at_rank = F.expr("map_from_entries(collect_list(struct(rank, low))) AS at_rank")
    return refine_cells(target_cells, "value").groupBy(*keys, "n_values").agg(at_rank)


def compute_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact `median` per group, averaging the two middle values for even counts."""
    return compute_quantiles(counts, keys, [500]).select(
        *keys, F.col("quantile").alias("median")
    )


def compute_quantiles(
    counts: DataFrame, keys: Sequence[str], per_mille: Sequence[int]
) -> DataFrame:
    """Compute the exact, linearly interpolated `quantile` and `n_values` per group and level."""
    levels = F.lit(list(per_mille))

    def get_adjacent_ranks(n_values: Column, level: Column) -> Column:
        position = (n_values - 1) * level
        return F.array(
            divide_by_thousand(position), divide_by_thousand(position, round_up=True)
        )

    def get_target_ranks(n_values: Column) -> Column:
        return F.flatten(
            F.transform(levels, lambda level: get_adjacent_ranks(n_values, level))
        )

    # Clamp the result so that rounding error cannot push it outside the two adjacent values.
    interpolated = F.expr(
        "greatest(below, least(above, below * (1 - share) + above * share))"
    )
    return (
        get_values_at_ranks(counts, keys, get_target_ranks)
        .withColumn("per_mille", F.explode(levels))
        .withColumn("ranks", get_adjacent_ranks(F.col("n_values"), F.col("per_mille")))
        .selectExpr(
            "*",
            "at_rank[ranks[0]] AS below",
            "at_rank[ranks[1]] AS above",
            "(n_values - 1) * per_mille % 1000 / 1000 AS share",
        )
        .select(*keys, "per_mille", interpolated.alias("quantile"), "n_values")
    )


def divide_by_thousand(dividend: Column, round_up: bool = False) -> Column:
    """Divide an integer by 1000, using integer arithmetic to avoid off-by-one ranks."""
    return F.call_function("div", dividend + 999 if round_up else dividend, F.lit(1000))


def _count_cells(
    counts: DataFrame, keys: Sequence[str], cell: str, offset: Column
) -> DataFrame:
    """Compute each cell's `low` and `high` values, size, and preceding row count (`before`)."""
    cells = counts.groupBy(*keys, cell).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_entries"),
    )
    running_total = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("low"))
    return cells.withColumn("before", offset + running_total - F.col("n_rows"))


def _filter_cells_by_rank(cells: DataFrame) -> DataFrame:
    return cells.filter("before <= rank AND rank < before + n_rows")
