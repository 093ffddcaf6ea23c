"""Compute connected components at scale by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Neighbourhoods are never
collected: each minimum is computed with partial aggregation and joined back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.workspace import checkpoint_eagerly


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_key: str
) -> DataFrame:
    """Join rows to an aggregate on a key that may be heavily skewed.

    Spark splits skewed join partitions only if both sides come directly from a shuffle.
    Checkpointing the aggregate ensures that its side does.
    """
    return df.join(checkpoint_eagerly(aggregate_df), join_key)


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to its smallest reachable id, `component_id`.

    The smallest id of each component is omitted from the result, as are isolated nodes.
    """
    high = F.greatest(*pairs_df.columns).alias("high")
    low = F.least(*pairs_df.columns).alias("low")
    edges_df = checkpoint_eagerly(
        pairs_df.select(high, low).filter("high > low").distinct()
    )
    while not _is_star_forest(edges_df):
        # Large-star: connect a node's larger neighbours to the minimum of its neighbourhood.
        min_neighbours_df = checkpoint_eagerly(
            _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
        )
        edges_df = edges_df.join(min_neighbours_df, "low", "left")
        edges_df = checkpoint_eagerly(
            edges_df.select("high", F.coalesce("least", "low").alias("low"))
        )
        # Small-star: connect a node and its smaller neighbours to the minimum among them.
        source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges_df = join_skewed_aggregate(
            edges_df, _get_min_neighbours(edges_df), "high"
        )
        edges_df = checkpoint_eagerly(
            edges_df.select(source_node, "least").toDF("high", "low").distinct()
        )
    return edges_df.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def with_components(
    df: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the component id of the node in `node_col`."""
    lookup_df = components_df.select(
        F.col("doc_id").alias(node_col), F.col("component_id").alias(output_col)
    )
    return df.join(lookup_df, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.filter("is_high = 1 AND n > 1").count() == 0
