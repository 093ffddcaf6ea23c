"""Skew-aware joins between a large DataFrame and a lookup table with one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.values import named
from ordersift.workspace import checkpoint_eagerly

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MOST_SALTED_KEYS = 100_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, left semi or left anti equi-join on `keys`.

    The size of the lookup table is estimated first, so it should be cheap to read twice. A small
    lookup table is broadcast to avoid shuffling `df`. Otherwise both sides are shuffled with the
    hot keys salted.
    """
    lookup_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    if (lookup_bytes or 0) <= BROADCAST_BYTES:
        return _join(df, F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(*map(named, keys)).alias("_key_hash")
    # Any key past the limit has under 1/MOST_SALTED_KEYS of the rows and needs no salting.
    key_counts = df.groupBy(key_hash).count().orderBy(F.desc("count"))
    key_counts = key_counts.filter(F.col("count") > ROWS_PER_SALT).limit(
        MOST_SALTED_KEYS
    )
    n_salts = F.ceil(F.col("count") / ROWS_PER_SALT).alias("_n_salts")
    hot_keys = F.broadcast(checkpoint_eagerly(key_counts.select("_key_hash", n_salts)))

    def add_salt(side: DataFrame, salt) -> DataFrame:
        joined = side.select("*", key_hash).join(hot_keys, "_key_hash", "left")
        return joined.withColumn("_salt", salt).drop("_key_hash", "_n_salts")

    # The partition ID spreads even identical rows and, unlike a random salt, is stable on retry.
    salt_buckets = F.coalesce("_n_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.spark_partition_id(), salt_buckets))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return _join(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    conditions = [named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
