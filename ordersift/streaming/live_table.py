"""A Parquet table maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.sources.storage import exists
from ordersift.sources.tables import read_dataset, read_or_empty
from ordersift.workspace import cached


@dataclass(frozen=True)
class LiveTable:
    """A table with one row per key, hash-partitioned on `keys`. Only changed shards are rewritten.

    Choose `n_shards` for the table's eventual size, as it cannot be changed later. Each table must
    be written by a single stream with a single checkpoint.
    """

    path: str
    schema: str
    keys: Sequence[str]
    n_shards: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.path, self._sharded_schema).drop("shard")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace rows with existing keys.

        Overwriting a shard is not atomic, so an interruption would lose its unchanged rows. The
        merged shards are therefore staged first, and a replayed batch republishes its staged copy.
        """
        spark = batch_df.sparkSession
        staging_root = f"{self.path}/_staging/shards"
        staged_path = f"{staging_root}/batch_id={batch_id}"
        shard = F.pmod(F.hash(*self.keys), F.lit(self.n_shards))

        with cached(batch_df.withColumn("shard", shard)) as updates:
            affected_shards = [
                row.shard for row in updates.select("shard").distinct().collect()
            ]
            if not affected_shards:
                return
            if not all(
                exists(spark, p) for p in (staged_path, f"{staging_root}/_SUCCESS")
            ):
                existing = read_or_empty(spark, self.path, self._sharded_schema)
                existing = existing.filter(F.col("shard").isin(affected_shards))
                merged = existing.join(
                    updates, list(self.keys), "left_anti"
                ).unionByName(updates)
                merged = merged.withColumn("batch_id", F.lit(batch_id))
                _overwrite(merged, staging_root, "batch_id", "static")
        staged_df = read_dataset(spark, staged_path, self._sharded_schema).repartition(
            "shard"
        )
        _overwrite(staged_df, self.path, "shard", "dynamic")

    @property
    def _sharded_schema(self) -> str:
        return f"{self.schema}, shard int"


def _overwrite(
    df: DataFrame, path: str, partition_column: str, overwrite_mode: str
) -> None:
    writer = df.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)
