"""A partitioned Parquet table for frequent small appends and partition-pruned reads."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersift.sources import storage
from ordersift.sources.tables import constant_table

_SMALL_FILE_THRESHOLD_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Journal:
    """A table partitioned into `<partition>=<value>` folders by `key`, a short, path-safe string.

    A partition with more than `most_small_files` small files is compacted: it is rewritten with
    the rows that `condense` returns. Concurrent appends are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    key: Column
    condense: Callable[[DataFrame], DataFrame] = lambda df: df
    most_small_files: int = 16

    def partitions(self) -> set[str]:
        """Return the partition values that have data."""
        return self._values_in(self.path) | self._values_in(self._compacted)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        requested = self.partitions() if partitions is None else set(partitions)
        live = self._values_in(self.path)
        # Partition overwrite is not atomic. If it was interrupted, fall back to the staged copy.
        folders = [self._folder(self.path, value) for value in requested & live]
        staged_only = (requested - live) & self._values_in(self._compacted)
        return self._scan(
            folders + [self._folder(self._compacted, value) for value in staged_only]
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that `df` would be written to."""
        values = df.select(self.key).distinct().collect() if self.partitions() else []
        return self.read(value for (value,) in values)

    def append(self, df: DataFrame) -> None:
        """Append `df`, then compact any affected partitions that have too many small files.

        `df` is evaluated twice, so it should be cheap to recompute.
        """
        existing = self.partitions()
        self._publish(existing - self._values_in(self.path))
        empty_df = self._scan([])
        observation = Observation()
        keyed_df = df.select(*empty_df.columns, self.key.alias(self.partition))
        # Range partitioning keeps a small partition in one task and splits a large one up.
        parallelism = self.spark.sparkContext.defaultParallelism
        keyed_df = keyed_df.repartitionByRange(
            parallelism, self.partition, empty_df.columns[0]
        )
        keyed_df = keyed_df.observe(
            observation, F.collect_set(self.partition).alias("values")
        )
        keyed_df.write.parquet(self.path, mode="append", partitionBy=self.partition)
        if to_compact := set(
            filter(self._is_crowded, existing & set(observation.get["values"]))
        ):
            self._overwrite(
                self.condense(self.read(to_compact)), self._compacted, "static"
            )
            self._publish(to_compact)

    @property
    def _compacted(self) -> str:
        return f"{self.path}/_compacted"

    def _folder(self, parent: str, value: str) -> str:
        return f"{parent}/{self.partition}={value}"

    def _values_in(self, parent: str) -> set[str]:
        names = (
            name.partition("=") for name in storage.list_subfolders(self.spark, parent)
        )
        return {value for partition, _, value in names if partition == self.partition}

    def _is_crowded(self, value: str) -> bool:
        n_files, n_bytes = storage.get_content_summary(
            self.spark, self._folder(self.path, value)
        )
        return n_files > self.most_small_files + n_bytes // _SMALL_FILE_THRESHOLD_BYTES

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return constant_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(storage.without_globs, folders))

    def _publish(self, partitions: set[str]) -> None:
        if partitions:
            df = self._scan(
                [self._folder(self._compacted, value) for value in partitions]
            )
            self._overwrite(df, self.path, "dynamic")

    def _overwrite(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        keyed_df = df.withColumn(self.partition, self.key).hint(
            "rebalance", self.partition
        )
        writer = keyed_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode="overwrite", partitionBy=self.partition)
