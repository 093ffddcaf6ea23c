"""The two outputs of a validation run: the silver dataset and the reject dataset."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.functions.routing import REJECT, SILVER
from ordersift.operators.rules import ACCEPTED, REJECTED, UNCLASSIFIED, verdict_counts
from ordersift.retries import RetryPolicy
from ordersift.sources.storage import (
    list_subfolders,
    qualify_path,
    staging_folder,
    without_globs,
)
from ordersift.sources.tables import (
    read_dataset,
    read_or_empty,
    commit_staged,
    rollback_staged,
)
from ordersift.workspace import shared_folder


@dataclass(frozen=True)
class Layers:
    output_path: str
    reject_path: str

    @classmethod
    def below(cls, root: str) -> "Layers":
        return cls(f"{root}/{SILVER}", f"{root}/{REJECT}")

    def overwrite(
        self,
        validated_df: DataFrame,
        keep_unclassified: bool = False,
        between_writes: Callable[[], None] = lambda: None,
        on_changes: Callable[[DataFrame], None] | None = None,
        retry: RetryPolicy = RetryPolicy(retries=0),
    ) -> dict[str, int]:
        """Overwrite both datasets from `validated_df` and return its `verdict_counts`.

        Unclassified rows are dropped unless `keep_unclassified` routes them to the reject dataset.
        The input is evaluated once and written to a staging folder, and the datasets are modified
        only after staging succeeds. `between_writes` is called after silver is committed, to
        report progress or inject a failure.

        If `on_changes` is given, the input must also have an `old_verdict` column, which is not
        stored. The callback runs before the commits, receives the rows whose verdict changed, and
        must consume them before it returns.

        Each `retry` overwrites both datasets again from the staged data. `validated_df` is
        recomputed only if staging was incomplete or the staged files have since been lost.
        """
        spark, staged, exit_stack = validated_df.sparkSession, None, ExitStack()
        require_disjoint_paths(spark, self.output_path, self.reject_path)

        def stage_and_commit() -> dict[str, int]:
            nonlocal staged
            if not (staged and self._take_back(staged)):
                staging_path = exit_stack.enter_context(
                    staging_folder(spark, shared_folder(spark))
                )
                staged = _stage(
                    validated_df,
                    staging_path,
                    keep_unclassified,
                    changes_apart=bool(on_changes),
                )
            if on_changes:
                on_changes(staged.changes())
            commit_staged(staged.silver, self.output_path)
            between_writes()
            commit_staged(staged.reject, self.reject_path)
            return staged.counts

        with exit_stack:
            return retry.run(stage_and_commit)

    def read_layer(
        self, spark: SparkSession, layer: str, schema: StructType | str
    ) -> DataFrame:
        """Read one dataset, prepending a `layer` column with its name."""
        path = {SILVER: self.output_path, REJECT: self.reject_path}[layer]
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(without_globs(path)).select(
            F.lit(layer).alias("layer"), "*"
        )

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        return self.read_layer(spark, SILVER, schema).union(
            self.read_layer(spark, REJECT, schema)
        )

    def _take_back(self, staged: "_Staged") -> bool:
        datasets = [
            (staged.silver, self.output_path),
            (staged.reject, self.reject_path),
        ]
        return all(rollback_staged(df, path) for df, path in datasets)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise `ValueError` if any paths are equal or nested, since an overwrite would lose data."""
    folders = sorted(f"{qualify_path(spark, path)}/" for path in paths)
    for outer, inner in zip(folders, folders[1:]):
        if inner.startswith(outer):
            raise ValueError(f"The paths {outer} and {inner} overlap")


class _Staged:
    """The data that `_stage` wrote to `folder`, and the `verdict_counts` of its full input."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, counts: dict[str, int]
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.counts = counts
        self.silver, self.reject = self._layer(SILVER), self._layer(REJECT)

    def changes(self) -> DataFrame:
        """Return the rows whose verdict changed, scanning only their partitions."""
        df = read_dataset(self.spark, self.folder, f"{self.schema}, verdict string")
        verdict_parts = F.split("verdict", "-")
        verdict_columns = {"old_verdict": verdict_parts[0], "verdict": verdict_parts[1]}
        return df.filter(F.size(verdict_parts) > 1).withColumns(verdict_columns)

    def _layer(self, layer: str) -> DataFrame:
        change_partitions = [
            name
            for name in list_subfolders(self.spark, self.folder)
            if name.endswith(f"-{layer}")
        ]
        paths = [
            f"{self.folder}/{name}" for name in (f"verdict={layer}", *change_partitions)
        ]
        dfs = (read_or_empty(self.spark, path, self.schema) for path in paths)
        return reduce(DataFrame.union, dfs)


def _stage(
    validated_df: DataFrame, folder: str, keep_unclassified: bool, changes_apart: bool
) -> _Staged:
    """Write the rows to `folder`, partitioned by layer, e.g. 'verdict=silver'.

    With `changes_apart`, a row whose verdict changed goes to a partition prefixed with its old and
    new verdicts, e.g. 'verdict=rejected-accepted-silver', even if it belongs to no layer. These
    share one column because Spark sorts each task's rows by partition, and extra partition columns
    would widen every row.
    """
    verdict = F.col("verdict")
    observation = Observation()
    reject_verdicts = (REJECTED, UNCLASSIFIED) if keep_unclassified else (REJECTED,)
    layer = F.when(verdict == ACCEPTED, SILVER).when(
        verdict.isin(*reject_verdicts), REJECT
    )
    df = validated_df.observe(observation, *verdict_counts())
    if changes_apart:
        old_verdict = F.col("old_verdict")
        partition_value = F.when(
            old_verdict != verdict, F.concat_ws("-", old_verdict, verdict, layer)
        ).otherwise(layer)
        df = df.withColumn("verdict", partition_value).drop("old_verdict")
    else:
        df = df.withColumn("verdict", layer)
    df.dropna(subset="verdict").write.parquet(folder, "append", partitionBy="verdict")
    schema = df.drop("verdict").schema.toNullable().toDDL()
    return _Staged(validated_df.sparkSession, folder, schema, observation.get)
