"""Per-file outputs: each source file has its own silver and reject folders under a shared root.

Spark's writer cannot overwrite these folders: their names come from the data, there are too many
to run one job each, and they can be nested. Instead, a single job writes all new versions to a
staging folder. Only after that succeeds do tasks move each version's files into place.

Data from earlier runs is never deleted. Replaced files are moved to `<root>/_superseded/<run>/`
so that a load can be rolled back.
"""

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ordersift.functions.routing import SCHEME
from ordersift.operators.joins import join_lookup
from ordersift.operators.ranking import top_k
from ordersift.operators.rules import ACCEPTED, REJECTED
from ordersift.orders import validate_orders
from ordersift.retries import RetryPolicy
from ordersift.sources import storage
from ordersift.sources.journal import Journal
from ordersift.sources.listing import repartition_files, flat_map_rows, list_files
from ordersift.sources.order_files import FAILED, LOADED
from ordersift.sources.parquet_parts import serialize_parquet, read_parts, write_parts
from ordersift.sources.tables import constant_table
from ordersift.workspace import checkpoint_eagerly

_LEDGER_SCHEMA = (
    "output_path string, version_at bigint, version_no bigint, source string, status string,"
    " reason string"
)
_ROUTES = {ACCEPTED: "output_path", REJECTED: "reject_path"}
# Hidden files and folders, which Spark's file sources skip.
_HIDDEN = r"/(\.|_[^/=]*(/|\z))"
_PART_FILE = re.compile(r"part-.*\.parquet")


class RoutedFolders:
    """The output folders under `root`, which maps to 's3://', and a ledger of their loads.

    Loads are described by a DataFrame of versions with `output_path`, `reject_path`, a `source`
    string, and the ordering columns `version_at` and `version_no`. Concurrent loads into the same
    root are not supported. A load reads only the ledger shards that its folders hash to, so the
    shard count cannot be changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        retry: RetryPolicy = RetryPolicy(),
        ledger_shards: int = 16,
    ):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.retry = retry
        shard = F.pmod(F.xxhash64("output_path"), F.lit(ledger_shards)).cast("string")
        path = f"{self.root}/_ledger/loads"
        self.ledger = Journal(
            spark, path, _LEDGER_SCHEMA, "shard", shard, _compact_ledger
        )

    def held(self) -> DataFrame:
        """Return the currently loaded version for each `output_path`."""
        return get_latest_versions(self.ledger.read().where(_was_loaded()))

    def problems(self) -> DataFrame:
        """Return every version that was ever skipped or failed, with its `status` and `reason`."""
        return self.ledger.read().where(~_was_loaded()).distinct()

    def history_of(self, versions_df: DataFrame) -> DataFrame:
        """Return the ledger entries for these output paths without shuffling any other entries."""
        if not self.ledger.partitions():
            return self.ledger.read()
        paths_df = checkpoint_eagerly(versions_df.select("output_path"))
        return join_lookup(
            self.ledger.read_beside(paths_df), paths_df, ["output_path"], "left_semi"
        )

    def due(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version per `output_path`, unless it or a newer one is loaded."""
        latest_df = with_loaded_version(
            get_latest_versions(versions_df), self.history_of(versions_df)
        )
        return latest_df.where(is_newer_than_loaded()).drop("held")

    def load(
        self,
        versions_df: DataFrame,
        records_df: DataFrame,
        key: str,
        columns: Sequence[str],
        scattered: bool = True,
    ) -> DataFrame:
        """Overwrite the output folders in `versions_df`, leaving all other folders untouched.

        `versions_df` has one row per output path and joins to the raw `records_df` on `key`. Only
        matching records are cast and validated, and their `columns` are written. If `scattered`
        is set, records are first rebalanced by source, splitting large sources across partitions.

        Returns the versions with `status`, `reason`, `n_accepted` and `n_rejected`, and appends
        them to the ledger. A version that fails to publish is rolled back and retried. If it still
        fails, its folders keep their previous contents and the other versions are still loaded.
        """
        versions_df = checkpoint_eagerly(
            versions_df.withColumn("slot", F.monotonically_increasing_id())
        )
        matched_df = join_lookup(records_df, versions_df.select(key, "slot"), [key])
        validated_df = validate_orders(
            matched_df.hint("rebalance", "slot") if scattered else matched_df
        )
        output_df = validated_df.where(F.col("verdict").isin(*_ROUTES)).select(
            *columns, "slot", "verdict"
        )
        empty_table = to_arrow_schema(output_df.select(*columns).schema).empty_table()

        with storage.staging_folder(
            self.spark, f"{self.root}/_staging"
        ) as staging_path:
            parts = write_parts(output_df, ["slot", "verdict"], staging_path).groupBy(
                "slot"
            )
            parts = parts.agg(
                F.collect_list(F.struct("verdict", "part", "n_rows")).alias("_parts")
            )
            staged_df = checkpoint_eagerly(versions_df.join(parts, "slot", "left"))
            publish = partial(
                _publish,
                self.root,
                staging_path,
                serialize_parquet(empty_table).to_pybytes(),
            )
            result_schema = "n_accepted bigint, n_rejected bigint, error string"
            results_df = self.retry.run_rows(
                lambda df: flat_map_rows(
                    repartition_files(df, "slot"), publish, result_schema
                ),
                staged_df.select(*versions_df.columns, "_parts"),
            )
        status = F.when(F.isnull("error"), LOADED).otherwise(FAILED)
        results_df = results_df.withColumns(
            {"status": status, "reason": F.col("error")}
        )
        self.ledger.append(results_df)
        return results_df.drop("slot", "_parts", "error")

    def read(self, schema: str, *layers: str) -> DataFrame:
        """Read the given layers recursively, adding each row's `folder` as an 's3://' path."""
        buckets = storage.list_subfolders(self.spark, self.root)
        base_paths = [
            f"{self.root}/{bucket}/{layer}" for bucket in buckets for layer in layers
        ]
        if not base_paths:
            return constant_table(self.spark, [], f"folder string, {schema}")
        rel_path = F.substr("path", F.lit(len(self.root) + 2))
        key = storage.decode_object_key(F.regexp_extract(rel_path, "(?s)^.*/", 0))
        files_df = list_files(self.spark, base_paths).where(
            ~rel_path.rlike(_HIDDEN) & (F.col("length") > 0)
        )
        files_df = files_df.withColumn("folder", F.concat(F.lit(SCHEME), key))
        return read_parts(files_df, schema, "folder")


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version for each `output_path`, by `version_at` and then `version_no`."""
    newest_first = [F.desc("version_at"), F.desc("version_no")]
    return top_k(versions_df, ["output_path"], newest_first, 1).drop("place")


def with_loaded_version(versions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add a `held` struct with the latest loaded version and its `source` from `history_df`."""
    latest_version = F.max(F.struct("version_at", "version_no", "source")).alias("held")
    loaded_df = (
        history_df.where(_was_loaded()).groupBy("output_path").agg(latest_version)
    )
    return versions_df.join(loaded_df, "output_path", "left")


def is_newer_than_loaded() -> Column:
    """Check whether a row from `with_loaded_version` is newer than its loaded version, if any."""
    incoming = "struct(version_at, version_no)"
    loaded = "struct(held.version_at, held.version_no)"
    return F.expr(f"held IS NULL OR {incoming} > {loaded}")


def _was_loaded() -> Column:
    """Match successful loads. A null status counts, as legacy ledgers recorded only successes."""
    return F.coalesce("status", F.lit(LOADED)) == LOADED


def _compact_ledger(ledger_df: DataFrame) -> DataFrame:
    unsuccessful_df = ledger_df.where(~_was_loaded()).distinct()
    return get_latest_versions(ledger_df.where(_was_loaded())).unionByName(
        unsuccessful_df
    )


def _publish(
    root: str, staging_uri: str, empty_parquet: bytes, version: dict
) -> list[dict]:
    """Publish a version's silver and reject folders, rolling both back if either fails."""
    filesystem, base_path = storage.resolve_arrow_path(root)
    staging_path = storage.resolve_arrow_path(staging_uri)[1]
    run_id = staging_uri.rpartition("/")[2]
    swaps, counts = [], {}
    for verdict, path_column in _ROUTES.items():
        folder = storage.encode_object_key(
            version[path_column].removeprefix(SCHEME)[:-1]
        )
        parts = [part for part in version["_parts"] or [] if part["verdict"] == verdict]
        part_paths = [part["part"] for part in parts] or [
            f"{version['slot']}-{verdict}-empty.parquet"
        ]
        new_files = {
            f"part-{run_id}-{part.replace('/', '-')}": f"{staging_path}/{part}"
            for part in part_paths
        }
        live_path = f"{base_path}/{folder}"
        superseded_path = f"{base_path}/_superseded/{run_id}/{folder}"
        swaps.append(
            _FileSwap(
                filesystem,
                live_path,
                superseded_path,
                new_files,
                None if parts else empty_parquet,
            )
        )
        counts[f"n_{verdict}"] = sum(part["n_rows"] for part in parts)
    try:
        for swap in swaps:
            swap.forward()
        return [version | counts]
    except OSError as error:
        for swap in swaps:
            with suppress(OSError):
                swap.back()
        return [version | {"error": str(error)}]


@dataclass(frozen=True)
class _FileSwap:
    """A reversible replacement of a folder's part files. `new` maps file names to staged paths.

    If there are no rows, the empty Parquet file in `no_rows` is written to preserve the schema.
    Commit (`forward`) and rollback (`back`) are idempotent: both check which files exist, so a
    task can safely retry either after an interruption.
    """

    filesystem: fs.FileSystem
    live: str
    superseded: str
    new: Mapping[str, str]
    no_rows: bytes | None

    def forward(self) -> None:
        self.filesystem.create_dir(self.live)
        existing = set(self._parts(self.live))
        for name in existing - self.new.keys():
            self.filesystem.create_dir(self.superseded)
            self.filesystem.move(f"{self.live}/{name}", f"{self.superseded}/{name}")
        for name in self.new.keys() - existing:
            if self.no_rows:
                with self.filesystem.open_output_stream(self.new[name]) as stream:
                    stream.write(self.no_rows)
            self.filesystem.move(self.new[name], f"{self.live}/{name}")

    def back(self) -> None:
        for name in self.new.keys() & self._parts(self.live):
            self.filesystem.move(f"{self.live}/{name}", self.new[name])
        for name in self._parts(self.superseded):
            self.filesystem.move(f"{self.superseded}/{name}", f"{self.live}/{name}")

    def _parts(self, folder: str) -> list[str]:
        entries = self.filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return [
            e.base_name
            for e in entries
            if e.is_file and _PART_FILE.fullmatch(e.base_name)
        ]
