"""Persist intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordersift.sources.storage import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = Path(tempfile.mkdtemp(prefix="ordersift-")).as_uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return make_temporary_folder(
        spark, shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Checkpoint eagerly to truncate lineage. Use for summaries and plans read more than once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint_eagerly`, but writes Parquet so readers can scan part of a large dataset."""
    spark = df.sparkSession
    folder = create_work_folder(spark, "table")
    # Parquet column resolution is case-insensitive, so use positional names to avoid collisions.
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    renamed_df.write.mode("append").parquet(folder)
    return spark.read.schema(renamed_df.schema).parquet(folder).toDF(*df.columns)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is derived from input file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
