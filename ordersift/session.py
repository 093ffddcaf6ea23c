"""A SparkSession tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULTS = {
    # A long-running stream checkpoints a few small tables in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for each expression takes longer than planning a rule set.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default codegen cache of 100 classes, so every load would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    job_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session named after the job. `settings` override the defaults."""
    builder = SparkSession.builder.appName(job_name)
    spark = builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()
    limit_listing_tasks(spark)
    return spark


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing to one task per core instead of per file, unless already configured."""
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
