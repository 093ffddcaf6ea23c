"""Shared document utilities: id deduplication, tokenization and Arrow batch processing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Processing a slice of text takes about 20 times its size in memory.
SLICE_BYTES = 2**20
TASKS_PER_CORE = 32
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase and space-pad each text, then collapse each run of non-letters to one space."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")


def null_to_empty(column_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).alias(column_name)


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls as empty strings, and `extra_columns`."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text"), *extra_columns
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that compare documents.

    Rows with a null id are dropped because they cannot be referenced. Among rows with the same id,
    the one whose text sorts last is kept. Only rows with duplicate ids are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = checkpoint_eagerly(duplicate_ids)
    duplicate_groups = _join_on_doc_id(docs, duplicate_ids, "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = duplicate_groups.agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return (
        _join_on_doc_id(docs, duplicate_ids, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` appears in `excluded`, preserving all columns."""
    return _join_on_doc_id(
        docs, checkpoint_eagerly(excluded.select("doc_id")), "left_anti"
    ).select("row.*")


def get_shard_task_count(spark: SparkSession, n_shards: int) -> int:
    """Return the number of tasks: one per shard, capped at `TASKS_PER_CORE` per core."""
    return min(n_shards, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the operating system on exit. Intended for use inside a task.

    Spark reuses Python workers, and Arrow and NumPy each retain freed memory, so peak usage would
    accumulate across operators. Inside the block both use the same allocator.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `SLICE_BYTES` of `text` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
        ):
            yield batch.slice(start, stop - start)


def map_slices(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to size-bounded slices of rows. It must return the `schema` columns in order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            results = map(func, slice_batches(batches))
            yield from (
                pa.record_batch(list(columns), schema=arrow_schema)
                for columns in results
            )

    return texts.mapInArrow(process_partition, spark_schema)


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, nesting the document columns in a `row` struct to avoid name collisions."""
    return join_lookup(
        docs.select("doc_id", F.struct("*").alias("row")), ids, ["doc_id"], how
    )
