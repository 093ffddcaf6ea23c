"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.sources.tables import constant_table

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket component_id count digest fingerprint host ids kept kind label length n_removed n_words"
    " offset others part path position rank rejected rest row rule score section shard shingle size"
    " _key_0 _salt slots values verdict width window word words"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\nTHREE",
    "12 34 !?",
    "\x00 nul\x00byte \x1c \x85 no\xa0break\u2003wide",
    "ÉCOLE école İstanbul ſ 😀 漢字かな e\u0301",
    "  leading and trailing blanks around more than five words \n",
    "x" * 5_000,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with new, unique words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign unordered, non-contiguous IDs, including negative values and values beyond 32 bits."""
    texts = list(texts)
    return dict(
        zip(random.Random(len(texts)).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and all `CONFLICTING_COLUMN_NAMES`."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(constant_table(spark, rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_table_texts(
    data_dir: str, table_name: str = "documents", key: str = "doc_id"
) -> dict[int, str]:
    return {row[key]: row["text"] for row in read_table_rows(data_dir, table_name)}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the first column of `df`, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    result = {
        key: tuple(values) if len(values) > 1 else values[0] for key, *values in rows
    }
    assert len(result) == len(rows)
    return result
