"""Identify the language of a text by finding the dictionary that compresses it best.

Each language has a Zstandard raw-content dictionary of its most frequent words. The most frequent
come last, where back-references are cheapest. The full text is compressed with every dictionary.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.llm.documents import normalize_letters, map_slices, select_texts
from ordersift.llm.training import join_sample_texts, sampling_order

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, margin double, rejected boolean"
)
# Some scripts do not separate words with spaces, so long runs of letters are split into chunks.
_DICTIONARY_WORD = "[^ ]{1,24}"
# The margin, as a fraction of the compressed size, that gives a score of 1 - 1/e.
_TYPICAL_MARGIN = 0.04


def fit_dictionaries(
    docs: DataFrame,
    documents_per_language: int = 1_000,
    dictionary_bytes: int = 64 * 2**10,
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` from the `text` of at most `documents_per_language` rows.

    Languages are ordered by descending row count, and more than `MAX_LANGUAGES` raises ValueError.
    Rows with a null `lang` or `doc_id`, or with no letters, contribute no words.
    """
    labelled = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string")
    ).dropna()
    language_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    # Take the top rows per partition first, so no single task receives all of the largest language.
    sampled_ids = labelled.withColumn("part", F.spark_partition_id())
    for partition_keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sampling_order())
        )
        sampled_ids = sampled_ids.withColumn("rank", rank).filter(
            F.col("rank") <= documents_per_language
        )
    sample = join_sample_texts(select_texts(docs), sampled_ids.select("doc_id", "lang"))

    normalized = map_slices(
        sample,
        lambda batch: (batch["lang"], normalize_letters(batch["text"])),
        "lang string, text string",
    )
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_DICTIONARY_WORD), 0))
    word_counts = (
        normalized.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    by_frequency_desc = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word")
    )
    word_offsets = word_counts.withColumn(
        "stop", F.sum(F.octet_length("word") + 1).over(by_frequency_desc)
    )
    entries = F.sort_array(F.collect_list(F.struct("stop", "word")), asc=False)
    contents = word_offsets.filter(F.col("stop") < dictionary_bytes).groupBy("lang")
    contents = dict(contents.agg(F.array_join(entries["word"], " ")).collect())
    return {
        lang: f" {contents[lang]} ".encode() for lang in languages if lang in contents
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.005
) -> DataFrame:
    """Predict the language of every row from its `text` alone.

    Returns `doc_id`, `lang_pred`, `score`, `margin` and `rejected`. `lang_pred` is the language
    that compresses best, `margin` is the fraction of bytes it saves over the runner-up, and `score`
    maps the margin to 0..1. Predictions below `min_margin` are returned but flagged as `rejected`.
    Ties go to the earliest dictionary, with a margin of 0. With a single language, the runner-up is
    compression without a dictionary.

    Text that is null or has no letters is `UNDETERMINED` and rejected, with a score of 0. If there
    are no dictionaries, all other texts are also undetermined but are not rejected. Long texts are
    never truncated. Rows are processed independently: null ids and duplicates pass through, and
    empty input returns no rows.
    """
    return map_slices(
        select_texts(docs), _Classifier(dictionaries, min_margin), _PREDICTION_SCHEMA
    )


class _Classifier:
    # Compress blocks independently, since earlier words soon outweigh the dictionary in a long text.
    BLOCK_BYTES = 4096
    # Zstandard stores a block raw unless it shrinks enough, so short texts would tie without padding.
    PADDING = bytes(32)

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.dictionaries = dict(dictionaries)
        self.least_margin = min_margin

    def __call__(self, batch: pa.RecordBatch) -> Sequence:
        texts = normalize_letters(batch["text"]).cast(pa.large_binary()).to_pylist()
        sizes = np.array(
            [[self._size(c, text) for text in texts] for c in self._compressors]
        )
        best_size, runner_up_size = np.sort(sizes, axis=0)[:2]
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.dictionaries)
        languages = np.array(list(self.dictionaries) or [UNDETERMINED], object)
        best_indices = sizes[: len(languages)].argmin(axis=0)
        is_best_overall = is_classifiable & (sizes.argmin(axis=0) == best_indices)
        margins = np.where(is_best_overall, 1 - best_size / runner_up_size, 0.0)
        return (
            batch["doc_id"],
            np.where(is_classifiable, languages[best_indices], UNDETERMINED),
            1 - np.exp(-margins / _TYPICAL_MARGIN),
            margins,
            ~has_letter | (is_classifiable & (margins < self.least_margin)),
        )

    def _size(self, compressor: zstandard.ZstdCompressor, text: bytes) -> int:
        blocks = (
            text[i : i + self.BLOCK_BYTES]
            for i in range(0, len(text), self.BLOCK_BYTES)
        )
        return sum(len(compressor.compress(block + self.PADDING)) for block in blocks)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY,
            min_match=4,
            window_log=20,
            hash_log=17,
            chain_log=17,
            search_log=3,
        )
        contents = [*self.dictionaries.values(), b"", b""][
            : max(2, len(self.dictionaries))
        ]
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=params,
            )
            for content in contents
        ]
