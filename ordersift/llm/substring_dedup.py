"""Remove substrings that occur earlier in the corpus, using level-wise window doubling.

A word window can only be a duplicate if both of its halves are. All short windows are therefore
compared first, using short hash keys. Only duplicates are extended to twice their length, until no
candidates remain or the target length is reached. Longer duplicates need no extra level because
they are exactly the runs of duplicate windows. Short keys can cause false positives but never
false negatives. The final level verifies candidates with keys of at least 96 bits.

Texts are shuffled once into task-sized shards. At each level, a shard deduplicates its keys before
looking them up, so even a passage found in a third of all documents does not create a hot key. The
keys for each bucket are packed into one request row, and the response has one bit per key. Shard
and bucket assignment is deterministic, so failed tasks can safely be recomputed.
"""

import math
import re
from collections.abc import Callable
from functools import partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersift.functions.values import named
from ordersift.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_id,
    returning_memory,
    get_shard_task_count,
)
from ordersift.llm.hashing import (
    sizes_to_offsets,
    compute_rolling_hashes,
    split_words,
    mark_group_starts,
)

MIN_WINDOW_WORDS = 4
SMALLEST_SHARD_BYTES = 6 * 2**20
LARGEST_SHARD_BYTES = 128 * 2**20
# Target minimum amount of text whose keys are packed into one request row: about 30 words.
TEXT_BYTES_PER_ROW = 200

# A shard's own bucket echoes back `candidates`: a per-word bitmap of the candidate window starts.
_LOOKUP_REQUEST_SCHEMA = "bucket int, shard int, candidates binary, keys binary, checks binary, owners binary"
_LOOKUP_RESPONSE_SCHEMA = "shard int, bucket int, candidates binary, bits binary"
_WORD_AND_WHITESPACE = re.compile(WORD_PATTERN + r"[\x20\x09-\x0D]*")


class DedupLevel(NamedTuple):
    """A doubling level. Filter levels match any other occurrence; the last, only earlier ones."""

    length: int
    is_last: bool


def build_doubling_levels(window_words: int) -> list[DedupLevel]:
    """Return levels up to `window_words`, at most doubling the length each time, e.g. 5, 10, 20."""
    if window_words < 1:
        raise ValueError("A window has at least one word")
    lengths = [window_words]
    while (half := math.ceil(lengths[0] / 2)) >= MIN_WINDOW_WORDS:
        lengths.insert(0, half)
    return [DedupLevel(length, length == window_words) for length in lengths]


def compute_shard_bytes(corpus_bytes: int) -> int:
    """Return the target shard size, which scales with the square root of the corpus size.

    This limits the number of request rows, as every shard writes one to every bucket. Shards are
    6 MB up to 200 GB of text and reach 128 MB at 90 TB. A task needs about 20 times that in memory.
    """
    target_bytes = math.isqrt(corpus_bytes * TEXT_BYTES_PER_ROW)
    return min(max(target_bytes, SMALLEST_SHARD_BYTES), LARGEST_SHARD_BYTES)


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 20, shard_bytes: int | None = None
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the input.

    An occurrence is earlier if it has a smaller `doc_id` or starts earlier in the same `text`.
    Returns one row per document with `doc_id`, the remaining `text`, `n_words`, `n_removed`, and
    all other input columns in the struct `others`. Each word is removed along with its trailing
    whitespace; the rest of the text is unchanged.

    Texts that are null, empty or shorter than a window are returned unchanged. Texts are processed
    in full regardless of length. Among identical texts, the one with the smallest id keeps its
    words. Null and duplicate ids are handled by `deduplicate_by_id`. Empty input returns an empty
    DataFrame.
    """
    levels = build_doubling_levels(window_words)
    n_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        n_cores, math.ceil(n_bytes / (shard_bytes or compute_shard_bytes(n_bytes)))
    )
    n_tasks = get_shard_task_count(docs.sparkSession, n_shards)

    passthrough_cols = [named(name) for name in docs.columns if name.lower() != "text"]
    sharded_docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*passthrough_cols).alias("others"),
        F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int").alias("shard"),
    )
    output_schema = StructType.fromDDL(
        "doc_id long, text string, n_words long, n_removed long"
    )
    empty_requests = to_arrow_schema(
        StructType.fromDDL(_LOOKUP_REQUEST_SCHEMA)
    ).empty_table()

    def repartition_and_group(df: DataFrame, partition_col: str):
        return df.repartitionById(n_tasks, partition_col).groupBy(partition_col)

    def build_initial_requests(table: pa.Table) -> pa.Table:
        shard = _Shard(table, n_shards)
        return shard.questions(levels[0], shard.fits(levels[0].length))

    def build_next_requests(
        prev_level: DedupLevel, level: DedupLevel, table: pa.Table, responses: pa.Table
    ) -> pa.Table:
        if not responses.num_rows:
            return empty_requests
        shard = _Shard(table, n_shards)
        is_duplicate = shard.found(prev_level, responses)
        both_halves_repeat = is_duplicate & np.roll(
            is_duplicate, prev_level.length - level.length
        )
        candidates = both_halves_repeat & shard.fits(level.length)
        return (
            shard.questions(level, candidates) if candidates.any() else empty_requests
        )

    def remove_duplicates(table: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(table, n_shards)
        return shard.without(shard.found(levels[-1], responses), window_words)

    def run_lookup_round(
        requests: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        responses = repartition_and_group(requests, "bucket").applyInArrow(
            lambda t: _run_and_release_memory(_lookup_duplicate_keys, t),
            _LOOKUP_RESPONSE_SCHEMA,
        )
        cogrouped = repartition_and_group(sharded_docs, "shard").cogroup(
            repartition_and_group(responses, "shard")
        )
        return cogrouped.applyInArrow(
            lambda table, shard_responses: _run_and_release_memory(
                func, table, shard_responses
            ),
            schema,
        )

    requests = repartition_and_group(sharded_docs, "shard").applyInArrow(
        lambda table: _run_and_release_memory(build_initial_requests, table),
        _LOOKUP_REQUEST_SCHEMA,
    )
    for prev_level, level in pairwise(levels):
        requests = run_lookup_round(
            requests,
            partial(build_next_requests, prev_level, level),
            _LOOKUP_REQUEST_SCHEMA,
        )
    return run_lookup_round(
        requests, remove_duplicates, output_schema.add(sharded_docs.schema["others"])
    )


def _run_and_release_memory(
    func: Callable[..., pa.Table], *tables: pa.Table
) -> pa.Table:
    """Apply `func` to one group, then release the worker memory it used."""
    with returning_memory():
        return func(*tables)


class _CandidateWindows(NamedTuple):
    """A shard's candidate windows, sorted by bucket, key and, at the final level, position."""

    starts: np.ndarray
    is_first: np.ndarray
    buckets: np.ndarray
    keys: np.ndarray
    checks: np.ndarray


class _Shard:
    """A partition of complete documents, with words indexed consecutively in `doc_id` order."""

    def __init__(self, table: pa.Table, n_buckets: int):
        self.table = table.sort_by("doc_id")
        self.number = table["shard"][0].as_py()
        self.n_buckets = n_buckets
        self.words = split_words(self.table["text"].fill_null("").combine_chunks())
        self.sizes = np.diff(self.words.bounds)

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of start positions where a `length`-word window fits in its document."""
        doc_ends = np.repeat(self.words.bounds[1:], self.sizes)
        return np.arange(len(doc_ends)) + length <= doc_ends

    def questions(self, level: DedupLevel, candidates: np.ndarray) -> pa.Table:
        """Build one lookup request per bucket, containing that bucket's distinct candidate keys."""
        windows = self._windows(level, candidates)
        starts, _, buckets, keys, check_hashes = (
            column[windows.is_first] for column in windows
        )
        doc_ids = np.repeat(self.table["doc_id"].to_numpy(), self.sizes)[starts]
        target_buckets = np.union1d(
            buckets[mark_group_starts(buckets)], [self.number]
        ).astype(np.int32)
        ranges = list(
            pairwise([*np.searchsorted(buckets, target_buckets), len(buckets)])
        )
        bitmap = np.packbits(candidates).tobytes()

        def pack_by_bucket(values: np.ndarray) -> pa.Array:
            return pa.array(
                [values[start:stop].tobytes() for start, stop in ranges], pa.binary()
            )

        empty_column = pa.repeat(b"", len(target_buckets))
        return pa.table(
            {
                "bucket": target_buckets,
                "shard": np.full_like(target_buckets, self.number),
                "candidates": [
                    bitmap if bucket == self.number else b""
                    for bucket in target_buckets
                ],
                "keys": pack_by_bucket(keys),
                "checks": (
                    pack_by_bucket(check_hashes) if level.is_last else empty_column
                ),
                "owners": pack_by_bucket(doc_ids) if level.is_last else empty_column,
            }
        )

    def found(self, level: DedupLevel, responses: pa.Table) -> np.ndarray:
        """Return a mask of duplicate window starts for this level, within or across shards."""
        is_duplicate = np.zeros(len(self.words.codes), bool)
        if not responses.num_rows:
            return is_duplicate
        responses = responses.sort_by("bucket")
        candidates = np.unpackbits(
            _unpack_binary_column(responses["candidates"], np.uint8),
            count=len(is_duplicate),
        )
        windows = self._windows(level, candidates)
        keys_per_bucket = np.bincount(
            windows.buckets[windows.is_first], minlength=self.n_buckets
        )
        cross_shard_matches = [
            np.unpackbits(np.frombuffer(bits, np.uint8), count=keys_per_bucket[bucket])
            for bucket, bits in zip(
                responses["bucket"].to_pylist(), responses["bits"].to_pylist()
            )
        ]
        has_match = _mark_duplicates(windows.is_first, earlier=level.is_last)
        has_match[windows.is_first] |= np.concatenate(cross_shard_matches).astype(bool)
        is_duplicate[windows.starts[has_match]] = True
        return is_duplicate

    def without(self, start_mask: np.ndarray, length: int) -> pa.Table:
        """Return the documents after removing the `length`-word windows marked in `start_mask`."""
        coverage = np.cumsum(start_mask)
        coverage[length:] -= coverage[:-length].copy()
        keep_mask = coverage == 0
        offsets = self.words.bounds
        n_removed = np.diff(sizes_to_offsets(~keep_mask)[offsets])
        texts = self.table["text"].to_pylist()
        for row in np.flatnonzero(n_removed):
            text = texts[row]
            doc_keep_mask = keep_mask[offsets[row] : offsets[row + 1]].tolist()
            remaining_words = compress(
                _WORD_AND_WHITESPACE.findall(text), doc_keep_mask
            )
            texts[row] = text[: _WORD_AND_WHITESPACE.search(text).start()] + "".join(
                remaining_words
            )
        return pa.table(
            {
                "doc_id": self.table["doc_id"],
                "text": pa.array(texts, self.table["text"].type),
                "n_words": self.sizes,
                "n_removed": n_removed,
                "others": self.table["others"],
            }
        )

    def _windows(self, level: DedupLevel, candidates: np.ndarray) -> _CandidateWindows:
        starts = np.flatnonzero(candidates)
        hashes = compute_rolling_hashes(self.words.hashes(), level.length)[starts]
        # The upper 32 bits select the bucket, so more buckets mean fewer key collisions.
        bucketed_keys = ((hashes >> 32) % self.n_buckets << 32) | (hashes & 0xFFFFFFFF)
        if level.is_last:
            check_hashes = compute_rolling_hashes(
                self.words.hashes(seed=1), level.length
            )[starts]
            order = np.lexsort([check_hashes, bucketed_keys])
        else:
            check_hashes = np.zeros_like(hashes)
            order = np.argsort(bucketed_keys)
        bucketed_keys = bucketed_keys[order]
        check_hashes = check_hashes[order]
        buckets = (bucketed_keys >> 32).astype(np.int32)
        keys = bucketed_keys.astype(np.uint32)
        return _CandidateWindows(
            starts[order],
            mark_group_starts(bucketed_keys, check_hashes),
            buckets,
            keys,
            check_hashes,
        )


def _lookup_duplicate_keys(requests: pa.Table) -> pa.Table:
    """Flag keys that occur in another shard. If `owners` is set, only earlier occurrences count."""
    keys = _unpack_binary_column(requests["keys"], np.uint32)
    check_hashes = _unpack_binary_column(requests["checks"], np.uint64)
    is_duplicate = np.empty(len(keys), bool)
    if len(check_hashes):
        order = np.lexsort(
            [_unpack_binary_column(requests["owners"], np.int64), check_hashes, keys]
        )
        is_duplicate[order] = _mark_duplicates(
            mark_group_starts(keys[order], check_hashes[order]), earlier=True
        )
    else:
        order = np.argsort(keys)
        is_duplicate[order] = _mark_duplicates(
            mark_group_starts(keys[order]), earlier=False
        )
    offsets = sizes_to_offsets(
        [len(packed) // keys.itemsize for packed in requests["keys"].to_pylist()]
    )
    bitmaps = [
        np.packbits(is_duplicate[start:stop]).tobytes()
        for start, stop in pairwise(offsets)
    ]
    return requests.select(["shard", "bucket", "candidates"]).append_column(
        "bits", [bitmaps]
    )


def _mark_duplicates(is_first: np.ndarray, earlier: bool) -> np.ndarray:
    """Mark duplicates among sorted items, excluding each first occurrence if `earlier` is set."""
    return ~is_first if earlier else ~(is_first & np.roll(is_first, -1))


def _unpack_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
