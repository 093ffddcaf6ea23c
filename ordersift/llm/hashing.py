"""Word and n-gram hashing for a slice of texts inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    bounds: np.ndarray
    """Word offsets: text `i` spans `bounds[i]` to `bounds[i + 1]`, exclusive."""

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hash_word = xxhash.xxh3_64_intdigest
        return np.array([hash_word(word, seed) for word in distinct_words], np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise using the SplitMix64 constants. Order matters."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def compute_rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` items at each position by recursively combining its halves.

    The last `length - 1` positions have no complete window and hold arbitrary values.
    """
    if length == 1:
        return hashes
    half_hashes = compute_rolling_hashes(hashes, length // 2)
    combined = combine_hashes(half_hashes, np.roll(half_hashes, -(length // 2)))
    return (
        combine_hashes(combined, np.roll(hashes, 1 - length))
        if length % 2
        else combined
    )


def mark_group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of group starts: the first position and every position where a key changes."""
    is_start = np.ones(len(sorted_keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return is_start
