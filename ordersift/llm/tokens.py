"""Encode texts as token ids using a `tokenizers` file that only needs to exist on the driver."""

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordersift.llm.hashing import sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Cache in Arrow columns, because a dict's Python object overhead would exceed the data itself.
_CACHE_SCHEMA = pa.schema({"fragment": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CACHE_BYTES = 24 * 2**20
_FRAGMENTS_PER_CALL = 2**13


class Encoder:
    """Caching encoder whose output matches tokenizing each full text without adding special tokens.

    A byte-level tokenizer never merges across the end of a word, so texts are split there and each
    task encodes each distinct fragment once, which is several times faster. Other tokenizers
    receive the full texts. `path` defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. When the
    cache would exceed `memo_bytes`, all fragments outside the current batch are evicted.
    """

    def __init__(self, path: str | None = None, memo_bytes: int = _MAX_CACHE_BYTES):
        path = path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        self._definition = Path(path).read_text(encoding="utf-8")
        self._splits_at_words = _splits_at_words(json.loads(self._definition))
        self._memo = _CACHE_SCHEMA.empty_table()
        self._memo_bytes = memo_bytes

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed `TOKEN_ID_DTYPE` bytes. Texts must not be null."""
        if not self._splits_at_words:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encoded
            ]
        fragments = _split_fragments(texts)
        dict_array = fragments.values.dictionary_encode()
        ids = self._ids_of(dict_array.dictionary)
        ids_by_text = pa.LargeListArray.from_arrays(
            fragments.offsets, ids.take(dict_array.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def count(self, texts: pa.Array) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in self.encode(texts)]

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, tokenizing only the cache misses."""
        hits = self._memo.filter(pc.is_in(self._memo["fragment"], fragments))
        misses = fragments.filter(pc.invert(pc.is_in(fragments, hits["fragment"])))
        starts = range(0, len(misses), _FRAGMENTS_PER_CALL)
        batches = [
            self._encoded(misses.slice(start, _FRAGMENTS_PER_CALL)) for start in starts
        ]
        new_entries = pa.Table.from_batches(batches, _CACHE_SCHEMA).combine_chunks()
        entries = pa.concat_tables([hits, new_entries])
        fits_in_cache = self._memo.nbytes + new_entries.nbytes <= self._memo_bytes
        self._memo = (
            pa.concat_tables([self._memo, new_entries])
            if fits_in_cache
            else entries.combine_chunks()
        )
        return (
            entries["ids"]
            .take(pc.index_in(fragments, entries["fragment"]))
            .combine_chunks()
        )

    def _encoded(self, fragments: pa.Array) -> pa.RecordBatch:
        """Tokenize fragments into cache rows, using token byte lengths to split the flat output."""
        texts = fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        encoded = self._tokenizer.encode_batch_fast(
            list(batched(texts, 2**7)), is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), TOKEN_ID_DTYPE
        )
        byte_offsets = sizes_to_offsets(pc.binary_length(fragments).to_numpy())
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.record_batch(
            [fragments, _slice_bytes(ids, token_offsets * TOKEN_ID_DTYPE.itemsize)],
            schema=_CACHE_SCHEMA,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer preserves all bytes and splits where `_split_fragments` does."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _split_fragments(texts: pa.Array) -> pa.LargeListArray:
    """Split text bytes before a space or newline after a word, and before `.` or `,` after a-z."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    prev_byte = np.roll(data, 1)
    lead_byte = np.roll(data, 2)
    # U+00C0 to U+07FF (two UTF-8 bytes, with lead byte C3 to DF) contains no whitespace.
    after_word = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.append(
        (after_word & is_whitespace) | (after_letter & is_punctuation), True
    )
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(offsets, text_offsets), _slice_bytes(data, offsets)
    )


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of `data`, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
