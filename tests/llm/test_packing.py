import math
import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersift.llm import queries
from ordersift.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from ordersift.llm.tokens import Encoder
from tests.comparison import collect_sorted
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    read_table_texts,
)

EDGE_CASE_FRAGMENTS = [
    *"aZs7 \n\t.,'!éÀ\xa0\x85\u2003\u3000漢😀\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_gapless_sequences(chunks, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(texts: dict, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in sorted(texts.items()):
        ids = [*token_ids(text), 2]
        start = 0
        chunk_index = 0
        while start < len(ids):
            length = (len(ids) - start) % capacity or capacity
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    length,
                    packed(ids[start : start + length]),
                )
            )
            start = start + length
            chunk_index = chunk_index + 1
    return chunks


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder()


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())) == [
        packed(token_ids(t)) for t in texts
    ]


@pytest.mark.parametrize("memo_bytes", [0, 200, 2**20])
def test_token_ids_are_independent_of_cache_state(memo_bytes):
    encoder = Encoder(memo_bytes=memo_bytes)
    batches = [
        ["one two three"],
        [],
        [""],
        ["one two three"],
        ["déjà vu, two", "four five six one."],
    ]
    for texts in batches * 2:
        expected = [packed(token_ids(text)) for text in texts]
        assert encoder.encode(pa.array(texts, pa.string())) == expected


def test_non_byte_level_tokenizer_encodes_full_texts():
    filename = "word_bpe_49k.json"
    text = "Hello,  big World."
    encoder = Encoder(str(Path(os.environ["TOKENIZER_DIR"]) / filename))
    ids = tokenizer(filename).encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])) == [packed(ids)]


@pytest.mark.parametrize("capacity", [1, 2, 37, 64])
def test_best_fit_tree_search_matches_linear_scan(capacity):
    packer, free_space, rng = BestFitPacker(capacity), [], random.Random(capacity)
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


def test_packing_round_trips_edge_case_long_and_duplicate_texts(spark, monkeypatch):
    monkeypatch.setattr("ordersift.llm.documents.TASKS_PER_CORE", 1)
    boundary_texts = [" a" * n for n in (14, 15, 16, 31, 32)]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 20_000)]
    )
    result = pack_documents(
        documents(spark, texts), 2, sequence_tokens=16, documents_per_shard=1
    )
    chunks = result.collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected_pieces(texts, 16)
    sequences = {row.sequence_id: row for row in assemble_sequences(result).collect()}
    assert len(sequences) == count_gapless_sequences(chunks, 16)
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_drops_null_ids_deduplicates_rows_and_breaks_ties_by_id(spark):
    docs_df = documents(spark, [(None, "a"), (2, "a"), (1, "a"), (1, "a")])
    assert collect_sorted(pack_documents(docs_df, 2), "doc_id", "offset") == [
        (1, 0),
        (2, 2),
    ]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, {}), 2).collect() == []


def test_query_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample_tables
):
    chunks = queries.best_fit_packing(spark, sample_tables).collect()
    expected = expected_pieces(read_table_texts(sample_tables), 1024)
    assert sorted(chunk[:5] for chunk in chunks) == [
        (*e[:4], zlib.crc32(e[4])) for e in expected
    ]
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 1024)
    assert count_gapless_sequences(chunks, 1024) <= 1.01 * min_sequences
