import hashlib

import pytest

from ordersift.llm import queries
from ordersift.llm.substring_dedup import (
    build_doubling_levels,
    remove_duplicate_substrings,
)
from tests.comparison import get_query_plan, collect_sorted
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
    read_table_texts,
    split_words,
)

PASSAGE = generate_text(0, 60)


def assert_equals_brute_force(spark, texts: dict, window_words: int) -> None:
    result = remove_duplicate_substrings(
        documents(spark, texts), window_words, shard_bytes=2**17
    )
    result = collect_by_id(result, "text", "n_words", "n_removed")
    assert result.keys() == texts.keys()
    for doc_id, expected_words in remove_repeated_spans(texts, window_words).items():
        text, n_words, n_removed = result[doc_id]
        assert (split_words(text), n_words - n_removed) == (
            expected_words,
            len(expected_words),
        )
        assert n_words == len(split_words(texts[doc_id]))
        assert n_removed or text == texts[doc_id]


@pytest.mark.parametrize(
    ("window", "lengths"),
    [(1, [1]), (6, [6]), (20, [5, 10, 20]), (50, [4, 7, 13, 25, 50])],
)
def test_window_length_at_most_doubles_per_level(window, lengths):
    assert [level.length for level in build_doubling_levels(window)] == lengths


def test_matches_brute_force_on_edge_cases_periodic_texts_and_frequent_passage(spark):
    words = PASSAGE.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 7)}\n{PASSAGE}\t{generate_text(seed + 500, 3)}"
            for seed in range(1, 60)
        ),
        *[generate_text(100, 40)] * 3,
        " ".join(["just", *words[:19], "short"]),
        " ".join(["just", *words[5:25], "enough"]),
        PASSAGE.upper(),
        "la " * 100,
        "tick tock " * 50,
        f"{generate_text(101, 100_000)} {PASSAGE} {generate_text(101, 50_000)}",
    ]
    assert_equals_brute_force(spark, assign_doc_ids(texts), 20)


@pytest.mark.parametrize("length", [1, 13])
def test_matches_brute_force_with_frequent_partial_window_matches(spark, length):
    assert_equals_brute_force(
        spark,
        assign_doc_ids(generate_text(n, n, vocabulary=2) for n in range(60)),
        length,
    )


def test_preserves_remaining_whitespace_and_passthrough_columns(spark):
    docs_df = documents(spark, {1: "a b c", 2: " Title\n\na  b\nc \tEnd.\n"})
    result = collect_by_id(
        remove_duplicate_substrings(docs_df, window_words=3), "text", "others.n_removed"
    )
    assert result == {1: ("a b c", "extra"), 2: (" Title\n\nEnd.\n", "extra")}


def test_drops_null_ids_and_deduplicates_rows_before_matching(spark):
    docs_df = documents(
        spark, [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, "a"), (2, "b")]
    )
    assert collect_sorted(remove_duplicate_substrings(docs_df), "doc_id", "text") == [
        (1, PASSAGE),
        (2, "b"),
    ]


def test_search_terminates_when_no_candidates_remain(spark):
    texts = {
        seed: f"{generate_text(seed, 30)} {generate_text(0, 9)}"
        for seed in range(1, 30)
    }
    assert (
        collect_by_id(
            remove_duplicate_substrings(documents(spark, texts), window_words=80),
            "text",
        )
        == texts
    )


def test_handles_multiple_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr("ordersift.llm.documents.TASKS_PER_CORE", 1)
    docs_df = documents(spark, {doc_id: f"{doc_id} {PASSAGE}" for doc_id in range(200)})
    removed_counts = collect_by_id(
        remove_duplicate_substrings(docs_df, shard_bytes=2_000), "n_removed"
    )
    assert removed_counts == {doc_id: 60 * (doc_id > 0) for doc_id in range(200)}


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, {})).collect() == []


def test_query_matches_brute_force_and_scans_input_once(spark, sample_tables):
    texts = read_table_texts(sample_tables)
    result = queries.substring_dedup(spark, sample_tables)
    expected = []
    for doc_id, expected_words in remove_repeated_spans(texts).items():
        n_words = len(split_words(texts[doc_id]))
        digest = hashlib.sha256(" ".join(expected_words).encode())
        expected.append(
            (doc_id, n_words, n_words - len(expected_words), digest.hexdigest())
        )
    assert sorted(result.collect()) == expected
    assert get_query_plan(result).split("Initial Plan")[0].count("Scan parquet") == 1
