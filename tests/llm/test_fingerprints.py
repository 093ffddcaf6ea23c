import re

import pytest
from pyspark.sql import functions as F

from ordersift.llm.fingerprints import (
    format_fingerprint,
    estimate_containment,
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
    estimate_jaccard,
)
from ordersift.sources.tables import constant_table, read_table
from tests.comparison import get_query_plan
from tests.llm.brute_force import shingles_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
)


def compute_similarity_scores(spark, pairs: list[tuple], scale: int) -> list[tuple]:
    pairs_df = constant_table(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(fingerprint(F.col(name), scale).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return sketches_df.select(
        estimate_jaccard(a, b), estimate_containment(a, b)
    ).collect()


def test_sketch_contains_exactly_the_shingle_hashes_below_threshold(spark):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, "la " * 50, generate_text(1, 5), generate_text(2, 200_000)]
    )
    docs_df = documents(spark, texts)
    all_hashes, sampled_hashes = (
        collect_by_id(fingerprint_documents(docs_df, n), "fingerprint.hashes")
        for n in (1, 8)
    )
    for doc_id, text in texts.items():
        assert len(all_hashes[doc_id]) == len(shingles_of(text))
        assert sampled_hashes[doc_id] == [
            value for value in sorted(all_hashes[doc_id]) if value < 2**60
        ]


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (8, 0.06)])
def test_similarity_estimates_are_within_tolerance_even_for_unequal_lengths(
    spark, scale, tolerance
):
    text = generate_text(1, 4_000)
    pairs = [(text, replace_random_words(text, n, n)) for n in (0, 50, 400, 4_000)]
    pairs.append(
        (
            text,
            f"{generate_text(2, 50_000)} {text[: len(text) // 2]} {generate_text(3, 50_000)}",
        )
    )
    for pair, estimates in zip(pairs, compute_similarity_scores(spark, pairs, scale)):
        a, b = map(shingles_of, pair)
        exact = len(a & b) / len(a | b), len(a & b) / len(a)
        assert tuple(estimates) == pytest.approx(exact, abs=tolerance)


def test_empty_sketches_match_only_when_normalized_words_are_equal(spark):
    pairs = [
        (None, ""),
        ("Two words", "two\nwords"),
        ("two words", "other words"),
        (None, "a"),
    ]
    assert compute_similarity_scores(spark, pairs, scale=10**9) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_merged_sketches_of_overlapping_halves_equal_full_text_sketch(spark):
    words = generate_text(1, 1_000).split()
    first, second, full = (
        fingerprint(F.lit(" ".join(part))) for part in (words[:504], words[500:], words)
    )
    row = (
        spark.range(1)
        .select(merge_fingerprints(first, second)["hashes"], full["hashes"])
        .first()
    )
    assert row[0] == row[1] != []


def test_preserves_null_ids_and_duplicate_rows_with_identical_fingerprints(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(1, 99)) for doc_id in (None, 1, 1, 2)]
    )
    formatted = (
        fingerprint_documents(docs_df)
        .select(format_fingerprint(F.col("fingerprint")))
        .collect()
    )
    assert len(formatted) == 4 and len(set(formatted)) == 1
    assert re.fullmatch("[0-9A-F]+:[0-9A-F]+(,[0-9A-F]+)+", formatted[0][0])


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, {})).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_tables):
    plan = get_query_plan(
        fingerprint_documents(read_table(spark, sample_tables, "documents"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
