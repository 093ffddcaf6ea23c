import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ordersift.llm import queries
from ordersift.llm.components import connected_components
from ordersift.llm.near_dedup import (
    compute_min_max_signatures,
    find_near_duplicate_groups,
    build_shingle_sets,
)
from ordersift.sources.tables import constant_table
from tests.comparison import collect_sorted
from tests.llm.brute_force import (
    find_connected_components,
    find_near_duplicate_components,
    shingles_of,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    assign_doc_ids,
    generate_text,
    read_table_texts,
)


def assert_equals_brute_force(result, texts: dict) -> None:
    expected = {
        doc_id: (len(shingles_of(texts[doc_id])), component_id, component_id == doc_id)
        for doc_id, component_id in find_near_duplicate_components(texts).items()
    }
    assert collect_by_id(result, "n_shingles", "component_id", "kept") == expected


def test_min_and_max_hash_match_rates_approximate_jaccard_similarity():
    match_rates, similarities = [], []
    for seed in range(60):
        pair = generate_text(seed, 300), replace_random_words(
            generate_text(seed, 300), 9, seed
        )
        signature_a, signature_b = compute_min_max_signatures(
            build_shingle_sets(pa.array(pair), 5), 64
        )
        a, b = map(shingles_of, pair)
        match_rates.append((signature_a == signature_b).reshape(2, 64).mean(axis=1))
        similarities.append(len(a & b) / len(a | b))
    assert np.mean(match_rates, axis=0) == pytest.approx(
        [np.mean(similarities)] * 2, abs=0.02
    )


def test_matches_brute_force_on_edge_cases_threshold_boundary_and_transitive_chain(
    spark,
):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 100_000)
    chain = [" ".join(words[start : start + 104]) for start in range(0, 290, 12)]
    at_threshold = [generate_text(3, 104), generate_text(3, 79)]
    below_threshold = [generate_text(4, 104), generate_text(4, 78)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        *chain,
    ]
    texts = assign_doc_ids(
        [
            *texts,
            *at_threshold,
            *below_threshold,
            long_text,
            replace_random_words(long_text, 1_000, 0),
        ]
    )
    assert_equals_brute_force(
        find_near_duplicate_groups(documents(spark, texts)), texts
    )


def test_finds_all_matches_in_large_buckets_of_duplicates_and_false_positives(spark):
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [original] * 100 + [
        replace_random_words(original, 1 + seed % 14, seed) for seed in range(200)
    ]
    texts += [
        f"{passage} {generate_text(seed, 12 + seed % 50)}" for seed in range(10, 210)
    ]
    texts += [
        f"{passage} {generate_text(seed, 40)} {generate_text(-seed, 20)}"
        for seed in range(30, 60)
    ]
    texts = assign_doc_ids(texts)
    assert_equals_brute_force(
        find_near_duplicate_groups(documents(spark, texts)), texts
    )


def test_finds_matches_that_do_not_involve_a_bucket_representative(spark):
    rng = random.Random(1)
    parts = [generate_text(seed, 40) for seed in range(12)]
    texts = assign_doc_ids(" ".join(sorted(rng.sample(parts, 7))) for _ in range(45))
    result = find_near_duplicate_groups(
        documents(spark, texts), n_permutations=6, band_size=1
    )
    assert_equals_brute_force(result, texts)


def test_drops_null_ids_and_deduplicates_rows(spark):
    docs_df = documents(
        spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, None)]
    )
    assert collect_sorted(find_near_duplicate_groups(docs_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, {})).collect() == []


def test_connected_components_handles_long_path_star_self_loops_and_duplicate_edges(
    spark,
):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], other) for other in nodes[100:300]),
    ] * 2
    actual = dict(
        connected_components(constant_table(spark, edges, "a long, b long")).collect()
    )
    assert actual == {
        n: root
        for n, root in find_connected_components(nodes, edges).items()
        if n != root
    }


def test_query_matches_brute_force(spark, sample_tables):
    result = queries.near_duplicates(spark, sample_tables)
    assert_equals_brute_force(result, read_table_texts(sample_tables))
