import hashlib

import pytest

from ordersift.llm import queries
from ordersift.llm.decontamination import find_benchmark_overlap
from ordersift.operators import joins
from ordersift.sources.tables import constant_table
from tests.llm.brute_force import compute_benchmark_overlaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_doc_ids,
    generate_text,
    read_table_texts,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(1, 30)


def overlap(spark, texts, items, **options) -> dict:
    benchmark_df = with_conflicting_columns(
        constant_table(spark, items, "item_id long, text string")
    )
    result = find_benchmark_overlap(documents(spark, texts), benchmark_df, **options)
    return collect_by_id(result, "n_words", "n_hit", "item_ids")


def test_matches_brute_force_on_edge_case_texts_and_items(spark):
    words = BENCHMARK_ITEM.split()
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, "Two, three"),
        (4, "ONE"),
        (None, "12 34"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "école"),
        (8, "la " * 12),
        (11, generate_text(2, 7)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM,
        " ".join(words[:9]),
        "-".join(words[20:]).upper(),
        " ".join([*words[:12], "break", *words[12:]]),
        "la " * 9,
        "la " * 40,
        f"{generate_text(2, 6)} {generate_text(2, 7)}",
        f"{generate_text(3, 200_000)} {BENCHMARK_ITEM}",
    ]
    assert overlap(spark, assign_doc_ids(texts), items) == compute_benchmark_overlaps(
        assign_doc_ids(texts), items
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_matches_brute_force_when_all_shingles_are_frequent(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    texts = assign_doc_ids(generate_text(n, n, vocabulary=2) for n in range(70))
    items = [(n, generate_text(100 + n, n, vocabulary=2)) for n in range(6, 18)]
    assert overlap(spark, texts, items) == compute_benchmark_overlaps(texts, items)


def test_lower_containment_threshold_tolerates_one_edit_but_not_two_distant_edits(
    spark,
):
    words = generate_text(1, 10).split()
    texts = {n: " ".join([*words[:n], "other", *words[n + 1 :]]) for n in range(10)}
    texts[10] = texts[2].replace(words[7], "other")
    result = overlap(spark, texts, [(1, " ".join(words))], containment_percent=60)
    assert result == {n: (10, 10, [1]) for n in range(10)} | {10: (10, 0, [])}


def test_drops_null_ids_and_deduplicates_rows(spark):
    assert overlap(
        spark,
        [(None, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM)],
        [(7, BENCHMARK_ITEM)],
    ) == {1: (30, 30, [7])}


def test_handles_empty_inputs(spark):
    assert overlap(spark, {}, [(1, BENCHMARK_ITEM)]) == {}
    assert overlap(spark, {1: BENCHMARK_ITEM}, []) == {1: (30, 0, [])}


def test_query_matches_brute_force(spark, sample_tables):
    texts = read_table_texts(sample_tables)
    items = read_table_texts(sample_tables, "benchmark", "item_id").items()
    expected = []
    for doc_id, (n_words, n_hit, item_ids) in sorted(
        compute_benchmark_overlaps(texts, items).items()
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert (
        sorted(queries.benchmark_contamination(spark, sample_tables).collect())
        == expected
    )
