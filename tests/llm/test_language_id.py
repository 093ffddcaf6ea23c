import random
import zlib
from statistics import mean

import pytest

from ordersift.llm import queries
from ordersift.llm.language_id import fit_dictionaries, identify_languages
from ordersift.sources.tables import constant_table
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic languages; "cc" is written without spaces.
SYLLABLES = {
    "aa": "ka lo mi nu ta re",
    "bb": "sch en ung ver öt ig",
    "cc": "山川 日月 木林 水火 人大",
}


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)]
    return ("" if lang == "cc" else " ").join(words)


def fit_dictionaries_from_rows(spark, rows, **options) -> dict[str, bytes]:
    docs_df = constant_table(spark, rows, "doc_id long, text string, lang string")
    return fit_dictionaries(with_conflicting_columns(docs_df), **options)


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    languages = ["bb"] * 30 + ["aa"] * 10 + ["cc"] * 5
    rows = [
        (n, generate_language_text(lang, 200, n + 1), lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (100, None, "aa"),
        (101, "text", None),
        (None, "text", "dd"),
        (102, "1 2", "ee"),
    ]
    return fit_dictionaries_from_rows(
        spark,
        rows + rows[:3] + invalid_rows,
        documents_per_language=8,
        dictionary_bytes=2_000,
    )


def test_dictionaries_skip_languages_without_letters_and_respect_size_limit(
    dictionaries,
):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert all(1_000 < len(content) <= 2_000 for content in dictionaries.values())


def test_classifies_short_long_and_uppercase_texts(spark, dictionaries):
    cases = [
        (lang, generate_language_text(lang, n))
        for lang in SYLLABLES
        for n in (3, 300, 100_000)
    ]
    cases.append(("aa", generate_language_text("aa", 50).upper().replace(" ", "!! ")))
    cases.append(
        (
            "aa",
            generate_language_text("bb", 2_000) + generate_language_text("aa", 9_000),
        )
    )
    docs_df = documents(spark, enumerate(text for _, text in cases))
    expected = {doc_id: (lang, False) for doc_id, (lang, _) in enumerate(cases)}
    assert (
        collect_by_id(
            identify_languages(docs_df, dictionaries), "lang_pred", "rejected"
        )
        == expected
    )


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    result = identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), dictionaries
    )
    for doc_id, row in collect_by_id(result, "lang_pred", "score", "rejected").items():
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert row[0] in dictionaries and 0 <= row[1] <= 1
        else:
            assert row == ("und", 0, True)


def test_rejects_ties_and_preserves_null_ids_and_duplicate_rows(spark, dictionaries):
    docs_df = documents(
        spark, [(doc_id, "ελληνικά γράμματα") for doc_id in (None, 1, 1)]
    )
    expected = [(doc_id, "bb", 0, 0, True) for doc_id in (None, 1, 1)]
    assert collect_sorted(identify_languages(docs_df, dictionaries)) == expected


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    docs_df = documents(spark, {1: generate_language_text("aa", 40), 2: "ελληνικά"})
    single_language_df = identify_languages(docs_df, {"aa": dictionaries["aa"]})
    assert collect_by_id(single_language_df, "lang_pred", "rejected") == {
        1: ("aa", False),
        2: ("aa", True),
    }
    assert fit_dictionaries_from_rows(spark, []) == {}
    assert (
        collect_sorted(identify_languages(docs_df, {}), "lang_pred", "rejected")
        == [("und", False)] * 2
    )
    assert identify_languages(documents(spark, {}), dictionaries).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_tables):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_tables, "documents")
    }
    rows = queries.document_languages(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )
    assert mean(row.rejected for row in rows) < 0.01
