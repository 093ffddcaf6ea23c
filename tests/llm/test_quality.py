from itertools import combinations, product

import numpy as np
import pytest

from ordersift.llm.quality import (
    FactorisationMachine,
    SparseRows,
    fit_quality_model,
    score_quality,
)
from ordersift.sources.tables import constant_table
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
ROWS = SparseRows(
    *map(np.array, ([0, 2, 5, 1, 0, 3], [1, 0.5, -2, 3, 1, 2], [0, 3, 4, 6]))
)


@pytest.fixture
def machine() -> FactorisationMachine:
    model = FactorisationMachine(n_features=6, rank=3)
    model.parameters = np.random.default_rng(1).normal(0, 0.5, model.parameters.shape)
    return model


def test_sum_of_squares_identity_matches_explicit_pairwise_sum(machine):
    weights = machine.parameters[0]
    factors = machine.parameters[1:].T
    for row_index, logit in enumerate(machine.logits(ROWS)):
        entries = list(zip(*ROWS.take(np.array([row_index]))[:2]))
        interaction_term = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(
            sum(weights[i] * x for i, x in entries) + interaction_term
        )


def test_gradient_matches_finite_differences(machine):
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return np.logaddexp(0, (1 - 2 * labels) * machine.logits(ROWS)).mean()

    base_loss = compute_loss()
    for index, derivative in np.ndenumerate(machine.gradient(ROWS, labels)):
        machine.parameters[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            derivative, abs=1e-4
        )
        machine.parameters[index] -= 1e-6


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    cases = list(product(["apple", "mango"], ["blog", "wiki"])) * 10
    rows = [(n, *case) for n, case in enumerate(cases)]
    docs_df = constant_table(
        spark, rows, "doc_id long, text string, `site.kind` string"
    )
    true_labels = {n: (text == "apple") == (kind == "blog") for n, text, kind in rows}
    labels_df = constant_table(
        spark, [(n, int(label)) for n, label in true_labels.items()], LABELS_SCHEMA
    )
    scores = collect_by_id(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df, ["site.kind"])),
        "score",
    )
    assert all(abs(scores[n] - label) < 0.2 for n, label in true_labels.items())


def test_handles_edge_case_texts_metadata_and_labels(spark):
    # Synthetic spam with a prefix that looks like high-quality text.
    spam_text = f"{generate_text(1, 100)} {'BUY NOW!!! ' * 50_000}"
    rows = [
        (n, generate_text(n, 80) if n % 2 else "CLICK HERE!!! " * n, 1.0)
        for n in range(10, 50)
    ]
    amounts = [None, float("nan"), float("inf"), -5.0, 0.0] * 2
    rows += [
        *zip(range(10), EDGE_CASE_TEXTS, amounts),
        (99, spam_text, 1.0),
        *[(None, "a", None)] * 2,
    ]
    docs_df = constant_table(
        spark, rows + rows[:2], "doc_id long, text string, amount double"
    )
    docs_df = with_conflicting_columns(docs_df)
    labels = [(n, n % 2) for n in range(50)] + [
        (None, 1),
        (11, None),
        (11, 0),
        (777, 1),
        (99, 7),
    ]
    model = fit_quality_model(
        docs_df, constant_table(spark, labels, LABELS_SCHEMA), ["amount"]
    )
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(rows) + 2 and all(0 <= row.score <= 1 for row in scores)
    assert len(set(scores)) == len(rows) - 1
    assert dict(scores)[11] > 0.7 > dict(scores)[99]


def test_handles_empty_labels_and_empty_documents(spark):
    docs_df = documents(spark, {1: "text"})
    model = fit_quality_model(docs_df, constant_table(spark, [], LABELS_SCHEMA))
    assert collect_sorted(score_quality(docs_df, model)) == [(1, 0.5)]
    assert score_quality(documents(spark, {}), model).collect() == []
