import zlib
from statistics import mean

import pytest
from pyspark.sql import functions as F

from ordersift.llm import queries
from ordersift.llm.training import in_fold, sample_labelled_texts
from ordersift.sources.tables import constant_table, read_table
from tests.comparison import collect_sorted
from tests.llm.corpora import DOCUMENTS_SCHEMA, read_table_rows


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = constant_table(
        spark, [(n % 50, f"text {n}") for n in range(100)], DOCUMENTS_SCHEMA
    )
    labels_df = constant_table(
        spark, [(n, n % 2) for n in range(500)], "doc_id long, label int"
    )
    first, second = (
        collect_sorted(sample_labelled_texts(docs_df.repartition(n), labels_df, 20))
        for n in (1, 7)
    )
    assert (
        first == second and len({doc_id for doc_id, _, _ in first}) == len(first) == 20
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds", "threshold"),
    [(queries.quality_scores, "quality", 2, 4, 0.7)],
)
def test_classifier_is_accurate_on_held_out_fold_without_label_leakage(
    spark, sample_tables, tmp_path, query, label, fold, n_folds, threshold
):
    rows = sorted(query(spark, sample_tables).collect())
    assert len(rows) == len(read_table_rows(sample_tables, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(sample_tables, "labels")
    }
    for expected_label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == expected_label
        ]
        assert mean(row.predicted == expected_label for row in held_out_rows) >= 0.8

    flipped_label = F.when(in_fold(fold, n_folds), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    overrides = {
        "labels": {label: flipped_label},
        "documents": {"lang": F.lit("x"), "source": F.lit("x")},
    }
    for table_name, columns in overrides.items():
        modified_df = read_table(spark, sample_tables, table_name).withColumns(columns)
        modified_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    rerun_scores = [row.score for row in sorted(query(spark, str(tmp_path)).collect())]
    assert rerun_scores == pytest.approx([row.score for row in rows])
