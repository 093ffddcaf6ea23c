"""Model training helpers for fold assignment, label joins and bounded sampling."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.documents import deduplicate_by_id
from ordersift.operators.joins import join_lookup
from ordersift.workspace import checkpoint_eagerly


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. Null ids belong to no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def sampling_order() -> list[Column]:
    """Return sort keys for a deterministic pseudo-random ordering of documents."""
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def join_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their binary `label`, returning one row per labelled document.

    Labels other than 0 or 1 (including null) and labels without a matching document are ignored.
    Conflicting labels resolve to 1. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    return join_lookup(
        deduplicate_by_id(texts),
        checkpoint_eagerly(_get_valid_labels(labels)),
        ["doc_id"],
    )


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Deterministically sample at most `max_documents` of the rows that `join_labels` returns."""
    matched_labels = _get_valid_labels(labels).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    return join_sample_texts(
        texts, matched_labels.orderBy(*sampling_order()).limit(max_documents)
    )


def join_sample_texts(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Broadcast-join a bounded sample to its documents, keeping the maximum row per `doc_id`."""
    joined = texts.join(F.broadcast(checkpoint_eagerly(sample)), "doc_id")
    payload = F.struct(*(name for name in joined.columns if name != "doc_id"))
    return (
        joined.groupBy("doc_id")
        .agg(F.max(payload).alias("rest"))
        .select("doc_id", "rest.*")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
