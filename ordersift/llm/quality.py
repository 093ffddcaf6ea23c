"""Score document quality with a factorisation machine.

The features are hashed words, text structure statistics, and metadata. Each has a linear weight and
a latent vector, and each pairwise interaction is weighted by the dot product of the two vectors.
The identity `sum over pairs = (square of the sum - sum of the squares) / 2` makes scoring linear
in the number of non-zero features (Rendle, "Factorization Machines", 2010).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordersift.functions.values import named
from ordersift.llm.documents import map_slices, select_texts
from ordersift.llm.hashing import (
    sizes_to_offsets,
    compute_rolling_hashes,
    split_words,
    mark_group_starts,
)
from ordersift.llm.training import sample_labelled_texts, sigmoid

# The fraction of a text's bytes in each class is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".,",
    b"!?",
    b"'\"():;-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 8
_METADATA_SLOTS = 256


class SparseRows(NamedTuple):
    """CSR matrix: row `i` is the slice `bounds[i]:bounds[i + 1]` of `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.bounds)[row_ids]
        offsets = sizes_to_offsets(sizes)
        indices = np.arange(offsets[-1]) + np.repeat(
            self.bounds[row_ids] - offsets[:-1], sizes
        )
        return SparseRows(self.features[indices], self.values[indices], offsets)


class FactorisationMachine:
    """Binary classifier. `parameters` holds linear weights in row 0, followed by latent factors."""

    def __init__(self, n_features: int, rank: int):
        self.parameters = np.random.default_rng(0).normal(
            0, 0.01, (1 + rank, n_features)
        )
        self.parameters[0] = 0

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of each row. Every row must have at least one feature."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        logits, terms, sums = self._forward(rows)
        row_ids = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
        linear_grad = ((sigmoid(logits) - labels) / len(labels))[row_ids] * rows.values
        grads = [linear_grad, *(linear_grad * (sums[1:, row_ids] - terms[1:]))]
        n_features = self.parameters.shape[1]
        return np.array(
            [np.bincount(rows.features, grad, n_features) for grad in grads]
        )

    def fit(self, rows: SparseRows, labels: np.ndarray, n_steps: int = 600) -> None:
        """Train with mini-batch Adagrad and an L2 penalty. Training is deterministic."""
        rng = np.random.default_rng(0)
        squared_grad_sum = np.full_like(self.parameters, 1e-2)
        for _ in range(n_steps):
            batch = rng.integers(len(labels), size=48)
            gradient = (
                self.gradient(rows.take(batch), labels[batch]) + 2e-4 * self.parameters
            )
            squared_grad_sum += gradient**2
            self.parameters -= 0.2 * gradient / np.sqrt(squared_grad_sum)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1)
        sum_squares = np.add.reduceat(
            np.einsum("ij,ij->j", terms[1:], terms[1:]), rows.bounds[:-1]
        )
        return sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_squares) / 2, terms, sums


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: tuple[str, ...]
    word_slots: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_documents: int = 8_000,
    word_slots: int = 2**12,
    rank: int = 4,
) -> QualityModel:
    """Fit a model predicting `label` (1 = good) from `text` and `metadata` on a document sample.

    Numeric metadata columns are log-scaled; all others are hashed as categorical features. Features
    are extracted on the executors for at most `max_documents` rows. The driver collects at most
    `word_slots` word features plus a few others per document, regardless of its length. If there
    are no labelled documents, the model always predicts 0.5.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Sequence:
        features, values, offsets = _extract_features(batch, word_slots)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, flat) for flat in (features, values)
        )
        return batch["doc_id"], batch["label"], *list_arrays

    sample = sample_labelled_texts(
        _prepare_inputs(docs, metadata), labels, max_documents
    )
    schema = "doc_id long, label int, features array<int>, values array<float>"
    table = map_slices(sample, featurize_batch, schema).toArrow().sort_by("doc_id")
    machine = FactorisationMachine(_N_STATISTICS + _METADATA_SLOTS + word_slots, rank)
    if table.num_rows:
        features, values = (
            pc.list_flatten(table[c]).to_numpy() for c in ("features", "values")
        )
        offsets = sizes_to_offsets(pc.list_value_length(table["features"]).to_numpy())
        machine.fit(SparseRows(features, values, offsets), table["label"].to_numpy())
    else:
        machine.parameters[:] = 0
    return QualityModel(machine, tuple(metadata), word_slots)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality, per row without a shuffle.

    A null text is treated as empty and scored from its all-zero statistics and its metadata. Null
    metadata contributes nothing. Texts are never truncated. Rows are scored independently, so null
    ids and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], sigmoid(
            model.machine.logits(_extract_features(batch, model.word_slots))
        )

    return map_slices(
        _prepare_inputs(docs, model.metadata), score_batch, "doc_id long, score double"
    )


def _prepare_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Select the texts and encode each metadata column as a hash slot and a feature value."""

    def encode_column(name: str) -> tuple[Column, Column]:
        column = named(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            scaled = F.signum(column) * F.log1p(F.abs(column.cast("double"))) / 10
            return F.xxhash64(F.lit(name)), F.when(
                F.abs(scaled) < float("inf"), scaled
            ).otherwise(0)
        return F.xxhash64(F.lit(name), column.cast("string")), column.isNotNull().cast(
            "double"
        )

    features = [encode_column(name) for name in metadata]
    slots = F.array([F.pmod(hashed, F.lit(_METADATA_SLOTS)) for hashed, _ in features])
    values = F.array([value for _, value in features])
    return select_texts(
        docs,
        slots.cast("array<int>").alias("slots"),
        values.cast("array<float>").alias("values"),
    )


def _extract_features(batch: pa.RecordBatch, word_slots: int) -> SparseRows:
    """Extract text statistics, metadata features and a hashed bag of words with unit L2 norm."""
    n_rows = batch.num_rows
    words = split_words(pc.utf8_lower(batch["text"]))
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    row_ids = np.repeat(np.arange(n_rows), n_words)

    def mean_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, n_rows) / np.maximum(n_words, 1)

    def duplicate_ngram_ratio(length: int) -> np.ndarray:
        in_bounds = np.arange(len(row_ids)) + length <= words.bounds[1:][row_ids]
        rows, _, counts = _count_row_key_pairs(
            row_ids[in_bounds], compute_rolling_hashes(hashes, length)[in_bounds] >> 32
        )
        return mean_per_word(rows, counts - 1)

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    statistics = np.column_stack(
        [
            np.ones(n_rows),
            np.log1p(n_words) / 5,
            np.log1p(mean_per_word(row_ids, word_lengths)) / 2,
            2 * mean_per_word(row_ids, word_lengths <= 3),
            2 * duplicate_ngram_ratio(1),
            2 * duplicate_ngram_ratio(3),
            2
            * np.sqrt(
                [
                    _compute_layout_features(text)
                    for text in batch["text"].cast("large_binary").to_pylist()
                ]
            ),
        ]
    )
    word_rows, slots, counts = _count_row_key_pairs(row_ids, hashes % word_slots)
    rows = [
        np.repeat(np.arange(n_rows), _N_STATISTICS),
        np.repeat(np.arange(n_rows), pc.list_value_length(batch["slots"]).to_numpy()),
        word_rows,
    ]
    features = [
        np.tile(np.arange(_N_STATISTICS), n_rows),
        _N_STATISTICS + batch["slots"].flatten().to_numpy(),
        _N_STATISTICS + _METADATA_SLOTS + slots,
    ]
    values = [
        statistics.ravel(),
        batch["values"].flatten().to_numpy(),
        np.sqrt(counts / n_words[word_rows]),
    ]
    rows = np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.concatenate(features).astype(np.int32)[order],
        np.concatenate(values).astype(np.float32)[order],
        sizes_to_offsets(np.bincount(rows)),
    )


def _count_row_key_pairs(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, key) pairs and their counts. Keys must fit in 32 bits."""
    pairs = np.sort(rows << 32 | keys.astype(np.int64))
    starts = np.flatnonzero(mark_group_starts(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _compute_layout_features(text: bytes) -> list[float]:
    """Return the fractions of bytes per class, duplicate lines and lines ending in a period."""
    lines = [line for line in text.splitlines() if line]
    n_bytes = max(len(text), 1)
    n_lines = max(len(lines), 1)
    return [
        *(
            (len(text) - len(text.translate(None, chars))) / n_bytes
            for chars in _BYTE_CLASSES
        ),
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(b".") for line in lines) / n_lines,
    ]
