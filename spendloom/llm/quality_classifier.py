"""Score document quality with a factorisation machine over hashed words, text statistics and metadata.

The model is fitted on a bounded sample of labelled documents. Scoring is a single pass over the texts, without a
shuffle, and is linear in text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    expand_counts,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)
from spendloom.llm.batches import map_texts, to_valid_utf8
from spendloom.llm.factorisation_machine import FactorisationMachine, SparseRows
from spendloom.llm.steps import hash_sample
from spendloom.llm.text_stats import compute_text_statistics
from spendloom.llm.words import Words

WORD_BUCKETS = 2**13
METADATA_BUCKETS = 2**8

# Text structure features, as (numerator, denominator) pairs of counts.
_RATIOS = (
    ("n_symbols", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_stops", "n_words"),
    ("n_stutters", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_lettered_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_words", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
)
_RATIO_SCALE = 3
_FIRST_RATIO = WORD_BUCKETS + METADATA_BUCKETS
N_FEATURES = _FIRST_RATIO + len(_RATIOS)


@dataclass(frozen=True)
class QualityClassifier:
    """Document quality classifier. ``metadata`` holds SQL expressions whose values become categorical features."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_examples: int = 10_000,
        rank: int = 8,
        steps: int = 500,
        penalty: float = 1e-3,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit the classifier to ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

        At most ``max_examples`` documents, sampled by a hash of their id, are collected to the driver, each as at
        most ``N_FEATURES`` values. Null labels and labels with no matching document are ignored. Multiple labels for
        an id are averaged, and documents are deduplicated by id. With no training examples, every score is 0.5.
        """
        mean_labels = (
            labels.filter("label IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
        )
        matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = hash_sample(
            matched_labels, F.xxhash64("doc_id", F.lit(seed)), max_examples
        )
        inputs = docs.select(
            "doc_id",
            to_valid_utf8().alias("text"),
            _metadata_buckets(metadata).alias("buckets"),
        )
        features = map_texts(
            _feature_lists,
            "features array<int>, values array<float>",
            inputs.text,
            inputs.buckets,
        )
        examples = inputs.join(F.broadcast(sampled_labels), "doc_id").select(
            "doc_id", "label", features.alias("row")
        )
        train_df = (
            examples.groupBy("doc_id", "label")
            .agg(F.min("row").alias("row"))
            .select("doc_id", "label", "row.*")
        )
        table = train_df.toArrow().sort_by("doc_id")
        rows = SparseRows(
            pc.list_flatten(table["features"]).to_numpy(),
            pc.list_flatten(table["values"]).to_numpy(),
            counts_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
        )
        targets = table["label"].to_numpy()
        return cls(
            FactorisationMachine.fit(
                rows, targets, N_FEATURES, rank, steps, penalty, seed
            ),
            tuple(metadata),
        )

    @property
    def score(self) -> Column:
        """The predicted probability of label 1, based only on the row's text and metadata.

        Null texts are scored as empty strings, long texts are not truncated, and null metadata is its own category.
        """
        model = self.machine

        def predict_proba(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(extract_features(texts, buckets)))

        return map_texts(
            predict_proba, "double", to_valid_utf8(), _metadata_buckets(self.metadata)
        )

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return rows scoring at least ``min_score``, preserving all columns and duplicates. Accepts empty input."""
        return docs.filter(self.score >= min_score)


def extract_features(texts: pa.Array, metadata_buckets: pa.ListArray) -> SparseRows:
    """Build sparse features. Word and metadata vectors are each L2-normalised, so long texts get no extra weight."""
    words = Words.of(texts)
    counts = compute_text_statistics(words)
    ratios = np.stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in _RATIOS
        ],
        axis=1,
    )
    rows = np.arange(len(texts))
    feature_groups = (
        _l2_normalized_counts(
            words.counts, (words.hashes % WORD_BUCKETS).astype(np.int64)
        ),
        _l2_normalized_counts(
            metadata_buckets.value_lengths().to_numpy(),
            WORD_BUCKETS + metadata_buckets.flatten().to_numpy(),
        ),
        (
            rows[:, None] * N_FEATURES + np.arange(_FIRST_RATIO, N_FEATURES),
            _RATIO_SCALE * np.sqrt(ratios.clip(0, 1)),
        ),
    )
    flat_indices, values = (
        np.concatenate(arrays, axis=None) for arrays in zip(*feature_groups)
    )
    order = np.argsort(flat_indices, kind="stable")
    offsets = flat_indices[order].searchsorted(np.arange(len(texts) + 1) * N_FEATURES)
    return SparseRows(
        (flat_indices[order] % N_FEATURES).astype(np.int32),
        values[order].astype(np.float32),
        offsets,
    )


def _l2_normalized_counts(
    row_lengths: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of each nonzero (row, feature) entry and the square root of its relative row frequency."""
    rows, _ = expand_counts(row_lengths)
    flat_indices, counts = np.unique(rows * N_FEATURES + features, return_counts=True)
    return flat_indices, np.sqrt(counts / row_lengths[flat_indices // N_FEATURES])


def _feature_lists(texts: pa.Array, metadata_buckets: pa.ListArray) -> pa.Array:
    rows = extract_features(texts, metadata_buckets)
    return to_struct_array(
        features=to_list_array(rows.features, rows.offsets),
        values=to_list_array(rows.values, rows.offsets),
    )


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    hashes = [
        F.xxhash64(F.lit(index), F.expr(expression).cast("string"))
        for index, expression in enumerate(metadata)
    ]
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<bigint>"
    )
