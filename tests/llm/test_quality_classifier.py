from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.factorisation_machine import FactorisationMachine, SparseRows
from spendloom.llm.quality_classifier import QualityClassifier
from tests.compare import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text

ROWS = SparseRows(
    np.array([0, 2, 3, 1, 3]),
    np.array([1.0, 0.5, -2.0, 1.5, 1.0]),
    np.array([0, 3, 3, 5]),
)


@pytest.fixture
def machine() -> FactorisationMachine:
    rng = np.random.default_rng(0)
    return FactorisationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 4, (4, 3)))
    )


def test_probabilities_match_explicit_pairwise_sum(machine):
    for start, end, actual in zip(
        ROWS.offsets, ROWS.offsets[1:], machine.probabilities(ROWS)
    ):
        entries = list(zip(ROWS.features[start:end], ROWS.values[start:end]))
        pairwise = sum(
            machine.factors[i] @ machine.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        logit = (
            machine.bias[0] + sum(machine.weights[i] * x for i, x in entries) + pairwise
        )
        assert actual == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(machine):
    labels = np.array([1.0, 0.0, 0.0])

    def log_loss() -> float:
        return -np.log(np.abs(1 - labels - machine.probabilities(ROWS))).mean()

    for params, gradient in zip(
        (machine.bias, machine.weights, machine.factors),
        machine.gradients(ROWS, labels),
    ):
        for index in np.ndindex(params.shape):
            base_loss = log_loss()
            params[index] += 1e-6
            assert (log_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    rows = [
        (doc_id, ("apple", "pear")[doc_id % 2], ("left", "right")[doc_id // 2 % 2])
        for doc_id in range(40)
    ]
    labels = {doc_id: int(doc_id % 2 == doc_id // 2 % 2) for doc_id in range(40)}
    docs_df = make_documents(spark, rows)
    labels_df = spark.createDataFrame(labels.items(), "doc_id bigint, label int")
    classifier = QualityClassifier.fit(
        docs_df, labels_df, metadata=["source"], max_examples=30
    )
    assert {
        doc_id for (doc_id,) in collect_rows(classifier.keep(docs_df, 0.5), "doc_id")
    } == {doc_id for doc_id in labels if labels[doc_id]}


def test_query_is_accurate_on_held_out_documents(
    spark, small_data, sample_texts, sample_labels
):
    scores_df = queries.quality_scores(spark, small_data)
    rows = collect_rows(scores_df)
    assert sorted(row[0] for row in rows) == sorted(sample_texts)
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        ) and 0 <= score <= 1
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            pred
            for doc_id, held_out, _, pred in rows
            if held_out and sample_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
    assert (
        "Exchange" not in explain_plan(scores_df)
        and explain_plan(scores_df, "simple").count("ArrowEvalPython") == 1
    )


def test_held_out_labels_language_and_source_do_not_affect_scores(
    spark, tiny_data, tmp_path
):
    docs_df, labels_df = (
        queries.read_table(spark, tiny_data, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    # Deliberately leak the label into the lang and source columns.
    leaky_df = docs_df.join(labels_df, "doc_id", "left").selectExpr(
        "doc_id",
        "text",
        "string(quality) AS lang",
        "string(quality) AS source",
        "n_chars",
    )
    for name, df in {"labels": flipped_df, "documents": leaky_df}.items():
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)),
        collect_rows(queries.quality_scores(spark, tiny_data)),
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (4, 1),
        (4, 1),
        (5, 1),
        (5, 0),
        (-6, 1),
        (7, 0),
        (8, None),
        (None, 1),
        (404, 0),
    ]
    classifier = QualityClassifier.fit(
        odd_docs, spark.createDataFrame(labels, "doc_id bigint, label int"), ["lang"]
    )
    scores = collect_rows(odd_docs.select("doc_id", classifier.score.alias("found")))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.5 < dict(scores)[4]
    assert classifier.keep(odd_docs, 0.5).columns == odd_docs.columns


def test_score_is_one_half_without_training_examples(spark, no_docs):
    classifier = QualityClassifier.fit(
        no_docs, spark.createDataFrame([(1, 1)], "doc_id bigint, label int")
    )
    assert collect_rows(
        make_documents(spark, [(1, generate_text(50, 1))]).select(
            classifier.score.alias("found")
        )
    ) == [(0.5,)]
    assert classifier.keep(no_docs, 0.3).count() == 0
