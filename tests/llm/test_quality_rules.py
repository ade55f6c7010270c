from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.quality_rules import (
    ABSTAIN,
    BAD,
    RULES,
    LabelModel,
    Rule,
    expectation_maximisation,
    score_documents,
)
from spendloom.llm.text_stats import compute_text_statistics
from spendloom.llm.words import Words
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, split_words

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_on_random_texts():
    rng = Random(0)
    fragments = (
        "a ",
        "a ",
        "a ",
        "a\n",
        "b ",
        "\n",
        "\r\n",
        " ",
        "é",
        "#",
        " ",
        "\x0b",
        "\x00",
        "longer-than-eight ",
    )
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 14)], k=rng.randrange(40)))
        for _ in range(3_000)
    ]
    counts = compute_text_statistics(Words.of(pa.array(["skipped", *texts])[1:]))
    assert list(zip(*(counts[name].tolist() for name in BASE_METRICS))) == [
        reference_counts(text) for text in texts
    ]


def test_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = (rng.random(50_000) < 0.7)[:, None]
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    rules = [Rule(str(i), "", "", "") for i in range(5)]
    model = LabelModel(
        rules, *expectation_maximisation(*np.unique(votes, axis=0, return_counts=True))
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.02)


def test_unreliable_rule_is_outvoted(spark):
    # Every fourth text is deliberately corrupted.
    texts = [generate_text(40 + doc_id % 3, doc_id) for doc_id in range(240)]
    rows = [
        (doc_id, text if doc_id % 4 else text.upper().replace(" ", "!!# "))
        for doc_id, text in enumerate(texts)
    ]
    rules = [
        Rule(name, name, "> 5", "<= 5")
        for name in ("n_symbols", "n_capitals", "n_exclamations")
    ]
    scored_df = score_documents(
        make_documents(spark, rows),
        [*rules, Rule("noise", "n_words % 3", "= 0", "> 0")],
    )
    assert dict(collect_rows(scored_df, "doc_id", "kept")) == {
        doc_id: doc_id % 4 > 0 for doc_id in range(240)
    }


def test_query_matches_reference_counts_and_agrees_with_unseen_labels(
    spark, small_data, sample_texts, sample_labels
):
    result = queries.quality_verdicts(spark, small_data).toArrow()
    counts = {doc_id: reference_counts(text) for doc_id, text in sample_texts.items()}
    failed = {
        doc_id: metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        for doc_id, metrics in counts.items()
    }
    assert_rows_equal(
        collect_rows(result, "doc_id", *BASE_METRICS, "base_failed"),
        [(k, *counts[k], failed[k]) for k in counts],
    )
    is_kept = dict(collect_rows(result, "doc_id", "kept"))
    assert not any(is_kept[doc_id] for doc_id in is_kept if failed[doc_id])
    for label in (0, 1):
        predictions = [
            is_kept[doc_id]
            for doc_id, true_label in sample_labels.items()
            if true_label == label and not failed[doc_id]
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_scores_match_per_document_expectation_maximisation(spark, tiny_data):
    scored_df = score_documents(queries.read_table(spark, tiny_data, "documents"))
    rows = scored_df.select(
        "quality_probability", "kept", "base_failed", *(rule.vote for rule in RULES)
    ).collect()
    doc_votes = [list(enumerate(row[3:])) for row in rows]
    priors = ((4, 4, 2), (0.1, 7.9, 2))

    def compute_likelihoods(responsibilities: list[float], prior: tuple) -> list[float]:
        total = sum(responsibilities) + sum(prior)
        vote_counts = Counter()
        for responsibility, votes in zip(responsibilities, doc_votes):
            vote_counts.update(dict.fromkeys(votes, responsibility))
        return [
            total
            * math.prod((vote_counts[vote] + prior[vote[1]]) / total for vote in votes)
            for votes in doc_votes
        ]

    p_good = [float(BAD not in row[3:]) for row in rows]
    for _ in range(500):
        bad_likelihoods, good_likelihoods = compute_likelihoods(
            [1 - p for p in p_good], priors[0]
        ), compute_likelihoods(p_good, priors[1])
        p_good = [
            good / (good + bad) for good, bad in zip(good_likelihoods, bad_likelihoods)
        ]
    assert [row.quality_probability for row in rows] == pytest.approx(p_good, abs=1e-4)
    assert [row.kept for row in rows] == [
        p >= 0.5 and not row.base_failed for p, row in zip(p_good, rows)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, *reference_counts(text), len(split_words(text)) >= 20)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        collect_rows(score_documents(odd_docs), "doc_id", *BASE_METRICS, "kept"),
        expected,
    )
    assert score_documents(no_docs).count() == 0
