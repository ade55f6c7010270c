"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learnt without labels.

The label model follows Dawid and Skene (1979): votes are conditionally independent given a document's true quality.
The vote pattern counts are sufficient statistics, so Spark aggregates them over the whole corpus, and
expectation-maximisation runs on those counts. There are at most ``3 ** len(rules)`` patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import to_struct_array
from spendloom.llm.batches import map_texts, to_valid_utf8
from spendloom.llm.text_stats import STATISTICS, compute_text_statistics
from spendloom.llm.words import Words
from spendloom.sources.scratch import ScratchSpace

BAD, GOOD, ABSTAIN = range(3)
MAX_RULES = 12
HARD_FAILURE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Prior shared by all rules: the rates of bad, good and abstain votes (columns) on bad and good documents (rows),
# and the prior's strength as a pseudo-count of documents.
_PRIOR_VOTE_RATES = np.array([[0.40, 0.40, 0.20], [0.01, 0.79, 0.20]])
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes on a SQL ``measure`` of the text statistics. Abstains if neither condition holds."""

    name: str
    measure: str
    bad_if: str
    good_if: str

    @property
    def vote(self) -> Column:
        is_bad, is_good = (
            F.expr(f"({self.measure}) {condition}")
            for condition in (self.bad_if, self.good_if)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", "> 0.1", "< 0.03"),
    Rule("letters", "try_divide(n_letters + n_digits, word_chars)", "< 0.85", "> 0.9"),
    Rule("lettered_words", "try_divide(n_lettered_words, n_words)", "< 0.7", "> 0.9"),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "> 0.4", "< 0.2"),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", "> 0.2", "< 0.05"),
    Rule("stutters", "try_divide(n_stutters, n_words)", "> 0.2", "< 0.08"),
    Rule(
        "vocabulary", "try_divide(ln(n_distinct_words), ln(n_words))", "< 0.75", "> 0.8"
    ),
    Rule("repeated_runs", "try_divide(n_repeat_words, n_words)", "> 0.3", "< 0.1"),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "> 0.3", "< 0.1"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "NOT BETWEEN 3 AND 10",
        "BETWEEN 3.5 AND 8",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and the probability of each vote per rule and true class (``vote_rates``)."""

    rules: Sequence[Rule]
    shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit the model to the votes on all rows of ``stats_df``, the output of ``with_text_statistics``."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"give 1 to {MAX_RULES} rules")
        place_values = 3 ** np.arange(len(rules))
        pattern = sum(
            rule.vote * int(place_value)
            for rule, place_value in zip(rules, place_values)
        )
        pattern_counts = (
            stats_df.groupBy(pattern.alias("pattern"))
            .count()
            .toArrow()
            .sort_by("pattern")
        )
        votes = pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3
        return cls(
            rules, *expectation_maximisation(votes, pattern_counts["count"].to_numpy())
        )

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_probs = self.vote_rates[:, :, :ABSTAIN] * self.shares[:, None]
        return {
            rule.name: float(np.trace(matrix) / matrix.sum())
            for rule, matrix in zip(self.rules, joint_probs)
        }

    @property
    def probability(self) -> Column:
        """The posterior probability that a document is good, given its statistics."""
        log_odds = F.lit(float(np.log(self.shares[GOOD] / self.shares[BAD])))
        for rule, log_ratios in zip(
            self.rules, _log_likelihood_ratios(self.vote_rates)
        ):
            log_odds += F.lit(log_ratios.tolist())[rule.vote]
        return 1 / (1 + F.exp(-log_odds))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each ``text_stats`` count. All are zero for a null or empty text."""

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        return to_struct_array(**compute_text_statistics(Words.of(texts)))

    counts = map_texts(
        compute_batch_stats,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        to_valid_utf8(),
    )
    return docs.withColumns({name: counts[name] for name in STATISTICS})


def with_quality_predictions(
    stats_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality_probability``, ``base_failed`` (``HARD_FAILURE``, which overrides all votes) and ``kept``."""
    scored_df = stats_df.withColumns(
        {"base_failed": F.expr(HARD_FAILURE), "quality_probability": model.probability}
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def score_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model and return each row's ``doc_id``, statistics and prediction, scanning the texts once.

    Null and empty texts have no words and are rejected. Duplicate rows are each counted and returned, and null ids
    are preserved. Long texts are not truncated, and ``min_probability`` is inclusive. Other columns are ignored,
    and empty input gives an empty result.
    """
    counts_df = with_text_statistics(docs.select("doc_id", "text")).drop("text")
    stats_df = ScratchSpace(docs.sparkSession).materialize(counts_df)
    return with_quality_predictions(
        stats_df, LabelModel.fit(stats_df, rules), min_probability
    )


def expectation_maximisation(
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate class priors and vote rates from patterns of ``votes`` observed ``counts`` times.

    Labels are initialised by all-must-pass filtering: a document is good unless a rule votes against it.
    """
    p_good = (votes != BAD).all(axis=1).astype(float)
    for _ in range(max_iterations):
        weights = np.stack([1 - p_good, p_good]) * counts
        totals = weights.sum(axis=1) + _PRIOR_DOCUMENTS
        vote_counts = np.array(
            [
                [np.bincount(rule_votes, weight, 3) for weight in weights]
                for rule_votes in votes.T
            ]
        )
        vote_rates = (vote_counts + _PRIOR_DOCUMENTS * _PRIOR_VOTE_RATES) / totals[
            :, None
        ]
        log_odds = np.log(totals[GOOD] / totals[BAD]) + sum(
            map(np.take, _log_likelihood_ratios(vote_rates), votes.T)
        )
        p_good, prev_p_good = 1 / (1 + np.exp(-log_odds)), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
    return totals / totals.sum(), vote_rates


def _log_likelihood_ratios(vote_rates: np.ndarray) -> np.ndarray:
    """Return ``log(P(vote | good) / P(vote | bad))`` for each rule and vote."""
    return np.log(vote_rates[:, GOOD] / vote_rates[:, BAD])
