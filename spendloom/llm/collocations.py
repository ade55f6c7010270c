"""Collocation mining: find the frequent phrases in each language whose parts are strongly associated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frequent_phrases import BLOCK_BYTES, frequent_phrases
from spendloom.llm.ranking import top_k_per_group
from spendloom.operators.relational import aggregate, join_null_safe

SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Candidates have 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped if a longer one containing it has at least ``absorbed_percent`` percent of its count.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    per_language: int = 2000
    block_bytes: int = BLOCK_BYTES


def mine_collocations(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Reads only ``text`` and ``lang``. As in ``frequent_phrases``, null text is treated as empty, a null language as
    ``und``, texts are never truncated, and duplicate rows are all counted. Empty input produces an empty result.
    """
    return rank_collocations(
        frequent_phrases(docs, config.min_count, config.max_words, config.block_bytes),
        config,
    )


def rank_collocations(
    phrases: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Score and rank the output of ``frequent_phrases``, which includes every subphrase of each candidate.

    ``a`` is the phrase count, ``n`` the language's word count, and ``l`` and ``r`` the counts of the left and right
    parts of a split. The score is the minimum Dice coefficient over all splits, in millionths, rounded down; the
    first split is used on ties. Rank ties are broken by descending count, then by phrase in ascending byte order.
    """
    candidates = phrases.filter("n_words >= 2").selectExpr(
        "lang", "phrase", "occurrences AS a", "n_words", "split(phrase, ' ') AS words"
    )
    scored = join_null_safe(
        _find_weakest_splits(candidates, phrases),
        _find_contained_phrases(candidates),
        ["lang", "phrase"],
        "left",
    )
    is_subsumed = f"100 * {_widen_count('longer')} >= {config.absorbed_percent} * {_widen_count('a')}"
    filtered = scored.filter(f"longer IS NULL OR NOT {is_subsumed}")
    top_phrases = top_k_per_group(
        filtered,
        "lang",
        [F.desc("score"), F.desc("a"), F.asc("phrase")],
        config.per_language,
    )
    word_totals = phrases.filter("n_words = 0").selectExpr("lang", "occurrences AS n")
    return top_phrases.join(word_totals, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS k"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "k",
        f"{_slice_phrase('1', 'k')} AS head",
        f"{_slice_phrase('k + 1', 'n_words')} AS tail",
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"occurrences AS {count_col}"
        )
        splits = join_null_safe(splits, part_counts, ["lang", part_col])
    score_expr = f"{2 * SCORE_SCALE} * {_widen_count('a')} DIV ({_widen_count('l')} + {_widen_count('r')}) AS score"
    weakest_splits = aggregate(
        splits, ["lang", "phrase", "a"], f"min(struct({score_expr}, k, l, r)) AS cut"
    )
    return weakest_splits.selectExpr(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def _find_contained_phrases(candidates: DataFrame) -> DataFrame:
    """Return each subphrase with the highest count of any longer candidate containing it, as ``longer``."""
    subphrases = (
        candidates.filter("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS width")
        .selectExpr("*", "explode(sequence(1, n_words - width + 1)) AS start")
        .selectExpr("lang", f"{_slice_phrase('start', 'width')} AS phrase", "a")
    )
    return aggregate(subphrases, ["lang", "phrase"], "max(a) AS longer")


def _slice_phrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _widen_count(count_col: str) -> str:
    """Cast a count to decimal to avoid 64-bit overflow in multiplication."""
    return f"CAST({count_col} AS DECIMAL(19, 0))"
