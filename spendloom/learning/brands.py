"""Suggesting a brand for campaign names, typos included, from names that already have one.

A name is broken into cues: the letter triples of all its words, and the near spellings of its first word, where
the convention puts the brand. Each cue learns the brand that it mostly occurs with and how reliably, and then
votes for it. The model is a table with one row per cue, so scoring is an equi-join that no common cue inflates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.patterns import (
    tokenize_name,
    generate_deletion_variants,
    normalize_name,
)
from spendloom.operators.labels import is_identified
from spendloom.operators.relational import (
    aggregate,
    join_null_safe,
    repartition_evenly,
    sum_exprs,
)
from spendloom.sources.scratch import ScratchSpace

# The weight of a vote by kind of cue. Every name has the "any" cue, which breaks the silence when no other is known.
FEATURE_WEIGHTS = {"spelling": 4.0, "first": 1.0, "later": 0.05, "any": 0.001}


def fit_brand_model(labelled: DataFrame) -> DataFrame:
    """Per cue, its most frequent ``brand`` and its ``reliability``, the smoothed share of rows that agree.

    The model is written down, so that its real size decides whether scoring broadcasts it.
    """
    examples = aggregate(
        labelled.filter(f"brand != '' AND {is_identified('brand')}"),
        ["campaign", "brand"],
        "count(*) AS uses",
    )
    votes = aggregate(
        _extract_features(examples, "campaign"),
        ["cue_kind", "cue", "brand"],
        *sum_exprs(["uses"]),
    )
    model = aggregate(
        votes,
        ["cue_kind", "cue"],
        "min(struct(-uses, brand)).brand AS brand",
        "max(uses) / (sum(uses) + 1) AS reliability",
    )
    return ScratchSpace(labelled.sparkSession).materialize(model)


def suggest_brands(facts: DataFrame, cues: DataFrame) -> DataFrame:
    """For each distinct ``campaign``, the brand with most votes and its share of the votes that could be cast."""
    campaigns = (
        facts.selectExpr("campaign")
        .distinct()
        .selectExpr("*", f"{normalize_name('campaign')} AS name")
    )
    ballots = join_null_safe(
        _extract_features(campaigns.selectExpr("name").distinct(), "name"),
        cues,
        ["cue_kind", "cue"],
        "left",
    )
    weight = (
        "CASE cue_kind "
        + " ".join(
            f"WHEN '{kind}' THEN {value}D" for kind, value in FEATURE_WEIGHTS.items()
        )
        + " END"
    )
    tallies = aggregate(
        ballots,
        ["name", "brand"],
        f"round(coalesce(sum({weight} * pow(reliability, 2)), 0), 12) AS votes",
        f"sum({weight}) AS possible",
    )
    suggestions = aggregate(
        tallies,
        ["name"],
        "min(struct(brand IS NULL, -votes, brand)).brand AS suggested_brand",
        "least(max(votes) / sum(possible), 1D) AS confidence",
    )
    return campaigns.join(suggestions, "name").drop("name")


def _extract_features(rows: DataFrame, name: str) -> DataFrame:
    def triples(word: str) -> str:
        return f"transform(sequence(1, greatest(length({word}), 1)), i -> substring(concat('^', {word}, '$'), i, 3))"

    cues_by_kind = f"""map(
        'spelling', {generate_deletion_variants("words[0]")},
        'first', {triples("words[0]")},
        'later', flatten(transform(slice(words, 2, size(words)), word -> {triples("word")})),
        'any', array('')
    )"""
    return (
        repartition_evenly(rows)
        .selectExpr("*", f"{tokenize_name(name)} AS words")
        .selectExpr(*rows.columns, f"explode({cues_by_kind}) AS (cue_kind, cues)")
        .selectExpr(*rows.columns, "cue_kind", "explode(array_distinct(cues)) AS cue")
    )
