"""Label facts with their brand, sub-brand and platform.

Labels depend only on a fact's *name*: its campaign and placement with their ids. Names repeat across dates and
campaigns repeat across placements, so rules are evaluated on the distinct values and the labels are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import evaluate_once, comma_join, literal, struct
from spendloom.model import LABELS, MATCH_FIELDS
from spendloom.operators.relational import (
    aggregate,
    join_null_safe,
    get_shuffle_partitions,
)
from spendloom.operators.rulebook import FIRST_MATCH, Rulebook, Strategy
from spendloom.sources.scratch import ScratchSpace


def name_columns(facts: DataFrame) -> list[str]:
    """Return the match fields that are present in ``facts``."""
    return [name for name in MATCH_FIELDS if name in facts.columns]


def name_totals(facts: DataFrame, *agg_exprs: str) -> DataFrame:
    """Group by name, and by ``feed`` if present, computing ``fact_rows`` and any ``agg_exprs``."""
    feed_key = ["feed"] if "feed" in facts.columns else []
    return aggregate(
        facts, [*feed_key, *name_columns(facts)], "count(*) AS fact_rows", *agg_exprs
    )


def match_names(names: DataFrame, rulebook: Rulebook, strategy: Strategy) -> DataFrame:
    """Add the ``matched`` rules to distinct names. Most rules use only campaign fields and run once per campaign."""
    join_key = [name for name in ("campaign_id", "campaign") if name in names.columns]
    if join_key in ([], name_columns(names)):
        return rulebook.match(_repartition_for_matching(names), strategy)
    campaign_rules, other_rules = rulebook.split(join_key)
    campaigns = campaign_rules.match(
        _repartition_for_matching(names.selectExpr(*join_key).distinct()), strategy
    )
    joined = join_null_safe(
        other_rules.match(names, strategy),
        campaigns.toDF(*join_key, "inherited"),
        join_key,
    )
    return joined.selectExpr(
        *names.columns,
        evaluate_once("sort_array(concat(matched, inherited)) AS matched"),
    )


def candidate_rules(kind: str) -> str:
    """Return a SQL expression for the ``matched`` rules that set the given label, in first-match priority order."""
    return f"filter(matched, rule -> rule.{kind} != '')"


def is_identified(kind: str, strategy: Strategy = FIRST_MATCH) -> str:
    """Return a SQL predicate that tests whether a label differs from its default."""
    return f"({kind} != {literal(strategy.defaults[kind])})"


def resolve_labels(matched: DataFrame, strategy: Strategy) -> DataFrame:
    """Replace ``matched`` with the three labels, each resolved independently and null if no rule sets it.

    ``FIRST_MATCH`` takes the earliest rule with a non-empty value and also adds its id as ``<label>_rule``.
    ``GREATEST_LABEL`` takes the maximum value across all matching rules, even if it is empty.
    """
    passthrough_columns = [name for name in matched.columns if name != "matched"]
    if strategy is not FIRST_MATCH:
        return matched.selectExpr(
            *passthrough_columns,
            *(f"array_max(matched.{kind}) AS {kind}" for kind in LABELS),
        )
    first_matches = matched.selectExpr(
        "*", *(f"get({candidate_rules(kind)}, 0) AS {kind}_winner" for kind in LABELS)
    )
    return first_matches.selectExpr(
        *passthrough_columns,
        *(f"{kind}_winner.{kind}" for kind in LABELS),
        *(f"{kind}_winner.id AS {kind}_rule" for kind in LABELS),
    )


def fill_default_labels(df: DataFrame, strategy: Strategy) -> DataFrame:
    """Fill null labels with the strategy's defaults."""
    return df.fillna(dict(strategy.defaults))


def label_names(
    names: DataFrame, rulebook: Rulebook, strategy: Strategy = FIRST_MATCH
) -> DataFrame:
    """Label rows that are already deduplicated by name."""
    return fill_default_labels(
        resolve_labels(match_names(names, rulebook, strategy), strategy), strategy
    )


def label_facts(
    facts: DataFrame,
    rulebook: Rulebook,
    strategy: Strategy = FIRST_MATCH,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Label facts, preserving the row count. The input is scanned twice: for its distinct names and for the join.

    Spark estimates the facts from their compressed size, so they go on the left of an outer join to avoid a broadcast.
    """
    labels = label_names(_distinct_names(facts, scratch), rulebook, strategy)
    return join_null_safe(facts, labels, name_columns(facts), "left")


def find_mislabelled_dates(
    classified: DataFrame, rulebook: Rulebook, strategy: Strategy
) -> DataFrame:
    """Return every ``date`` in the date range of each name whose stored labels are stale under the current rules."""
    date_ranges = aggregate(
        classified,
        [*name_columns(classified), *LABELS],
        "min(date) AS first",
        "max(date) AS last",
    )
    stored = date_ranges.selectExpr(
        f"* EXCEPT ({comma_join(*LABELS)})", f"{struct(*LABELS)} AS stored"
    )
    stale = label_names(stored, rulebook, strategy).filter(
        f"{struct(*LABELS)} != stored"
    )
    return (
        stale.selectExpr("first", "last")
        .distinct()
        .selectExpr("explode(sequence(first, last)) AS date")
    )


def matching_rules(
    facts: DataFrame, rulebook: Rulebook, strategy: Strategy
) -> DataFrame:
    """Return one row per fact and matching rule, with the ``rule_id`` and the ``match_text`` it was evaluated on."""
    join_key = name_columns(facts)
    return join_null_safe(
        facts,
        rulebook.matching_pairs(facts.select(*join_key).distinct(), strategy),
        join_key,
    )


def _repartition_for_matching(names: DataFrame) -> DataFrame:
    """Repartition by name before matching so that aggregating the matches needs no further shuffle."""
    return names.repartition(
        get_shuffle_partitions(names.sparkSession),
        *name_columns(names) or names.columns,
    )


def _distinct_names(facts: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Return the distinct names. Names with placements are materialized because ``match_names`` reads them twice."""
    names = facts.selectExpr(*name_columns(facts)).distinct()
    return (
        (scratch or ScratchSpace(facts.sparkSession)).materialize(names)
        if "placement" in names.columns
        else names
    )
