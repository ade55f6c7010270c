"""Propose labelling rules for facts that the current rules leave unidentified.

A feature (the ``clue`` column) is the part of a fact that usually indicates a label: a token at a fixed position
in a name, or the numeric range of a platform's campaign id. Each feature found in unidentified facts is a candidate
rule whose pattern matches only facts with that feature, so coverage and side effects can be computed by aggregation
regardless of the number of candidates. The label comes from the highest-priority evidence available:

``same_clue``     the current rules assign it to most facts with this feature
``spelling``      the word is a likely typo of a more common word that has or would receive that label
``counterpart``   the ad server reports this platform on the same campaigns, with no matching labelled platform facts
``stored_label``  a previous rule set assigned it to most facts with this feature
``new_word``      there is no other evidence, so the word itself is used as the label

When appended to the rule table, a proposal can only replace default labels during a load. Proposals that would
change an identified label during a reset are excluded.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.patterns import tokenize_name, generate_deletion_variants
from spendloom.functions.sql import comma_join, literal, struct
from spendloom.model import LABELS, MATCH_FIELDS, MAX_LABEL_LENGTH
from spendloom.operators.labels import match_names, name_totals, resolve_labels
from spendloom.operators.relational import aggregate, join_null_safe, stack, sum_exprs
from spendloom.operators.rulebook import (
    FIRST_MATCH,
    GREATEST_LABEL,
    STRATEGIES,
    Rulebook,
)
from spendloom.sources.scratch import ScratchSpace


class _FeatureSource(NamedTuple):
    """A feature's target label, SQL expression, rule pattern template (``%s``) and match fields."""

    label_kind: str
    clue: str
    pattern: str
    fields: tuple[str, ...]


def _extract_word(column: str, index: int) -> str:
    return rf"regexp_substr(get({tokenize_name(column)}, {index}), r'^\p{{L}}{{3,{MAX_LABEL_LENGTH}}}\z')"


_ID_BLOCK = """IF(
    placement IS NULL AND campaign_id >= 1000,
    format_string('%s[0-9]{%d}', left(string(campaign_id), 2), length(string(campaign_id)) - 2),
    NULL
)"""
# The id block rule also enables placement, which only platform facts lack, to avoid matching ad server ids.
_FEATURE_SOURCES = {
    "campaign_start": _FeatureSource(
        "brand", _extract_word("campaign", 0), "^ *%s([_ -]|$)", ("campaign",)
    ),
    "campaign_second": _FeatureSource(
        "sub_brand",
        _extract_word("campaign", 1),
        "^ *+[^_ -]*[_ -]%s([_ -]|$)",
        ("campaign",),
    ),
    "placement_start": _FeatureSource(
        "dsp", _extract_word("placement", 0), "^ *%s([_ -]|$)", ("placement",)
    ),
    "id_block": _FeatureSource("dsp", _ID_BLOCK, "^%s$", ("campaign_id", "placement")),
}
_FEATURE_KEY = ["place", "clue"]

# Evidence types in descending priority, each with its confidence at full agreement.
EVIDENCE_WEIGHTS = {
    "same_clue": 1.0,
    "spelling": 0.9,
    "counterpart": 0.85,
    "stored_label": 0.8,
    "new_word": 0.5,
}
MIN_AGREEMENT = 0.5
MIN_TYPO_LENGTH = 5


def propose_rules(
    facts: DataFrame,
    stored_labels: DataFrame,
    rulebook: Rulebook,
    *,
    safe_at_reset: bool = True,
) -> DataFrame:
    """Return proposed rules in the rule table's schema, with their evidence and the delivery they would label.

    ``facts`` holds the raw rows of both feeds and ``stored_labels`` their classified rows. If you only use
    first-match labelling, disable ``safe_at_reset`` to include proposals that would change labels during a reset.
    """
    scratch = ScratchSpace(facts.sparkSession)
    names = _label_names(facts, rulebook, scratch)
    features = scratch.materialize(
        _summarise_current_features(names).join(
            _summarise_stored_features(stored_labels), _FEATURE_KEY, "left"
        )
    )
    direct_evidence = stack(
        [
            _build_evidence(features, "same_clue", "today_label", "today_agreement"),
            _build_evidence(
                features, "stored_label", "stored_label", "stored_agreement"
            ),
            _build_evidence(
                features.filter("place != 'id_block'"),
                "new_word",
                "initcap(clue)",
                "fact_rows / all_rows",
            ),
        ]
    )
    evidence = stack(
        [
            direct_evidence,
            _build_spelling_evidence(
                features, _select_strongest_evidence(direct_evidence)
            ),
            _build_counterpart_evidence(names),
        ]
    )
    proposals = features.filter("fact_rows > 0").join(
        _select_strongest_evidence(evidence), _FEATURE_KEY
    )
    if safe_at_reset:
        proposals = proposals.filter(
            "least_reset_label IS NULL OR label <= least_reset_label"
        )
    return proposals.selectExpr(
        f"format_string({_build_case_by_source(lambda source: literal(source.pattern))}, clue) AS pattern",
        *(
            f"IF({_build_case_by_source(lambda source: source.label_kind == kind)}, label, NULL) AS {kind}"
            for kind in LABELS
        ),
        *(
            f"{_build_case_by_source(lambda source: field in source.fields)} AS use_{field}"
            for field in MATCH_FIELDS
        ),
        "evidence",
        "confidence",
        "fact_rows",
        "impressions",
    )


def _build_case_by_source(get_value: Callable[[_FeatureSource], object]) -> str:
    return (
        "CASE place "
        + " ".join(
            f"WHEN '{name}' THEN {get_value(source)}"
            for name, source in _FEATURE_SOURCES.items()
        )
        + " END"
    )


def _explode_features(names: DataFrame) -> DataFrame:
    """Return one row per labelled name and feature, with the feature's target ``label``."""
    feature_structs = [
        struct(
            f"'{name}' AS place",
            f"{source.clue} AS clue",
            f"{source.label_kind} AS label",
        )
        for name, source in _FEATURE_SOURCES.items()
    ]
    return names.selectExpr(
        "*", f"inline(array({comma_join(*feature_structs)}))"
    ).filter("clue IS NOT NULL")


def _build_top_label_aggs(prefix: str) -> list[str]:
    """Build aggregates for the most frequent label and its share of facts, given one row per feature and label.

    The denominator includes unidentified facts, so a few facts labelled by unrelated rules cannot dominate.
    """
    return [
        f"min(IF(label IS NULL, NULL, struct(-fact_rows, label))).label AS {prefix}_label",
        f"max(IF(label IS NULL, 0, fact_rows)) / sum(fact_rows) AS {prefix}_agreement",
    ]


def _label_names(
    facts: DataFrame, rulebook: Rulebook, scratch: ScratchSpace
) -> DataFrame:
    """Return totals per name with its load labels and, in ``reset``, its reset labels. Unmatched labels are null."""
    names = name_totals(facts, *sum_exprs(["impressions"]))
    reset_labels = resolve_labels(
        match_names(names, rulebook, GREATEST_LABEL), GREATEST_LABEL
    )
    names = scratch.materialize(
        reset_labels.selectExpr(*names.columns, f"{struct(*LABELS)} AS reset")
    )
    return scratch.materialize(
        resolve_labels(match_names(names, rulebook, FIRST_MATCH), FIRST_MATCH)
    )


def _summarise_current_features(names: DataFrame) -> DataFrame:
    """Return each feature's most frequent current label, minimum reset label and unidentified delivery."""
    reset_label = _build_case_by_source(lambda source: f"reset.{source.label_kind}")
    label_totals = aggregate(
        _explode_features(names),
        [*_FEATURE_KEY, "label"],
        f"min(nullif({reset_label}, '')) AS least_reset_label",
        *sum_exprs(["fact_rows", "impressions"]),
    )
    return aggregate(
        label_totals,
        _FEATURE_KEY,
        *_build_top_label_aggs("today"),
        "min(least_reset_label) AS least_reset_label",
        "sum(fact_rows) AS all_rows",
        "sum(IF(label IS NULL, fact_rows, 0)) AS fact_rows",
        "sum(IF(label IS NULL, impressions, 0)) AS impressions",
    )


def _summarise_stored_features(stored_labels: DataFrame) -> DataFrame:
    defaults = sorted(
        {
            literal(label)
            for strategy in STRATEGIES.values()
            for label in strategy.defaults.values()
        }
    )
    names = aggregate(
        stored_labels,
        ["campaign_id", "campaign", "placement", *LABELS],
        "count(*) AS fact_rows",
    )
    non_default_label = (
        f"IF(lower(trim(label)) IN ('', {comma_join(*defaults)}), NULL, label) AS label"
    )
    labelled = _explode_features(names).selectExpr(
        *_FEATURE_KEY, non_default_label, "fact_rows"
    )
    return aggregate(
        aggregate(labelled, [*_FEATURE_KEY, "label"], *sum_exprs(["fact_rows"])),
        _FEATURE_KEY,
        *_build_top_label_aggs("stored"),
    )


def _build_evidence(
    features: DataFrame, kind: str, label_expr: str, agreement_expr: str
) -> DataFrame:
    return features.filter(f"{agreement_expr} >= {MIN_AGREEMENT}").selectExpr(
        *_FEATURE_KEY,
        f"'{kind}' AS evidence",
        f"{label_expr} AS label",
        f"{EVIDENCE_WEIGHTS[kind]}D * {agreement_expr} AS confidence",
    )


def _select_strongest_evidence(evidence: DataFrame) -> DataFrame:
    rank = f"array_position(array({comma_join(*map(literal, EVIDENCE_WEIGHTS))}), evidence)"
    best = aggregate(
        evidence,
        _FEATURE_KEY,
        f"min_by(struct(evidence, label, confidence), {rank}) AS best",
    )
    return best.selectExpr(*_FEATURE_KEY, "best.*")


def _build_spelling_evidence(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each word the label of its most common fuzzy match, keeping one canonical word per deletion variant."""
    words = features.filter(
        f"place != 'id_block' AND length(clue) >= {MIN_TYPO_LENGTH}"
    ).join(labels, _FEATURE_KEY, "left")
    variants = words.selectExpr(
        "*", f"explode({generate_deletion_variants('clue')}) AS spelling"
    )
    canonical_words = aggregate(
        variants.filter("label IS NOT NULL"),
        ["place", "spelling"],
        "max(struct(evidence = 'same_clue' AS is_known, all_rows, clue, label, confidence)) AS model",
    )
    fuzzy_matches = join_null_safe(
        variants.filter("fact_rows > 0"), canonical_words, ["place", "spelling"]
    )
    return aggregate(
        fuzzy_matches.filter("model.clue != clue"), _FEATURE_KEY, "max(model) AS model"
    ).selectExpr(
        *_FEATURE_KEY,
        "'spelling' AS evidence",
        "model.label",
        f"{EVIDENCE_WEIGHTS['spelling']}D * model.confidence AS confidence",
    )


def _build_counterpart_evidence(names: DataFrame) -> DataFrame:
    """Label each id block with the platform that most often appears only in the ad server feed for its campaigns.

    Campaign names in both feeds share a two-word prefix. The sets collected per prefix stay small: the rules limit
    the number of labels, and there are fewer than two thousand id blocks.
    """
    prefixes = aggregate(
        names.selectExpr("*", f"slice({tokenize_name('campaign')}, 1, 2) AS stem"),
        ["stem"],
        f"collect_set(IF(dsp IS NULL, {_ID_BLOCK}, NULL)) AS blocks",
        "collect_set(IF(placement IS NULL, NULL, dsp)) AS served_by",
        "collect_set(IF(placement IS NULL, dsp, NULL)) AS bought_on",
    )
    votes = prefixes.selectExpr(
        "'id_block' AS place", "explode(blocks) AS clue", "served_by", "bought_on"
    ).selectExpr(
        *_FEATURE_KEY,
        "posexplode(array_except(served_by, bought_on)) AS (vote_no, label)",
    )
    vote_counts = aggregate(
        votes,
        [*_FEATURE_KEY, "label"],
        "count(*) AS votes",
        "count_if(vote_no = 0) AS stems",
    )
    top_labels = aggregate(
        vote_counts,
        _FEATURE_KEY,
        "min(struct(-votes, label)).label AS label",
        "max(votes) / sum(stems) AS share",
    )
    return _build_evidence(top_labels, "counterpart", "label", "share")
