"""Audits of each rule's effect on the stored facts under first-match labelling.

Facts that match the same set of rules are equivalent here, so every check starts from one row per set of matched rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import array_literal, comma_join, literal, struct
from spendloom.model import LABELS, Table
from spendloom.operators.labels import candidate_rules, match_names, name_totals
from spendloom.operators.relational import aggregate, sum_exprs
from spendloom.operators.rulebook import FIRST_MATCH, Rulebook, eligible_rules
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.scratch import ScratchSpace

_RULE_VERDICTS = Table(
    "rule_verdicts",
    {"rule_id": "bigint", "kept": "boolean", "changed_rows": "bigint"},
    ("rule_id",),
)
_DROPPED_VERDICT = {"kept": False, "changed_rows": 0}


def compute_rule_usage(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the facts each rule matches and labels, per label kind, flagging unused and shadowed rules."""
    candidates = _rank_candidate_rules(facts, Rulebook.load(rules)).selectExpr(
        "label_kind", "fact_rows", "posexplode(contenders.id) AS (place, rule_id)"
    )
    counts = aggregate(
        candidates,
        ["rule_id", "label_kind"],
        "sum(fact_rows) AS matched_rows",
        "sum(IF(place = 0, fact_rows, 0)) AS won_rows",
    )
    eligible = eligible_rules(rules).select("rule_id", "label_kind", "label")
    usage = eligible.join(counts, ["rule_id", "label_kind"], "left").fillna(0)
    return usage.selectExpr(
        "*",
        "CASE WHEN matched_rows = 0 THEN 'unused' WHEN won_rows = 0 THEN 'shadowed' ELSE 'active' END AS status",
    )


def find_rule_conflicts(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Find pairs of rules that match the same facts but assign different labels.

    The number of pairs is bounded by the size of the rulebook, not by the number of facts.
    """
    conflicting_rules = "filter(contenders, rule -> rule.id > earlier_rule AND rule.label != earlier_label)"
    pairs = (
        _rank_candidate_rules(facts, rulebook)
        .selectExpr("*", "inline(contenders) AS (earlier_rule, earlier_label)")
        .selectExpr("*", f"inline({conflicting_rules}) AS (later_rule, later_label)")
    )
    return aggregate(
        pairs,
        ["label_kind", "earlier_rule", "later_rule", "earlier_label", "later_label"],
        *sum_exprs(["fact_rows", "impressions"]),
    )


def prune_redundant_rules(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Evaluate rules from last to first, marking a rule as dropped if removing it changes no fact's labels.

    Whether a rule is kept depends only on which later rules are kept. So instead of running one job per rule, each
    job evaluates all rules against the previous job's results until they converge. The fixed point equals the result
    of a sequential pass, and takes one more job than the length of the longest chain of fallback rules.
    """
    with ScratchSpace(facts.sparkSession) as scratch:
        candidates = scratch.materialize(
            _rank_candidate_rules(facts, rulebook).drop("impressions")
        )
        kept_ids = None
        while (
            changed_rows := _count_rows_changed_by_removal(candidates, kept_ids)
        ).keys() != kept_ids:
            kept_ids = set(changed_rows)
    kept_rules = (
        {"rule_id": rule_id, "kept": True, "changed_rows": count}
        for rule_id, count in changed_rows.items()
    )
    verdicts = create_local_df(facts.sparkSession, _RULE_VERDICTS, kept_rules)
    return (
        rulebook.rules.selectExpr("id AS rule_id")
        .join(verdicts, "rule_id", "left")
        .fillna(_DROPPED_VERDICT)
    )


def _rank_candidate_rules(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return the candidate rules (``contenders``) in priority order for each matched rule set and ``label_kind``."""
    matched = match_names(
        name_totals(facts, *sum_exprs(["impressions"])), rulebook, FIRST_MATCH
    )
    rule_sets = aggregate(
        matched, ["matched"], *sum_exprs(["fact_rows", "impressions"])
    )
    candidate_structs = [
        struct(
            f"'{kind}' AS label_kind",
            f"{literal(FIRST_MATCH.defaults[kind])} AS default_label",
            f"transform({candidate_rules(kind)}, rule -> struct(rule.id AS id, rule.{kind} AS label)) AS contenders",
        )
        for kind in LABELS
    ]
    return rule_sets.selectExpr(
        "matched.id AS rule_set",
        "fact_rows",
        "impressions",
        f"inline(array({comma_join(*candidate_structs)}))",
    ).filter("size(contenders) > 0")


def _count_rows_changed_by_removal(
    candidates: DataFrame, kept_ids: set[int] | None
) -> dict[int, int]:
    """Count the facts that would be relabelled if each top-ranked rule fell back to the next kept rule or default."""
    is_kept = (
        "true"
        if kept_ids is None
        else f"array_contains({array_literal(kept_ids, 'bigint')}, rule.id)"
    )
    fallback_rules = f"filter(contenders, (rule, i) -> i > 0 AND {is_kept})"
    changed = candidates.filter(
        f"contenders[0].label != coalesce(get({fallback_rules}, 0).label, default_label)"
    )
    # Count each fact once per rule, even if the rule assigns several of its labels.
    deduplicated = changed.selectExpr(
        "contenders[0].id AS rule_id", "rule_set", "fact_rows"
    ).distinct()
    return dict(
        aggregate(deduplicated, ["rule_id"], *sum_exprs(["fact_rows"])).collect()
    )
