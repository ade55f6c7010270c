"""Audits of label quality under the current rules, and of the impact of a rule change or reset.

Most checks aggregate facts by name first and label only the aggregates, which avoids joining back to the facts.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from spendloom.functions.patterns import tokenize_name, normalize_name, regex_match
from spendloom.functions.sql import (
    array_literal,
    evaluate_once,
    comma_join,
    literal,
    safe_ratio,
    struct,
)
from spendloom.model import LABELS
from spendloom.operators.labels import (
    fill_default_labels,
    is_identified,
    label_facts,
    label_names,
    name_totals,
)
from spendloom.operators.relational import (
    aggregate,
    repartition_evenly,
    stack,
    sum_exprs,
)
from spendloom.operators.rulebook import (
    FIRST_MATCH,
    GREATEST_LABEL,
    Rulebook,
    Strategy,
    match_text,
)
from spendloom.sources.scratch import ScratchSpace

# Expected underscore-separated tokens for each name field, in order.
NAMING_CONVENTION = {
    "dcm_campaign": ("brand", "sub_brand"),
    "placement": ("dsp", "ad_type"),
    "dsp_campaign": ("brand", "sub_brand", "ad_type"),
}


def find_classifier_disagreements(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Find labels that a reset would change under the same rules, with the affected delivery per ``feed``."""
    names = name_totals(facts, *sum_exprs(["impressions"]))
    changes = _diff_labels(names, (rulebook, FIRST_MATCH), (rulebook, GREATEST_LABEL))
    return aggregate(
        changes.withColumnsRenamed(
            {"old_label": "first_label", "new_label": "greatest_label"}
        ),
        ["feed", "label_kind", "first_label", "greatest_label"],
        "sum(fact_rows) AS fact_rows",
        "count(DISTINCT campaign_id) AS campaign_count",
        "sum(impressions) AS impressions",
    )


def compute_rule_change_impact(
    facts: DataFrame, current: Rulebook, proposed: Rulebook
) -> DataFrame:
    """Compute the delivery and spend per ``feed`` that would be relabelled under the proposed rules."""
    names = name_totals(facts, *sum_exprs(["impressions", "cost"]))
    changes = _diff_labels(names, (current, FIRST_MATCH), (proposed, FIRST_MATCH))
    return aggregate(
        changes,
        ["feed", "label_kind", "old_label", "new_label"],
        *sum_exprs(["fact_rows", "impressions", "cost"]),
    )


def compute_classification_coverage(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compute the fully labelled row count and each label's impression coverage per ``feed`` and day."""
    share_exprs = [
        f"{safe_ratio(f'sum(IF({is_identified(kind)}, impressions, 0))', 'sum(impressions)')} AS {kind}_share"
        for kind in LABELS
    ]
    return aggregate(
        label_facts(facts, rulebook),
        ["feed", "date"],
        "count(*) AS fact_rows",
        f"count_if({' AND '.join(map(is_identified, LABELS))}) AS identified_rows",
        "sum(impressions) AS impressions",
        *share_exprs,
    )


def rank_unlabelled_campaigns(
    platform_facts: DataFrame, rulebook: Rulebook, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` highest-cost DSP campaigns missing each label, to help prioritize new rules."""
    campaigns = name_totals(
        platform_facts, "round(sum(cost), 4) AS cost", "max(date) AS last_date"
    )
    missing_labels = comma_join(
        *(f"IF({is_identified(kind)}, NULL, '{kind}')" for kind in LABELS)
    )
    # Spark applies the rank limit in each task first, so having only three window partitions is not a bottleneck.
    rank_expr = "row_number() OVER (PARTITION BY label_kind ORDER BY cost DESC, campaign_id, campaign)"
    return (
        label_names(campaigns, rulebook)
        .selectExpr(
            "*", f"explode(array_compact(array({missing_labels}))) AS label_kind"
        )
        .selectExpr(
            "label_kind",
            f"{rank_expr} AS place",
            "campaign_id",
            "campaign",
            "cost",
            "fact_rows AS day_count",
            "last_date",
        )
        .filter(f"place <= {top_n}")
    )


def find_misspelled_brand_tokens(
    facts: DataFrame, rulebook: Rulebook, max_distance: int = 2, min_length: int = 4
) -> DataFrame:
    """For campaigns with no brand, suggest the rulebook brand closest to the name's first token by edit distance."""
    unidentified = label_names(name_totals(facts), rulebook).filter(
        f"NOT {is_identified('brand')}"
    )
    tokens = aggregate(
        unidentified.selectExpr(
            f"{tokenize_name('campaign')}[0] AS token", "fact_rows"
        ),
        ["token"],
        *sum_exprs(["fact_rows"]),
    )
    brands = array_literal(rulebook.values_of("brand"), "string")
    # levenshtein exits early and returns -1 when the distance exceeds the threshold.
    scored_brand = f"struct(levenshtein(token, lower(brand), {max_distance}) AS distance, brand AS brand)"
    candidate_brands = f"filter(transform({brands}, brand -> {scored_brand}), pair -> pair.distance >= 0)"
    return (
        repartition_evenly(tokens.filter(f"length(token) >= {min_length}"))
        .selectExpr("*", evaluate_once(f"array_min({candidate_brands}) AS nearest"))
        .filter("nearest IS NOT NULL")
        .selectExpr(
            "token", "nearest.brand AS suggested_brand", "nearest.distance", "fact_rows"
        )
    )


def preview_pattern_matches(
    facts: DataFrame, rulebook: Rulebook, pattern: str, fields: Collection[str]
) -> DataFrame:
    """Return the names a draft rule would match during a load, with their match text and current labels."""
    names = name_totals(facts)
    with_text = names.selectExpr(
        "*",
        evaluate_once(
            f"{match_text(fields, FIRST_MATCH, names.columns)} AS match_text"
        ),
    )
    labelled = label_names(
        with_text.filter(regex_match("match_text", pattern)), rulebook
    )
    return labelled.selectExpr(*with_text.columns, *LABELS)


def find_match_text_differences(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Find match texts that differ between a load and a reset, per name and set of ``fields`` used by the rules."""
    names = name_totals(facts)
    text_pairs = [
        struct(
            f"'{'+'.join(fields)}' AS fields",
            f"{match_text(fields, FIRST_MATCH, names.columns)} AS load_text",
            f"{match_text(fields, GREATEST_LABEL, names.columns)} AS reset_text",
        )
        for fields in dict.fromkeys([(), *rulebook.field_sets()])
    ]
    return names.selectExpr("*", f"inline(array({comma_join(*text_pairs)}))").filter(
        "load_text != reset_text"
    )


def find_blank_labels(classified: DataFrame) -> DataFrame:
    """Return rows with an empty label or a reset's default label, substituting the default used by a load.

    These values also mean "unidentified", but they do not join to the rows that a load leaves unidentified.
    """
    placeholders = {
        kind: comma_join("''", literal(GREATEST_LABEL.defaults[kind]))
        for kind in LABELS
    }
    nullified = classified.selectExpr(
        f"* EXCEPT ({comma_join(*LABELS)})",
        f"{struct(*LABELS)} AS stored",
        *(
            f"IF({kind} IN ({placeholders[kind]}), NULL, {kind}) AS {kind}"
            for kind in LABELS
        ),
    )
    return (
        fill_default_labels(nullified, FIRST_MATCH)
        .filter(f"{struct(*LABELS)} != stored")
        .drop("stored")
    )


def find_label_variants(classified: DataFrame) -> DataFrame:
    """Find stored labels that differ from a more common label only in case or spaces, causing join mismatches."""
    combinations = aggregate(classified, LABELS, "count(*) AS fact_rows")
    labels = aggregate(
        combinations.unpivot("fact_rows", list(LABELS), "label_kind", "label"),
        ["label_kind", "label"],
        *sum_exprs(["fact_rows"]),
    ).selectExpr("*", "lower(replace(label, ' ')) AS letters")
    canonical = aggregate(
        labels,
        ["label_kind", "letters"],
        "min(struct(-fact_rows, label)).label AS usual_label",
    )
    variants = labels.join(canonical, ["label_kind", "letters"]).filter(
        "label != usual_label"
    )
    return variants.selectExpr("label_kind", "label", "usual_label", "fact_rows")


def audit_naming_convention(names_by_field: Mapping[str, DataFrame]) -> DataFrame:
    """Parse each distinct name into tokens and check it against the naming convention.

    ``names_by_field`` maps keys of ``NAMING_CONVENTION`` to single-column DataFrames of names.
    """
    return stack(
        _audit_names(field, names, NAMING_CONVENTION[field])
        for field, names in names_by_field.items()
    )


def _audit_names(field: str, names: DataFrame, expected: Sequence[str]) -> DataFrame:
    def extract_token(kind: str) -> str:
        return (
            f"nullif(get(pieces, {expected.index(kind)}), '')"
            if kind in expected
            else "CAST(NULL AS STRING)"
        )

    name_counts = aggregate(names.toDF("name"), ["name"], "count(*) AS fact_rows")
    status = f"""CASE
        WHEN {" OR ".join(f"{extract_token(kind)} IS NULL" for kind in expected)} THEN 'incomplete'
        WHEN size(pieces) > {len(expected)} THEN 'extended'
        ELSE 'exact'
    END"""
    return name_counts.selectExpr(
        "*", f"split({normalize_name('name')}, '_') AS pieces"
    ).selectExpr(
        f"{literal(field)} AS field",
        "name",
        *(f"{extract_token(kind)} AS {kind}_token" for kind in (*LABELS, "ad_type")),
        f"{status} AS status",
        "fact_rows",
    )


def _diff_labels(
    names: DataFrame, old: tuple[Rulebook, Strategy], new: tuple[Rulebook, Strategy]
) -> DataFrame:
    """Return one row per name and ``label_kind`` where ``old`` and ``new`` assign different labels."""
    labelled = label_names(names, *old).selectExpr(
        *names.columns, f"{struct(*LABELS)} AS old"
    )
    baseline = ScratchSpace(names.sparkSession).materialize(labelled)
    pairs = [
        struct(
            f"'{kind}' AS label_kind",
            f"old.{kind} AS old_label",
            f"{kind} AS new_label",
        )
        for kind in LABELS
    ]
    compared = label_names(baseline, *new).selectExpr(
        *names.columns, f"inline(array({comma_join(*pairs)}))"
    )
    return compared.filter("old_label != new_label")
