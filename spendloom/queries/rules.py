"""Queries on the labelling rules and the labels they assign to stored facts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from spendloom.audits import labels as label_audits
from spendloom.audits import rules as rule_audits
from spendloom.model import DCM, DSP, LABELS, MATCH_FIELDS, RULE_CHANGES, RULES
from spendloom.operators import rule_edits
from spendloom.operators import rulebook as rule_lists
from spendloom.operators.labels import (
    label_facts,
    match_names,
    matching_rules,
    name_totals,
    resolve_labels,
)
from spendloom.operators.lines import valid_lines
from spendloom.operators.relational import union_feeds
from spendloom.operators.rulebook import FIRST_MATCH, GREATEST_LABEL, Rulebook
from spendloom.plans.maintenance import change_rules
from spendloom.sources.exports import ExportReader
from spendloom.sources.scratch import ScratchSpace


def apply_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules after the submitted inserts, updates and deletes. Rejected changes are logged with reasons."""
    export = ExportReader(spark, data_dir)
    store = export.trial_store()
    change_rules(store, export.read(RULE_CHANGES))
    return store.read(RULES)


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank, overlong, malformed and duplicate definitions in stored rules and submitted changes."""
    export = ExportReader(spark, data_dir)
    return rule_edits.validate_rules(export.read(RULES), export.read(RULE_CHANGES))


def eligible_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules evaluated at load time for each of the three labels, in evaluation order."""
    return rule_lists.eligible_rules(ExportReader(spark, data_dir).read(RULES))


def compose_match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names whose concatenated match text differs between a load and a reset, so a rule may match only one."""
    return label_audits.find_match_text_differences(
        *_load_facts_and_rules(spark, data_dir)
    )


def regex_match(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "[_-]v[0-9]+([_ -]|$)",
    fields: Collection[str] = ("campaign",),
) -> DataFrame:
    """Preview a regex against stored names before saving it as a rule. The default matches relaunched campaigns."""
    return label_audits.preview_pattern_matches(
        *_load_facts_and_rules(spark, data_dir), pattern, fields
    )


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rules that match each stored fact during a reset, to trace labels to their source."""
    matches = matching_rules(*_load_facts_and_rules(spark, data_dir), GREATEST_LABEL)
    return matches.selectExpr("feed", "id AS fact_id", "rule_id", "match_text")


def classify_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored fact by first matching rule, as a load does, and include the rules applied."""
    labelled = label_facts(*_load_facts_and_rules(spark, data_dir), FIRST_MATCH)
    return labelled.selectExpr(
        "feed", "id", *LABELS, *(f"{label}_rule" for label in LABELS)
    )


def classify_max_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored fact its maximum matching labels, as a reset does."""
    return label_facts(
        *_load_facts_and_rules(spark, data_dir), GREATEST_LABEL
    ).selectExpr("feed", "id", *LABELS)


def resolve_max_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table for a reset: each distinct name with its maximum labels, or null where no rule applies."""
    facts, rulebook = _load_facts_and_rules(spark, data_dir)
    return resolve_labels(
        match_names(name_totals(facts), rulebook, GREATEST_LABEL), GREATEST_LABEL
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the labels for each valid delivered line before it is loaded."""
    export = ExportReader(spark, data_dir)
    lines = union_feeds(lambda feed: valid_lines(export.read(feed.lines), feed))
    names = ScratchSpace(spark).materialize(
        lines.selectExpr("feed", "file_name", "line_no", *MATCH_FIELDS)
    )
    return label_facts(names, Rulebook.load(export.read(RULES))).selectExpr(
        "feed", "file_name", "line_no", *LABELS
    )


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classified rows with non-standard "unidentified" values, normalized to the load-time defaults."""
    return label_audits.find_blank_labels(
        ExportReader(spark, data_dir).classified_facts()
    ).selectExpr("feed", "id", *LABELS)


def classifier_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that a reset would change even with no rule changes."""
    return label_audits.find_classifier_disagreements(
        *_load_facts_and_rules(spark, data_dir)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the submitted rule changes would shift delivery and spend between labels."""
    export = ExportReader(spark, data_dir)
    edited = rule_edits.apply_rule_changes(
        export.read(RULES), export.read(RULE_CHANGES)
    )
    return label_audits.compute_rule_change_impact(
        *_load_facts_and_rules(spark, data_dir), Rulebook.load(edited.rules)
    )


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of delivery that the current rules can label."""
    return label_audits.compute_classification_coverage(
        *_load_facts_and_rules(spark, data_dir)
    )


def unidentified_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spend platform campaigns that no rule labels."""
    export = ExportReader(spark, data_dir)
    return label_audits.rank_unlabelled_campaigns(
        export.read(DSP.raw), Rulebook.load(export.read(RULES))
    )


def misspelled_brand_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely brand for unlabelled campaigns whose name starts with a misspelled token."""
    return label_audits.find_misspelled_brand_tokens(
        *_load_facts_and_rules(spark, data_dir)
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored labels that are spelling variants of a more common label."""
    return label_audits.find_label_variants(
        ExportReader(spark, data_dir).classified_facts()
    )


def naming_convention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every campaign and placement name against the underscore-delimited naming convention."""
    export = ExportReader(spark, data_dir)
    dcm = export.read(DCM.raw)
    dsp = export.read(DSP.raw)
    return label_audits.audit_naming_convention(
        {
            "dcm_campaign": dcm.selectExpr("campaign"),
            "placement": dcm.selectExpr("placement"),
            "dsp_campaign": dsp.selectExpr("campaign"),
        }
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and how often it determines a label."""
    export = ExportReader(spark, data_dir)
    return rule_audits.compute_rule_usage(export.raw_facts(), export.read(RULES))


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that match the same facts but assign different labels."""
    return rule_audits.find_rule_conflicts(*_load_facts_and_rules(spark, data_dir))


def prune_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that can be removed without changing any stored fact's labels."""
    return rule_audits.prune_redundant_rules(*_load_facts_and_rules(spark, data_dir))


def _load_facts_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Rulebook]:
    export = ExportReader(spark, data_dir)
    return export.raw_facts(), Rulebook.load(export.read(RULES))
