from __future__ import annotations

import functools
import random
import re

import pytest

from spendloom.audits.labels import find_misspelled_brand_tokens
from spendloom.audits.rules import prune_redundant_rules
from spendloom.model import DCM, DSP, LABELS
from spendloom.operators.labels import label_facts
from spendloom.operators.relational import stack
from spendloom.operators.rulebook import FIRST_MATCH, GREATEST_LABEL
from tests.builders import day, make_facts, make_rule, make_rulebook
from tests.compare import assert_rows_equal, collect_rows


def make_platform_facts(spark, *campaigns):
    return make_facts(
        spark, DSP, *((day(1), 900, campaign, 1.0, 1, 1.0) for campaign in campaigns)
    )


def classify_brands(spark, rules, campaigns, strategy=FIRST_MATCH):
    labelled_df = label_facts(
        make_platform_facts(spark, *campaigns), make_rulebook(spark, *rules), strategy
    )
    return dict(collect_rows(labelled_df, "campaign", "brand"))


def test_first_match_and_greatest_label_assign_different_labels(spark):
    rules = make_rulebook(
        spark,
        make_rule(6, "_car", brand="Zest", sub_brand=""),
        make_rule(1, "^42fizz", on="campaign_id campaign", brand="Outlet"),
        make_rule(2, "FIZZ", brand="Fizz"),
        make_rule(3, "cola", sub_brand="Cola"),
        make_rule(4, "^bidx_", on="placement", dsp="BidX"),
        make_rule(5, "cola0$", on="campaign placement_id", dsp="Direct"),
    )
    ad_server_df = make_facts(
        spark, DCM, (day(1), 42, "fizz_cola", 7, "bidx_video", 1.0, 1, 1.0)
    )
    facts_df = stack([ad_server_df, make_platform_facts(spark, "fizz_car", "pop_cola")])
    assert_rows_equal(
        label_facts(facts_df, rules, FIRST_MATCH).select(
            "campaign", *LABELS, "brand_rule"
        ),
        [
            ("fizz_cola", "Outlet", "Cola", "BidX", 1),
            ("fizz_car", "Fizz", "unidentified subbrand", "unidentified dsp", 2),
            ("pop_cola", "unidentified brand", "Cola", "Direct", None),
        ],
    )
    assert_rows_equal(
        label_facts(facts_df, rules, GREATEST_LABEL).select("campaign", *LABELS),
        [
            ("fizz_cola", "Fizz", "Cola", "BidX"),
            ("fizz_car", "Zest", "", "unidentified dsp"),
            ("pop_cola", "unidentified brand", "Cola", "unidentified dsp"),
        ],
    )


@pytest.mark.parametrize(
    "strategy", [FIRST_MATCH, GREATEST_LABEL], ids=lambda strategy: strategy.name
)
@pytest.mark.parametrize(
    "patterns", [[], [None, "(fizz", "*"]], ids=["no rules", "unusable rules"]
)
def test_labels_fall_back_to_defaults_without_valid_rules(spark, patterns, strategy):
    rules = [make_rule(i, pattern, brand="Never") for i, pattern in enumerate(patterns)]
    assert classify_brands(spark, rules, ["fizz"], strategy) == {
        "fizz": "unidentified brand"
    }


def test_rule_pattern_matching(spark):
    rules = [
        make_rule(1, ".+", on="", brand="Never"),
        make_rule(2, "^ÖL_", brand="Öl"),
        make_rule(3, r"o'neil \(\d+%\)", brand="O'Neil"),
        make_rule(4, ".*soda.*|^tea", brand="Drinks"),
        make_rule(5, ".*+juice", brand="Never"),
        make_rule(6, "^$", on="", brand="Rest"),
    ]
    expected = {
        "öl_x": "Öl",
        "O'NEIL (50%)": "O'Neil",
        "a\nsoda": "Drinks",
        "tea": "Drinks",
        "juice": "Rest",
    }
    assert classify_brands(spark, rules, expected) == expected


def test_misspellings_match_reference_edit_distance_over_code_points(spark):
    @functools.cache
    def edit_distance(left, right):
        if not left or not right:
            return len(left + right)
        substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
        return min(
            substitution_cost,
            edit_distance(left[1:], right) + 1,
            edit_distance(left, right[1:]) + 1,
        )

    rng = random.Random(8)
    tokens = {"".join(rng.choices("aöз春🎈", k=rng.randint(3, 7))) for _ in range(400)}
    known_brands = ["Aöз春", "aöз春", "🎈🎈Öa", "ЗЗ", "春春春春春春"]
    closest_matches = {
        token: min(
            (edit_distance(token, brand.lower()), brand) for brand in known_brands
        )
        for token in tokens
    }
    rules = make_rulebook(
        spark,
        *(
            make_rule(i, "(unusable", brand=brand)
            for i, brand in enumerate(known_brands)
        ),
    )
    assert_rows_equal(
        find_misspelled_brand_tokens(
            make_platform_facts(spark, *(f" {token.upper()}-x" for token in tokens)),
            rules,
        ),
        [
            (token, brand, distance, 1)
            for token, (distance, brand) in closest_matches.items()
            if distance <= 2 and len(token) >= 4
        ],
    )


def test_rule_pruning_matches_sequential_reference_implementation(spark):
    rng = random.Random(3)
    label_values = ["x", "x", "y", "", None, "unidentified brand"]
    rules = [
        make_rule(
            2 * i,
            "".join(rng.choices("abcd", k=2)),
            brand=rng.choice(label_values),
            dsp=rng.choice(label_values),
        )
        for i in range(40)
    ]
    campaigns = ["".join(rng.choices("abcd", k=4)) for _ in range(60)]

    def get_labels(campaign, active_rules):
        matching_rules = [
            rule for rule in active_rules if re.search(rule["pattern"], campaign)
        ]
        return [
            next(
                (rule[label] for rule in matching_rules if rule.get(label)),
                FIRST_MATCH.defaults[label],
            )
            for label in LABELS
        ]

    retained_rules, expected = rules, []
    for candidate in reversed(rules):
        other_rules = [rule for rule in retained_rules if rule is not candidate]
        changed_count = sum(
            get_labels(campaign, other_rules) != get_labels(campaign, rules)
            for campaign in campaigns
        )
        expected.append((candidate["id"], changed_count > 0, changed_count))
        retained_rules = retained_rules if changed_count else other_rules

    assert 0 < len(retained_rules) < len(rules)
    assert_rows_equal(
        prune_redundant_rules(
            make_platform_facts(spark, *campaigns), make_rulebook(spark, *rules)
        ),
        expected,
    )
