"""The rule index is only an optimization and must not change results. All rules and names are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from spendloom.functions.patterns import IGNORE_CASE, fold_case, is_valid_regex
from spendloom.functions.required_literals import extract_required_literals
from spendloom.model import RULES
from spendloom.operators import rulebook as rulebook_module
from spendloom.operators.rulebook import FIRST_MATCH, Rulebook
from spendloom.sources.local_rows import create_local_df
from tests.builders import make_rule
from tests.compare import collect_rows


def indexed_pairs(names_df, rules_df) -> list[tuple]:
    return collect_rows(
        Rulebook.load(rules_df).matching_pairs(names_df, FIRST_MATCH),
        "campaign",
        "rule_id",
    )


def reference_pairs(names_df, rules_df) -> list[tuple]:
    valid_rules_df = names_df.sparkSession.createDataFrame(
        rules_df.filter(is_valid_regex("pattern")).toArrow()
    )
    join_condition = F.regexp_like("campaign", F.concat(F.lit(IGNORE_CASE), "pattern"))
    return collect_rows(
        valid_rules_df.join(F.broadcast(names_df), join_condition), "campaign", "id"
    )


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        (".*fizz.*", {"fizz"}),
        ("^ ?(fizz|fzco)_", {"fizz", "fzco"}),
        ("[_-]cola([_ -]|$)", {"cola"}),
        ("colas?|teas+x", {"cola", "tea"}),
        (r"^3[0-9]*[27]o'neil \(\d+%\)", {"o'neil ("}),
        (r"\Qa.b*\Ec?", {"a.b*"}),
        ("(?!forbidden)ab(?:never){0,2}", {"ab"}),
        (r"[]|(abc]x\p{Lu}", {"x"}),
        ("fizz|", {""}),
        ("(?x)a b c", {""}),
        (r"\x41bcd", {""}),
        ("[a[bc]defg]", {""}),
    ],
)
def test_extracts_required_literals(pattern, literals):
    assert extract_required_literals(pattern) == literals


def test_case_folding_is_consistent_with_case_insensitive_regex(spark):
    def character_method_expr(method, code_point):
        return f"int(java_method('java.lang.Character', '{method}', {code_point}))"

    code_points_df = (
        spark.range(0x1F000)
        .selectExpr("int(id) AS code")
        .filter("code NOT BETWEEN 55296 AND 57343")
    )
    pairs_df = code_points_df.selectExpr(
        "code",
        f"{character_method_expr('toLowerCase', character_method_expr('toUpperCase', 'code'))} AS base",
    )
    case_variants = [
        (chr(code_point), chr(base))
        for code_point, base in pairs_df.filter("code != base").collect()
    ]
    variants_df = spark.createDataFrame(case_variants, "one string, other string")
    assert variants_df.count() > 1_000
    words_df = variants_df.selectExpr("concat('a', one, 'b') AS one", "other")
    assert (
        words_df.filter(
            f"{fold_case('one')} != concat('A', {fold_case('other')}, 'B')"
        ).collect()
        == []
    )


def test_index_matches_brute_force_for_random_patterns(spark):
    rng = Random(4)
    alphabet = ["a", "b", "ab", "ba", "B", "ſ", "s", "İ", "i", "ς", "Σ", "ß", "_", "."]
    regex_tokens = r"| ( ) ( ) (?: (?= (?! (?-i) ? * + +? {2} {0,1} ^ $ [ab] [^a] []a] \. \w \b \Q \E \1".split()
    patterns = (
        "".join(rng.choices(alphabet * 4 + regex_tokens, k=rng.randint(1, 8)))
        for _ in range(3_000)
    )
    rules_df = create_local_df(
        spark,
        RULES,
        (make_rule(*id_and_pattern) for id_and_pattern in enumerate(patterns)),
    )
    campaign_names = {
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(150)
    }
    names_df = spark.createDataFrame(zip(campaign_names), "campaign string")
    matches = indexed_pairs(names_df, rules_df)
    assert len(matches) > 10_000 and sorted(matches) == sorted(
        reference_pairs(names_df, rules_df)
    )


@pytest.fixture(scope="module")
def many_rules(spark):
    templates = [
        "^brand{0}_",
        ".*BRAND{0}x.*",
        "^ ?(brand{0}|b{0}co)_",
        "[_-]product{0}([_ -]|$)",
        "^[0-9]*marke{0}ö",
    ]
    patterns = [templates[i % 5].format(i // 5) for i in range(24_999)] + [
        "^[a-z]+[0-9]_"
    ]
    return create_local_df(
        spark,
        RULES,
        (
            make_rule(*id_and_pattern, brand="Any")
            for id_and_pattern in enumerate(patterns)
        ),
    )


def test_index_of_25_000_rules_matches_brute_force_with_few_candidates(
    spark, many_rules, monkeypatch
):
    rng = Random(5)
    templates = [
        "brand{}_product{}",
        " b{}co_x{}",
        "xbrand{}X-product{} y",
        "12Marke{}Ö{}",
        "other{}_{}",
    ]
    campaign_names = {
        rng.choice(templates).format(rng.randrange(6_000), rng.randrange(6_000))
        for _ in range(60)
    }
    names_df = spark.createDataFrame(
        zip([*campaign_names, "brand7_"]), "campaign string"
    )
    matches = indexed_pairs(names_df, many_rules)
    assert len(matches) > 40 and sorted(matches) == sorted(
        reference_pairs(names_df, many_rules)
    )

    monkeypatch.setattr(rulebook_module, "search_pattern", lambda pattern: "")
    assert len(indexed_pairs(names_df, many_rules)) < 20 * len(campaign_names)
