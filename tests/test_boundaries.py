"""Boundary tests for weeks, months, windows and tolerances, with manually calculated expected values."""

from __future__ import annotations

from datetime import date

from spendloom.analytics.spend import (
    compute_rolling_brand_spend,
    build_spend_rollup,
    compute_weekly_platform_share,
)
from spendloom.audits.deliveries import delivery_lateness
from spendloom.audits.report import detect_report_drift, find_unreported_spend
from spendloom.audits.rules import find_rule_conflicts
from spendloom.model import DCM, DSP
from spendloom.operators.relational import stack
from spendloom.operators.report import report_rows
from tests.builders import (
    make_timestamp,
    day,
    make_facts,
    lines,
    make_rule,
    make_rulebook,
)
from tests.compare import assert_rows_equal, collect_rows


def make_dsp_row(
    fact_date: date, cost: float, labels: str = "a b c", campaign_id: int = 1
) -> tuple:
    return (fact_date, campaign_id, "buy", 1000.0, 0, cost, *labels.split(" ", 2))


def make_dcm_row(
    fact_date: date, impressions: float = 1.0, labels: str = "a b c"
) -> tuple:
    return (fact_date, 1, "ad", 1, "video", impressions, 1, 1.0, *labels.split())


def test_rollup_deduplicates_relabelled_facts_and_does_not_count_campaign_zero(spark):
    rows = [
        make_dsp_row(day(31), 99.0, "old b c"),
        make_dsp_row(day(31), 2.0),
        make_dsp_row(date(2026, 2, 1), 4.0, campaign_id=0),
    ]
    assert_rows_equal(
        build_spend_rollup(make_facts(spark, DSP, *rows))
        .filter("depth <= 1")
        .select("depth", "month_start", "cost", "campaign_count", "cpm", "cpc"),
        [
            (0, None, 6.0, 1, 3.0, None),
            (1, day(1), 2.0, 1, 2.0, None),
            (1, date(2026, 2, 1), 4.0, 0, 4.0, None),
        ],
    )


def test_weeks_start_on_monday_ties_share_rank_and_previous_share_is_null_after_gap(
    spark,
):
    sunday, monday = day(11), day(12)
    rows = [make_dsp_row(sunday, 3.0, "a b x"), make_dsp_row(day(26), -1.0, "a b x")]
    rows += [
        make_dsp_row(monday, cost, f"a b {dsp}")
        for dsp, cost in (("x", 2.0), ("y", 2.0), ("z", 1.0))
    ]
    assert_rows_equal(
        compute_weekly_platform_share(make_facts(spark, DSP, *rows)).drop(
            "brand", "cost"
        ),
        [
            (day(5), "x", 1.0, 1, None),
            (monday, "x", 0.4, 1, 1.0),
            (monday, "y", 0.4, 1, None),
            (monday, "z", 0.2, 3, None),
            (day(26), "x", None, 1, None),
        ],
    )


def test_rolling_spend_windows_span_exactly_7_and_28_days(spark):
    rolling_df = compute_rolling_brand_spend(
        make_facts(
            spark, DSP, make_dsp_row(day(1), 1.0), make_dsp_row(date(2026, 2, 1), 10.0)
        )
    )
    spend_by_day = {row[1]: row[2:] for row in collect_rows(rolling_df)}
    assert len(spend_by_day) == 32 and spend_by_day[date(2026, 2, 1)] == (
        10,
        10,
        10,
        10,
    )
    assert [spend_by_day[day(n)] for n in (7, 8, 28, 29)] == [
        (0, 1, 1, 1),
        (0, 0, 1, 1),
        (0, 0, 1, 1),
        (0, 0, 0, 1),
    ]


def test_lateness_uses_utc_date_of_first_arrival(spark):
    first_df = lines(
        spark,
        DSP,
        {"a": ["2026-01-31|1|x|1|1|1", "2026-01-31|1|x|1|1|1.0"]},
        make_timestamp(1, 23),
    )
    later_df = lines(
        spark,
        DSP,
        {"b": ["2026-01-31|1|x|1|1|2", "2026-01-31|2|y|1|1|1", "2026-01-31|3|z|1|1|?"]},
        make_timestamp(9),
    )
    assert_rows_equal(
        delivery_lateness(stack([first_df, later_df]), DSP),
        [(day(31), 2, 1, 1, 9, 9, make_timestamp(9))],
    )


def test_unreported_spend_identifies_first_unmatched_label(spark):
    rows = [
        make_dsp_row(day(1), 1.0),
        make_dsp_row(day(1), 2.0, "a b c "),
        make_dsp_row(day(1), 3.0, "a B c"),
        make_dsp_row(day(2), 4.0),
    ]
    assert_rows_equal(
        find_unreported_spend(
            make_facts(spark, DCM, make_dcm_row(day(1))), make_facts(spark, DSP, *rows)
        ).select("failed_label", "cost"),
        [("dsp", 2.0), ("sub_brand", 3.0), ("brand", 4.0)],
    )


def test_rule_conflicts_are_case_sensitive_include_shadowed_rules_and_ignore_empty_labels(
    spark,
):
    brands = {1: "Fizz", 2: "fizz", 3: "", 4: "Fizz"}
    rules = make_rulebook(
        spark,
        *(make_rule(n, "buy", brand=brand) for n, brand in brands.items()),
        make_rule(5, "no", brand="Pop"),
    )
    matched_df = make_facts(
        spark, DSP, make_dsp_row(day(1), 1.0)[:6], make_dsp_row(day(2), 1.0)[:6]
    )
    conflicts_df = find_rule_conflicts(matched_df, rules).select(
        "earlier_rule", "later_rule", "fact_rows", "impressions"
    )
    assert_rows_equal(conflicts_df, [(1, 2, 2, 2000.0), (2, 4, 2, 2000.0)])


def test_drift_is_reported_only_above_relative_tolerance(spark):
    dsp_df = make_facts(spark, DSP, make_dsp_row(day(9), 1.0))
    stored_report_df = report_rows(
        make_facts(spark, DCM, *(make_dcm_row(day(n), 1e6) for n in (1, 2, 3))), dsp_df
    )
    current_dcm_df = make_facts(
        spark,
        DCM,
        make_dcm_row(day(1), 1e6 + 0.9),
        make_dcm_row(day(2), 1e6 + 1.1),
        make_dcm_row(day(4)),
    )
    drift_df = detect_report_drift(stored_report_df, current_dcm_df, dsp_df).select(
        "date", "status"
    )
    assert_rows_equal(
        drift_df, [(day(2), "changed"), (day(3), "obsolete"), (day(4), "missing")]
    )
