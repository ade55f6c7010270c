"""Checks on the report and the quality of its DCM-to-DSP join. Facts are aggregated before any join."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from spendloom.functions.sql import evaluate_once, literal
from spendloom.model import (
    AD_METRICS,
    DCM,
    DSP,
    DSP_METRICS,
    LABELS,
    REPORT_JOIN_KEY,
    REPORT,
    REPORT_VALUES,
)
from spendloom.operators.relational import (
    aggregate,
    union_feeds,
    join_null_safe,
    sum_exprs,
)
from spendloom.operators.report import report_rows
from spendloom.operators.upsert import any_metric_differs, join_by_key, updated_since
from spendloom.sources.scratch import ScratchSpace


def compute_report_freshness(
    last_update: datetime | None, dcm: DataFrame, dsp: DataFrame
) -> DataFrame:
    """Return one row with the report's ``last_update`` and the number of facts and dates updated since then."""
    newer_facts = union_feeds(
        lambda feed: updated_since({DCM: dcm, DSP: dsp}[feed], last_update).selectExpr(
            "date"
        )
    )
    return newer_facts.selectExpr(
        f"{literal('success' if last_update else 'fail')} AS status",
        f"CAST({literal(last_update) if last_update else 'NULL'} AS TIMESTAMP) AS last_update",
        "count_if(feed = 'dcm') AS newer_dcm_rows",
        "count_if(feed = 'dsp') AS newer_dsp_rows",
        "count(DISTINCT date) AS dates_behind",
    )


def detect_report_drift(
    report: DataFrame, dcm: DataFrame, dsp: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Find keys where the stored report differs from a recomputed one by more than the relative ``tolerance``."""
    differs = any_metric_differs([*AD_METRICS, *DSP_METRICS], tolerance)
    status = f"CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'obsolete' WHEN {differs} THEN 'changed' END"
    comparison = evaluate_once(
        *REPORT.key,
        f"{status} AS status",
        "old.ad_impressions AS stored_impressions",
        "new.ad_impressions AS fresh_impressions",
        "old.dsp_cost AS stored_cost",
        "new.dsp_cost AS fresh_cost",
    )
    joined = join_by_key(
        report.selectExpr(*REPORT_VALUES), report_rows(dcm, dsp), REPORT.key
    )
    return joined.selectExpr(comparison).filter("status IS NOT NULL")


def profile_join_fanout(dcm: DataFrame, dsp: DataFrame) -> DataFrame:
    """Measure the report's join fan-out and the resulting cost inflation by date and labels."""

    def aggregate_feed(facts: DataFrame, prefix: str, *measures: str) -> DataFrame:
        campaigns = aggregate(
            facts,
            [*REPORT_JOIN_KEY, "campaign_id", "campaign"],
            "count(*) AS fact_rows",
            *measures,
        )
        return aggregate(
            campaigns,
            REPORT_JOIN_KEY,
            f"sum(fact_rows) AS {prefix}rows",
            f"count(*) AS {prefix}campaigns",
            *measures,
        )

    joined = aggregate_feed(dcm, "ad_").join(
        aggregate_feed(dsp, "dsp_", *sum_exprs(["cost"])), list(REPORT_JOIN_KEY), "left"
    )
    return joined.fillna({"dsp_rows": 0, "dsp_campaigns": 1, "cost": 0}).selectExpr(
        *REPORT_JOIN_KEY,
        "ad_rows",
        "dsp_rows",
        "ad_rows * dsp_rows AS pair_count",
        "ad_campaigns * dsp_campaigns AS report_rows",
        "cost AS true_cost",
        "cost * ad_rows AS reported_cost",
    )


def compute_delivery_discrepancy(dcm: DataFrame, dsp: DataFrame) -> DataFrame:
    """Reconcile ad server and DSP counts by date and labels, flagging impression discrepancies above 10%."""
    ad_totals = aggregate(
        dcm, REPORT_JOIN_KEY, *sum_exprs(["impressions", "clicks"], "ad_")
    )
    dsp_totals = aggregate(dsp, REPORT_JOIN_KEY, *sum_exprs(DSP.metrics, "dsp_"))
    return ad_totals.join(dsp_totals, list(REPORT_JOIN_KEY), "full").selectExpr(
        "*",
        "try_divide(dsp_impressions, ad_impressions) AS impression_ratio",
        """CASE
            WHEN dsp_impressions IS NULL THEN 'ad_only'
            WHEN ad_impressions IS NULL THEN 'dsp_only'
            WHEN 10 * abs(dsp_impressions - ad_impressions) > ad_impressions THEN 'discrepant'
            ELSE 'ok'
        END AS status""",
    )


def find_unreported_spend(dcm: DataFrame, dsp: DataFrame) -> DataFrame:
    """Find DSP spend that the report drops because no DCM row matches, and the first label that fails to match."""
    ad_keys = ScratchSpace(dcm.sparkSession).materialize(
        dcm.selectExpr(*REPORT_JOIN_KEY).distinct()
    )
    unmatched = dsp.join(ad_keys, list(REPORT_JOIN_KEY), "left_anti")
    for key_prefix in (["date", "brand"], ["date", "brand", "sub_brand"]):
        known_prefixes = ad_keys.selectExpr(
            *key_prefix, f"true AS knows_{key_prefix[-1]}"
        ).distinct()
        unmatched = join_null_safe(unmatched, known_prefixes, key_prefix, "left")
    failed_label = "CASE WHEN knows_sub_brand THEN 'dsp' WHEN knows_brand THEN 'sub_brand' ELSE 'brand' END"
    return aggregate(
        unmatched.selectExpr("*", f"{failed_label} AS failed_label"),
        ["campaign_id", "campaign", *LABELS, "failed_label"],
        "count(*) AS day_count",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "sum(cost) AS cost",
    )
