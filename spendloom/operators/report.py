"""Build the merged report, which joins ad-server and platform campaigns on date and labels.

The report is defined as a many-to-many join of ad-server and platform rows, with metrics summed over the joined
pairs. This fan-out counts each row once per matching row, so report totals do not represent actual spend.

The row-level join is never computed. Each side is pre-aggregated by campaign, and each total is multiplied by the
row count of the matching campaign (eager aggregation; Yan and Larson, VLDB 1995). The join then yields exactly one
row per report row.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from spendloom.functions.sql import safe_ratio
from spendloom.model import (
    AD_METRICS,
    DCM,
    DSP,
    DSP_METRICS,
    LABELS,
    REPORT_JOIN_KEY,
    REPORT_KEY,
    Feed,
)
from spendloom.operators.relational import (
    aggregate,
    join_null_safe,
    get_shuffle_partitions,
    stack,
    sum_exprs,
)
from spendloom.sources.scratch import ScratchSpace

Unmatched = Literal["null", "zero", "error"]

CAMPAIGNS_PER_SLICE = 100


def report_rows(
    dcm: DataFrame,
    dsp: DataFrame,
    scratch: ScratchSpace | None = None,
    *,
    fanout: bool = True,
    unmatched: Unmatched = "null",
    campaigns_per_slice: int = CAMPAIGNS_PER_SLICE,
) -> DataFrame:
    """Build the report from two labelled fact tables, with one row per report key.

    ``fanout=False`` counts each campaign's total once per report row instead of once per matching row.
    Unmatched platform facts are dropped. Depending on ``unmatched``, unmatched ad-server facts get null or zero
    platform columns, or fail the job. ``ad_reach`` is a plain sum, not unique reach.
    """
    joined = join_campaigns(dcm, dsp, scratch, campaigns_per_slice)
    if unmatched == "error":
        error_message = "concat('no platform facts for ', ad_campaign, ' on ', date)"
        joined = joined.filter(
            f"assert_true(dsp_rows IS NOT NULL, {error_message}) IS NULL"
        )
    ad_weight, dsp_weight = (
        ("coalesce(dsp_rows, 1)", "ad_rows") if fanout else ("1", "1")
    )
    report = joined.selectExpr(
        *REPORT_KEY,
        *(f"{name} * {ad_weight} AS {name}" for name in AD_METRICS),
        *(f"{name} * {dsp_weight} AS {name}" for name in DSP_METRICS),
    )
    if unmatched == "zero":
        return report.fillna(
            {"dsp_campaign": "", **dict.fromkeys(["dsp_campaign_id", *DSP_METRICS], 0)}
        )
    return report


def additive_report(dcm: DataFrame, dsp: DataFrame) -> DataFrame:
    """Build a report whose totals reconcile with the source feeds, with one row per ad-server campaign.

    Platform metrics for each date and label combination are allocated in proportion to campaign impressions, or
    equally if there are none. Unmatched platform metrics get their own row, with null ad columns.
    """
    campaigns = campaign_totals(dcm, DCM, "ad_")
    ad_totals = aggregate(
        campaigns,
        REPORT_JOIN_KEY,
        "sum(ad_impressions) AS group_impressions",
        "count(*) AS group_size",
    )
    groups = ad_totals.join(
        aggregate(dsp, REPORT_JOIN_KEY, *sum_exprs(DSP.metrics, "dsp_")),
        list(REPORT_JOIN_KEY),
        "full",
    )
    allocation_ratio = f"coalesce({safe_ratio('ad_impressions', 'group_impressions')}, 1 / group_size, 1)"
    return stack(
        [
            join_null_safe(campaigns, groups, REPORT_JOIN_KEY),
            groups.filter("group_size IS NULL"),
        ]
    ).selectExpr(
        *REPORT_JOIN_KEY,
        "ad_campaign_id",
        "ad_campaign",
        *AD_METRICS,
        *(f"{name} * {allocation_ratio} AS {name}" for name in DSP_METRICS),
    )


def campaign_totals(facts: DataFrame, feed: Feed, prefix: str) -> DataFrame:
    """Sum metrics and count ``rows`` by date, labels and campaign, adding ``prefix`` to all but the join key."""
    campaign_renames = {
        "campaign_id": f"{prefix}campaign_id",
        "campaign": f"{prefix}campaign",
    }
    return aggregate(
        facts.withColumnsRenamed(campaign_renames),
        [*REPORT_JOIN_KEY, *campaign_renames.values()],
        *sum_exprs(feed.metrics, prefix),
        f"count(*) AS {prefix}rows",
    )


def join_campaigns(
    dcm: DataFrame,
    dsp: DataFrame,
    scratch: ScratchSpace | None = None,
    campaigns_per_slice: int = CAMPAIGNS_PER_SLICE,
) -> DataFrame:
    """Left-join ad-server campaign totals to platform campaign totals on date and labels.

    A skewed key, typically the unidentified labels, can produce far more rows than it reads. Both sides of such a key
    are salted into slices so that each pair of slices yields about ``campaigns_per_slice ** 2`` rows, and each slice is
    replicated to every slice on the other side. AQE sizes tasks by their input, so the partition count is fixed.
    """
    unioned = stack(
        [campaign_totals(dcm, DCM, "ad_"), campaign_totals(dsp, DSP, "dsp_")]
    )
    totals = (scratch or ScratchSpace(dcm.sparkSession)).materialize(unioned)
    n_partitions = get_shuffle_partitions(dcm.sparkSession)
    salted_key = [*REPORT_JOIN_KEY, "ad_slice", "dsp_slice"]

    def build_slice_count(side: str, other_side: str) -> str:
        pairs_per_other_slice = f"count({side}_rows) * least(count({other_side}_rows), {campaigns_per_slice})"
        return (
            f"ceil({pairs_per_other_slice} / {campaigns_per_slice**2}) AS {side}_slices"
        )

    slice_counts = aggregate(
        totals,
        REPORT_JOIN_KEY,
        build_slice_count("ad", "dsp"),
        build_slice_count("dsp", "ad"),
    )
    skewed_keys = slice_counts.filter("ad_slices * dsp_slices > 1")

    def add_salt(side: str, other_side: str) -> DataFrame:
        columns = [
            *REPORT_JOIN_KEY,
            *(name for name in totals.columns if name.startswith(f"{side}_")),
        ]
        return join_null_safe(
            totals.filter(f"{side}_rows IS NOT NULL"),
            skewed_keys,
            REPORT_JOIN_KEY,
            "left",
        ).selectExpr(
            *columns,
            f"ad_slices IS NULL AS {side}_is_whole",
            f"pmod(xxhash64({side}_campaign_id, {side}_campaign), coalesce({side}_slices, 1)) AS {side}_slice",
            f"explode(sequence(0L, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
        )

    ad_side, dsp_side = (
        add_salt(*pair).repartition(n_partitions, *salted_key)
        for pair in (("ad", "dsp"), ("dsp", "ad"))
    )
    # A salted key always has platform facts, so an empty platform slice does not mean the row is unmatched.
    joined = ad_side.join(dsp_side.hint("merge"), salted_key, "left").filter(
        "dsp_rows IS NOT NULL OR ad_is_whole"
    )
    return joined.drop("ad_slice", "dsp_slice", "ad_is_whole", "dsp_is_whole")


def fold_text(facts: DataFrame) -> DataFrame:
    """Lowercase and right-trim the labels and campaign to mimic a case-insensitive database collation."""
    to_normalize = {*LABELS, "campaign"}
    return facts.selectExpr(
        *(
            f"lower(rtrim({name})) AS {name}" if name in to_normalize else name
            for name in facts.columns
        )
    )
