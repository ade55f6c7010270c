"""Campaign lifecycle analytics. Id 0 is a placeholder for a blank id and is excluded throughout.

Facts are aggregated by campaign and day before any window function, so even the largest campaign's window partition
is bounded by its number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.patterns import normalize_name
from spendloom.functions.sql import safe_ratio
from spendloom.operators.components import connected_components
from spendloom.operators.relational import aggregate, join_null_safe, sum_exprs
from spendloom.sources.scratch import ScratchSpace


def compute_campaign_flights(facts: DataFrame, max_pause_days: int = 1) -> DataFrame:
    """Group active days into flights per ``feed`` and campaign, splitting on gaps longer than ``max_pause_days``."""
    metric_sums = sum_exprs(["impressions", "clicks", "cost"])
    date_window = "OVER (PARTITION BY feed, campaign_id ORDER BY date)"
    daily = aggregate(
        facts.filter("impressions > 0 AND campaign_id != 0"),
        ["feed", "campaign_id", "date"],
        *metric_sums,
    )
    flight_days = daily.selectExpr(
        "*",
        f"IF(datediff(date, lag(date) {date_window}) <= {max_pause_days + 1}, 0, 1) AS takes_off",
    ).selectExpr("*", f"CAST(sum(takes_off) {date_window} AS INT) AS flight_no")
    return aggregate(
        flight_days,
        ["feed", "campaign_id", "flight_no"],
        "min(date) AS start_date",
        "max(date) AS end_date",
        "count(*) AS active_days",
        *metric_sums,
    )


def build_campaign_name_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of campaign names, using each campaign's most frequent name per day."""
    name_counts = aggregate(
        facts.filter("campaign_id != 0"),
        ["campaign_id", "date", "campaign"],
        "count(*) AS uses",
    )
    daily_names = aggregate(
        name_counts,
        ["campaign_id", "date"],
        "min(struct(-uses, campaign)).campaign AS campaign",
    )
    date_window = "OVER (PARTITION BY campaign_id ORDER BY date)"
    name_changes = daily_names.selectExpr(
        "*",
        f"NOT campaign <=> lag(campaign) {date_window} AS is_new",
        f"row_number() {date_window} - 1 AS days_before",
        "count(*) OVER (PARTITION BY campaign_id) AS all_days",
    ).filter("is_new")
    return name_changes.selectExpr(
        "campaign_id",
        f"row_number() {date_window} AS version_no",
        "campaign",
        "date AS valid_from",
        f"lead(date) {date_window} AS valid_to",
        f"coalesce(lead(days_before) {date_window}, all_days) - days_before AS day_count",
    )


def build_campaign_lineage(facts: DataFrame) -> DataFrame:
    """Group campaign ids into families: connected components of ids that have shared a name.

    Each id is linked only to the smallest id for each of its names, so a common name adds just one edge per id.
    """
    scratch = ScratchSpace(facts.sparkSession)
    normalized = facts.filter("campaign_id != 0").selectExpr(
        "campaign_id", f"{normalize_name('campaign')} AS name"
    )
    id_names = scratch.materialize(normalized.filter("name != ''").distinct())
    edges = join_null_safe(
        id_names, aggregate(id_names, ["name"], "min(campaign_id) AS anchor"), ["name"]
    )
    roots = connected_components(edges.selectExpr("campaign_id", "anchor"), scratch)

    nodes = aggregate(
        edges, ["campaign_id"], "count_if(campaign_id = anchor) AS anchored_names"
    )
    members = nodes.join(
        roots.withColumnRenamed("node", "campaign_id"), "campaign_id", "left"
    ).selectExpr(
        "campaign_id", "coalesce(root, campaign_id) AS family_id", "anchored_names"
    )
    families = aggregate(
        members,
        ["family_id"],
        "count(*) AS family_ids",
        "sum(anchored_names) AS family_names",
    )
    return join_null_safe(members, families, ["family_id"]).selectExpr(
        "campaign_id", "family_id", "family_ids", "family_names"
    )


def find_missing_delivery_days(dsp: DataFrame) -> DataFrame:
    """Find missing dates within each DSP campaign's date range, flagging those missing for the whole platform."""
    campaign_days = (
        dsp.filter("campaign_id != 0")
        .selectExpr("dsp", "campaign_id", "date")
        .distinct()
    )
    gaps = campaign_days.selectExpr(
        "*",
        "datediff(lead(date) OVER (PARTITION BY dsp, campaign_id ORDER BY date), date) - 1 AS gap_days",
    )
    missing_days = gaps.filter("gap_days > 0").selectExpr(
        "dsp",
        "campaign_id",
        "gap_days",
        "explode(sequence(date + 1, date + gap_days)) AS date",
    )
    platform_days = campaign_days.selectExpr("dsp", "date", "true AS served").distinct()
    return join_null_safe(
        missing_days, platform_days, ["dsp", "date"], "left"
    ).selectExpr(
        "dsp", "campaign_id", "date", "gap_days", "served IS NULL AS platform_outage"
    )


def get_top_placements(
    dcm: DataFrame, top_n: int = 3, min_impressions: int = 10_000
) -> DataFrame:
    """Return each campaign's ``top_n`` placements by click-through rate, with their latest names."""
    totals_by_name = aggregate(
        dcm.filter("campaign_id != 0 AND placement_id != 0"),
        ["campaign_id", "placement_id", "placement"],
        "max(date) AS last_date",
        *sum_exprs(["impressions", "clicks"]),
    )
    placement_totals = aggregate(
        totals_by_name,
        ["campaign_id", "placement_id"],
        "min(struct(-unix_date(last_date), placement)).placement AS placement",
        *sum_exprs(["impressions", "clicks"]),
    )
    # Spark applies the rank limit in each task before the window, so a very large campaign is not a bottleneck.
    rank_expr = (
        "row_number() OVER (PARTITION BY campaign_id ORDER BY ctr DESC, placement_id)"
    )
    return (
        placement_totals.filter(f"impressions >= {min_impressions}")
        .selectExpr("*", "try_divide(clicks, impressions) AS ctr")
        .selectExpr("campaign_id", f"{rank_expr} AS place", "* EXCEPT (campaign_id)")
        .filter(f"place <= {top_n}")
    )


def compute_reach_bounds(dcm: DataFrame) -> DataFrame:
    """Compute daily reach and frequency bounds per campaign, assuming full or no overlap of placement audiences."""
    daily = aggregate(
        dcm.filter("campaign_id != 0"),
        ["date", "campaign_id"],
        "count(*) AS placement_rows",
        "sum(impressions) AS impressions",
        "max(reach) AS reach_low",
        "sum(reach) AS reach_high",
    )
    return daily.selectExpr(
        "*",
        f"{safe_ratio('impressions', 'reach_high')} AS frequency_low",
        f"{safe_ratio('impressions', 'reach_low')} AS frequency_high",
    )
