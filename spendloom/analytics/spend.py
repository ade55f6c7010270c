"""Spend analytics. Window functions run over daily or weekly aggregates, never over individual fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.sql import cpm, safe_ratio
from spendloom.model import DSP, LABELS, REPORT_JOIN_KEY
from spendloom.operators.ordering import with_running_total
from spendloom.operators.relational import aggregate, join_null_safe, sum_exprs
from spendloom.operators.versions import get_latest_classified_rows
from spendloom.sources.scratch import ScratchSpace


def allocate_cost(dcm: DataFrame, dsp: DataFrame) -> DataFrame:
    """Allocate daily DSP cost to placements with the same labels, in proportion to impressions.

    Unlike the report's costs, the allocated amounts sum to actual spend. If a group has no impressions, its cost is
    split evenly across its placements.
    """
    delivery = aggregate(
        dcm,
        REPORT_JOIN_KEY,
        "sum(impressions) AS group_impressions",
        "count(*) AS group_rows",
    )
    groups = delivery.join(
        aggregate(dsp, REPORT_JOIN_KEY, *sum_exprs(["cost"], "group_")),
        list(REPORT_JOIN_KEY),
        "left",
    )
    share_expr = (
        f"coalesce({safe_ratio('impressions', 'group_impressions')}, 1 / group_rows)"
    )
    return join_null_safe(dcm, groups, REPORT_JOIN_KEY).selectExpr(
        "id",
        "date",
        "campaign_id",
        "placement_id",
        "impressions",
        f"{share_expr} AS share",
        f"{share_expr} * group_cost AS allocated_cost",
    )


def build_spend_rollup(dsp: DataFrame) -> DataFrame:
    """Roll up spend and efficiency metrics by month and labels. A fact stored under several labels is counted once."""
    rollup_cols = ["month_start", *LABELS]
    facts = get_latest_classified_rows(dsp, DSP).selectExpr(
        "*", "trunc(date, 'month') AS month_start"
    )
    campaign_totals = aggregate(
        facts, [*rollup_cols, "campaign_id"], *sum_exprs(DSP.metrics)
    )
    measures = [
        f"{len(rollup_cols)} - bit_count(grouping_id()) AS depth",
        "count(DISTINCT nullif(campaign_id, 0)) AS campaign_count",
        *sum_exprs(DSP.metrics),
    ]
    totals = campaign_totals.rollup(*rollup_cols).agg(*map(F.expr, measures))
    return totals.selectExpr(
        "depth",
        *rollup_cols,
        *DSP.metrics,
        "campaign_count",
        "try_divide(clicks, impressions) AS ctr",
        f"{cpm()} AS cpm",
        "try_divide(cost, clicks) AS cpc",
    )


def compute_weekly_platform_share(dsp: DataFrame) -> DataFrame:
    """Compute each platform's share of a brand's weekly spend, along with its share in the previous week."""
    weekly = aggregate(
        dsp.selectExpr("*", "date_sub(date, weekday(date)) AS week_start"),
        ["week_start", "brand", "dsp"],
        "round(sum(cost), 4) AS cost",
    )
    brand_total = "round(sum(cost) OVER (PARTITION BY week_start, brand), 4)"
    previous_week = "PARTITION BY brand, dsp ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return weekly.selectExpr(
        "*",
        f"{safe_ratio('cost', brand_total)} AS share",
        "rank() OVER (PARTITION BY week_start, brand ORDER BY cost DESC) AS place",
    ).selectExpr("*", f"max(share) OVER ({previous_week}) AS previous_share")


def compute_rolling_brand_spend(dsp: DataFrame) -> DataFrame:
    """Compute daily, trailing and month-to-date spend per brand, zero-filling gaps in each brand's date range."""
    date_window = "PARTITION BY brand ORDER BY date"
    daily = (
        aggregate(dsp, ["brand", "date"], *sum_exprs(["cost"]))
        .selectExpr(
            "*",
            f"coalesce(date_sub(lead(date) OVER ({date_window}), 1), date) AS until",
        )
        .selectExpr(
            "brand", "cost", "posexplode(sequence(date, until)) AS (days_since, date)"
        )
        .selectExpr("brand", "date", "IF(days_since = 0, cost, 0) AS cost")
    )
    return daily.selectExpr(
        "*",
        f"sum(cost) OVER ({date_window} ROWS 6 PRECEDING) AS cost_7d",
        f"sum(cost) OVER ({date_window} ROWS 27 PRECEDING) AS cost_28d",
        "sum(cost) OVER (PARTITION BY brand, trunc(date, 'month') ORDER BY date) AS cost_month_to_date",
    )


def detect_spend_anomalies(
    platform_facts: DataFrame, factor: int = 3, min_days: int = 7
) -> DataFrame:
    """Find days on which a campaign's CPM is more than ``factor`` times higher or lower than its median."""
    daily = aggregate(
        platform_facts.filter("campaign_id != 0"),
        ["campaign_id", "date"],
        *sum_exprs(["cost", "impressions"]),
    ).filter("impressions > 0")
    daily_cpm = daily.selectExpr("*", f"{cpm()} AS cpm").selectExpr(
        "*",
        "percentile(cpm, 0.5) OVER (PARTITION BY campaign_id) AS median_cpm",
        "count(*) OVER (PARTITION BY campaign_id) AS day_count",
    )
    direction = f"CASE WHEN cpm > {factor} * median_cpm THEN 'high' WHEN cpm < median_cpm / {factor} THEN 'low' END"
    return (
        daily_cpm.filter(f"day_count >= {min_days} AND median_cpm > 0")
        .selectExpr("* EXCEPT (day_count)", f"{direction} AS direction")
        .filter("direction IS NOT NULL")
    )


def sample_spend_for_audit(dsp: DataFrame, draws: int = 200) -> DataFrame:
    """Return a monetary unit sample: the rows at ``draws`` evenly spaced points in cumulative spend.

    Spend is measured in units of 0.0001. Rows are selected in proportion to cost, and the sample is deterministic.
    """
    population = dsp.selectExpr(
        "id", *DSP.key, *LABELS, "cost", "CAST(cost * 10000 AS DECIMAL(27, 0)) AS units"
    )
    cumulative, total_units = with_running_total(
        population.filter("units > 0"),
        [F.asc("date"), F.asc("id")],
        "units",
        ScratchSpace(dsp.sparkSession),
    )

    def count_draws_up_to(units_expr: str) -> str:
        return f"(({2 * draws} * ({units_expr}) + {total_units}BD) DIV {max(2 * total_units, 1)}BD)"

    hits = f"{count_draws_up_to('running_total')} - {count_draws_up_to('running_total - units')}"
    return cumulative.selectExpr(
        "* EXCEPT (units, running_total)", f"CAST({hits} AS INT) AS draws"
    ).filter("draws > 0")
