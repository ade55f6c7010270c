"""Daily spend forecasts for active campaigns.

Campaign spend is roughly steady, with weekend dips and occasional spikes or credits. The forecast is the campaign's
recent level times a weekday factor shared by all campaigns. Both are medians, so they are robust to outliers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from spendloom.functions.sql import array_literal, literal
from spendloom.operators.relational import aggregate, sum_exprs
from spendloom.sources.scratch import ScratchSpace

LEVEL_DAYS = 28
MIN_HISTORY_DAYS = 7
MAX_IDLE_DAYS = 7


def forecast_campaign_spend(
    platform_facts: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast spend per active campaign and day from ``start_date``, using only facts before that date."""
    start = literal(start_date)
    history = platform_facts.filter(f"campaign_id != 0 AND date < {start}")
    daily_spend = ScratchSpace(history.sparkSession).materialize(
        aggregate(history, ["campaign_id", "date"], *sum_exprs(["cost"]))
    )
    weekday_factor = f"{array_literal(_compute_weekday_factors(daily_spend), 'double')}[weekday(date)]"
    campaigns = aggregate(
        daily_spend,
        ["campaign_id"],
        "max_by(cost, date) AS last_cost",
        f"median(cost / {weekday_factor}) FILTER (WHERE date >= {start} - {LEVEL_DAYS}) AS level",
        f"count(*) >= {MIN_HISTORY_DAYS} AND max(date) >= {start} - {MAX_IDLE_DAYS} AS is_running",
    )
    horizon = (
        f"sequence({start}, {literal(start_date + timedelta(days=horizon_days - 1))})"
    )
    return (
        campaigns.filter("is_running")
        .selectExpr("*", f"explode({horizon}) AS date")
        .selectExpr(
            "campaign_id",
            "date",
            "last_cost",
            f"greatest(level * {weekday_factor}, 0D) AS forecast_cost",
        )
    )


def _compute_weekday_factors(daily_spend: DataFrame) -> list[float]:
    """Return the median ratio of daily spend to the campaign median for each weekday, Monday to Sunday."""
    ratios = daily_spend.filter("cost > 0").selectExpr(
        "weekday(date) AS weekday",
        "cost / median(cost) OVER (PARTITION BY campaign_id) AS ratio",
    )
    factors = dict(
        aggregate(
            ratios, ["weekday"], "percentile_approx(ratio, 0.5) AS factor"
        ).collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]
