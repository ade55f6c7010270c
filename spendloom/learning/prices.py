"""Models of price effects and spend response curves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import cpm
from spendloom.learning.factors import fit_factors
from spendloom.model import LABELS
from spendloom.operators.relational import aggregate, sum_exprs, with_totals
from spendloom.sources.scratch import ScratchSpace


def fit_price_effects(dsp: DataFrame, passes: int = 10) -> DataFrame:
    """Fit a price factor per platform, brand and sub-brand, so that platform comparisons control for brand mix.

    A row's price is modelled as ``base_cpm``, the overall CPM, times the factors of its three labels.
    """
    scratch = ScratchSpace(dsp.sparkSession)
    paid_facts = dsp.filter("impressions > 0 AND cost > 0")
    totals = scratch.materialize(
        aggregate(paid_facts, LABELS, *sum_exprs(["impressions", "cost"]))
    )
    baseline = totals.selectExpr(f"{cpm('sum(cost)', 'sum(impressions)')} AS base_cpm")
    cells = with_totals(totals, baseline).selectExpr(
        *LABELS, "cost AS actual", "impressions / 1000 * base_cpm AS expected"
    )
    factors = fit_factors(cells, ("dsp", "brand", "sub_brand"), passes, scratch)
    return with_totals(factors.withColumnRenamed("actual", "cost"), baseline)


def fit_spend_response_curves(dsp: DataFrame, min_rows: int = 20) -> DataFrame:
    """Regress log clicks on log cost per brand and platform. An elasticity below 1 means diminishing returns."""
    curves = aggregate(
        dsp.filter("cost > 0 AND clicks > 0").selectExpr(
            "*", "ln(cost) AS x", "ln(clicks) AS y"
        ),
        ["brand", "dsp"],
        "count(*) AS row_count",
        "regr_slope(y, x) AS elasticity",
        "regr_intercept(y, x) AS intercept",
        "try_divide(pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y)) AS r_squared",
        "min(cost) < max(cost) AND min(clicks) < max(clicks) AS varies",
    )
    return curves.filter(f"varies AND row_count >= {min_rows}").drop("varies")
