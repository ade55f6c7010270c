"""Predict a placement's expected clicks, as a benchmark for underperforming or suspicious delivery.

The click-through rate (CTR) is the overall rate times an ad type factor and a platform factor, with both labels
parsed from the placement name. This is blended with the placement's historical CTR, which gains weight with click
volume. New placements therefore get a reasonable baseline and established ones a more precise estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.patterns import tokenize_name
from spendloom.learning.factors import apply_factors, fit_factors
from spendloom.operators.relational import aggregate, sum_exprs
from spendloom.sources.scratch import ScratchSpace

# Prior strength: the number of clicks needed to move a factor halfway from 1 to its observed value.
TOKEN_PRIOR_CLICKS = 10.0
PLACEMENT_PRIOR_CLICKS = 200.0

_FACTOR_KINDS = ("ad_type", "platform")
_PLACEMENT_KEY = ("placement_id", *_FACTOR_KINDS)


def predict_clicks(history: DataFrame, facts: DataFrame) -> DataFrame:
    """Fit the model on the ad-server rows in ``history`` and add ``expected_clicks`` to ``facts``."""
    scratch = ScratchSpace(history.sparkSession)
    training_df = _with_tokens(history.filter("impressions > 0 AND clicks >= 0"))
    totals = scratch.materialize(
        aggregate(training_df, _PLACEMENT_KEY, *sum_exprs(["impressions", "clicks"]))
    )
    base_rate = totals.selectExpr(
        "coalesce(sum(clicks) / sum(impressions), 0)"
    ).first()[0]
    observed = totals.selectExpr(
        *_PLACEMENT_KEY,
        "double(clicks) AS actual",
        f"impressions * {base_rate}D AS expected",
    )

    cells = aggregate(observed, _FACTOR_KINDS, *sum_exprs(["actual", "expected"]))
    factors = fit_factors(
        cells, _FACTOR_KINDS, passes=5, scratch=scratch, prior=TOKEN_PRIOR_CLICKS
    )
    placement_factors = apply_factors(
        observed.filter("placement_id != 0"), factors, _FACTOR_KINDS
    ).selectExpr(
        *_PLACEMENT_KEY,
        f"(actual + {PLACEMENT_PRIOR_CLICKS}) / (expected * factor + {PLACEMENT_PRIOR_CLICKS}) AS own_factor",
    )
    scored = apply_factors(_with_tokens(facts), factors, _FACTOR_KINDS).join(
        placement_factors, list(_PLACEMENT_KEY), "left"
    )
    return scored.selectExpr(
        *facts.columns,
        f"greatest(impressions, 0) * {base_rate}D * factor * coalesce(own_factor, 1) AS expected_clicks",
    )


def _with_tokens(facts: DataFrame) -> DataFrame:
    return facts.selectExpr("*", f"{tokenize_name('placement')} AS tokens").selectExpr(
        *facts.columns,
        "tokens[0] AS platform",
        "coalesce(get(tokens, 1), '') AS ad_type",
    )
