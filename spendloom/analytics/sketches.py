"""Approximate benchmarks from fixed-size sketches, which merge before the shuffle regardless of platform size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import cpm, comma_join
from spendloom.model import Table
from spendloom.operators.browse import DateRange, filter_dates
from spendloom.operators.relational import aggregate

PLACEMENT_SKETCHES = Table(
    "placement_sketches",
    {"dsp": "string", "date": "date", "sketch": "binary"},
    key=("dsp", "date"),
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
PRICE_PERCENTILES = (10, 50, 90, 99)


def build_daily_placement_sketches(dcm: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active placement ids per platform and day."""
    active = dcm.filter("impressions > 0 AND placement_id != 0")
    return aggregate(
        active,
        ["dsp", "date"],
        f"hll_sketch_agg(placement_id, {REGISTER_BITS}) AS sketch",
    )


def estimate_active_placements(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate each platform's distinct placements per day and over the trailing window ending on that day."""
    window = (
        f"PARTITION BY dsp ORDER BY unix_date(date) RANGE {window_days - 1} PRECEDING"
    )
    return sketches.selectExpr(
        "dsp",
        "date",
        "hll_sketch_estimate(sketch) AS day_placements",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window})) AS window_placements",
    )


def estimate_placements_in_range(sketches: DataFrame, dates: DateRange) -> DataFrame:
    """Estimate each platform's distinct placements over a date range without scanning the facts."""
    return aggregate(
        filter_dates(sketches, dates),
        ["dsp"],
        "hll_sketch_estimate(hll_union_agg(sketch)) AS placements",
    )


def compute_cpm_quantiles(dsp: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate CPM percentiles per platform and month.

    Each result is an observed CPM with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = comma_join(*(f"{percent / 100}D" for percent in PRICE_PERCENTILES))
    monthly = aggregate(
        dsp.filter("impressions > 0").selectExpr(
            "*", "trunc(date, 'month') AS month_start"
        ),
        ["dsp", "month_start"],
        "count(*) AS row_count",
        f"percentile_approx({cpm()}, array({fractions}), {accuracy}) AS prices",
    )
    return monthly.selectExpr(
        "* EXCEPT (prices)",
        *(
            f"prices[{i}] AS cpm_p{percent}"
            for i, percent in enumerate(PRICE_PERCENTILES)
        ),
    )
