from __future__ import annotations

import bisect
import itertools
import random
from datetime import date

from pyspark.sql import functions as F

from spendloom.analytics import campaigns, sketches, spend
from spendloom.model import DCM, DSP, Table
from spendloom.operators.browse import DateRange
from spendloom.operators.components import connected_components
from spendloom.operators.lines import valid_lines
from spendloom.operators.ordering import with_running_total
from spendloom.operators.versions import restatement_versions
from spendloom.plans.derived_tables import sketch_placements
from spendloom.queries.analytics import approx_active_placements, approx_cpm_quantiles
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import full_rewrite
from tests.builders import day, make_facts, lines
from tests.compare import assert_rows_equal, collect_rows, run_sql

PAIRS = Table("pairs", {"a": "bigint", "b": "bigint"}, ("a", "b"))
COLA_LABELS = ("Fizz", "Cola", "BidX")


def make_pairs(spark, values):
    return create_local_df(spark, PAIRS, ({"a": a, "b": b} for a, b in values))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = list(itertools.pairwise(rng.sample(range(100), 40)))
    edges += [(999, leaf) for leaf in range(900, 950)]
    edges += [(rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(50)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(make_pairs(spark, edges), ScratchSpace(spark)), expected
    )


def test_running_total_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    weights = [random.Random(i).randrange(9) for i in range(300)]
    pairs_df = make_pairs(spark, random.Random(1).sample(list(enumerate(weights)), 300))
    result_df, total = with_running_total(
        pairs_df, [F.asc("a")], "b", ScratchSpace(spark)
    )
    assert total == sum(weights)
    assert_rows_equal(
        result_df.selectExpr("a", "bigint(running_total)"),
        enumerate(itertools.accumulate(weights)),
    )


def test_audit_sample_draws_high_cost_rows_repeatedly_and_excludes_credits(spark):
    costs = [7.0, -3.0, 0.00004, 1.0, 2.0]
    dsp_df = make_facts(
        spark, DSP, *((day(1), 1, "fizz", 1.0, 1, cost, *COLA_LABELS) for cost in costs)
    )
    assert_rows_equal(
        spend.sample_spend_for_audit(dsp_df, draws=5).select("cost", "draws"),
        [(7.0, 4), (2.0, 1)],
    )
    assert_rows_equal(spend.sample_spend_for_audit(dsp_df.filter("cost < 0")), [])


def test_placements_without_impressions_share_cost_equally(spark):
    dcm_df = make_facts(
        spark,
        DCM,
        *(
            (day(day_no), 1, "ad", i, "p", 0.0, 0, 0.0, *COLA_LABELS)
            for i, day_no in enumerate([1, 1, 2])
        ),
    )
    dsp_df = make_facts(
        spark,
        DSP,
        (day(1), 9, "buy", 1.0, 1, 10.0, *COLA_LABELS),
        (day(1), 8, "credit", 1.0, 1, -4.0, *COLA_LABELS),
    )
    assert_rows_equal(
        spend.allocate_cost(dcm_df, dsp_df).select("share", "allocated_cost"),
        [(0.5, 3.0), (0.5, 3.0), (1.0, None)],
    )


def test_reverting_to_previous_campaign_name_creates_new_version(spark):
    names = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (5, "b"),
        (5, "b"),
        (5, "a"),
        (6, "a"),
        (9, "a"),
    ]
    dcm_df = make_facts(
        spark,
        DCM,
        *(
            (day(day_no), 1, name, i, "p", 1.0, 1, 1.0)
            for i, (day_no, name) in enumerate(names)
        ),
    )
    assert_rows_equal(
        campaigns.build_campaign_name_history(dcm_df).drop("campaign_id"),
        [
            (1, "a", day(1), day(5), 2),
            (2, "b", day(5), day(6), 1),
            (3, "a", day(6), None, 2),
        ],
    )


def test_flight_ends_after_two_inactive_days_but_not_one(spark):
    impressions_by_day = {1: 1.0, 3: 1.0, 4: 0.0, 6: 1.0}
    dsp_df = make_facts(
        spark,
        DSP,
        *(
            (day(day_no), 1, "x", count, 1, 1.0)
            for day_no, count in impressions_by_day.items()
        ),
    )
    flights_df = campaigns.compute_campaign_flights(
        dsp_df.selectExpr("'dsp' AS feed", "*")
    )
    assert_rows_equal(
        flights_df.select("flight_no", "start_date", "end_date"),
        [(1, day(1), day(3)), (2, day(6), day(6))],
    )


def test_restatement_versions_skip_unchanged_values_but_include_reverts(spark):
    costs = {"a": 5, "b": 5, "c": 7, "d": 5}
    lines_df = lines(
        spark,
        DSP,
        {name: [f"2026-01-01|1|x|1|1|{cost}"] * 2 for name, cost in costs.items()},
    )
    assert_rows_equal(
        restatement_versions(valid_lines(lines_df, DSP), DSP).select(
            "version_no", "file_name", "previous.cost"
        ),
        [(1, "a", None), (2, "c", 5.0), (3, "d", 7.0)],
    )


def test_placement_estimates_are_close_to_exact_counts(spark, small_data):
    exact = run_sql(
        """
        WITH active AS (SELECT * FROM dcm_classified WHERE impressions > 0 AND placement_id <> 0)
        SELECT dsp, day, count(DISTINCT placement_id) FILTER (date = day) AS daily, count(DISTINCT placement_id) AS wide
        FROM (SELECT DISTINCT dsp, date AS day FROM active) JOIN active USING (dsp)
        WHERE date BETWEEN day - 27 AND day
        GROUP BY ALL
        """,
        small_data,
    )
    estimates = sorted(collect_rows(approx_active_placements(spark, small_data)))
    for approx_row, exact_row in zip(
        estimates, sorted(collect_rows(exact)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - expected) <= max(0.05 * expected, 2)
            for estimate, expected in zip(approx_row[2:], exact_row[2:])
        )


def test_stored_sketches_are_updated_incrementally(spark, store):
    def make_placements(day_no, ids):
        return make_facts(
            spark,
            DCM,
            *((day(day_no), 1, "ad", i, "p", 1.0, 1, 1.0, *COLA_LABELS) for i in ids),
        )

    store.write(full_rewrite(DCM.classified, make_placements(1, range(1, 6001))))
    sketch_placements(store)
    store.write(full_rewrite(DCM.classified, make_placements(2, range(4001, 9001))))
    sketch_placements(store, [day(2)])
    both_days_df = sketches.estimate_placements_in_range(
        store.read(sketches.PLACEMENT_SKETCHES), DateRange(end=date(2026, 1, 2))
    )
    assert abs(both_days_df.first().placements - 9000) < 0.03 * 9000


def test_cpm_quantiles_include_credits_and_ties_but_require_positive_impressions(spark):
    metrics = [
        (1000.0, -2.0),
        (1000.0, 3.0),
        (500.0, 1.5),
        (0.5, 0.25),
        (0.0, 9.0),
        (-1.0, 9.0),
    ]
    dsp_df = make_facts(
        spark,
        DSP,
        *(
            (day(9), 1, "x", impressions, 1, cost, *COLA_LABELS)
            for impressions, cost in metrics
        ),
    )
    assert_rows_equal(
        sketches.compute_cpm_quantiles(dsp_df),
        [("BidX", day(1), 4, -2.0, 3.0, 500.0, 500.0)],
    )


def test_cpm_quantiles_are_observed_values_within_rank_tolerance(spark, small_data):
    exact = run_sql(
        """
        SELECT dsp, date_trunc('month', date)::DATE AS month, list_sort(list(cost * 1000 / impressions)) AS prices
        FROM dsp_classified WHERE impressions > 0 GROUP BY ALL
        """,
        small_data,
    )
    prices_by_group = {
        (dsp, month): prices for dsp, month, prices in collect_rows(exact)
    }
    estimates = collect_rows(approx_cpm_quantiles(spark, small_data))
    assert len(estimates) == len(prices_by_group)
    for dsp, month, row_count, *quantiles in estimates:
        prices = prices_by_group[dsp, month]
        assert row_count == len(prices) and quantiles == sorted(quantiles)
        for percentile, price in zip(sketches.PRICE_PERCENTILES, quantiles):
            ranks = range(
                bisect.bisect_left(prices, price) + 1,
                bisect.bisect_right(prices, price) + 1,
            )
            assert any(
                abs(rank - percentile / 100 * row_count) <= 0.01 * row_count + 1
                for rank in ranks
            )
