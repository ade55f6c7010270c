"""Tests for the physical plan properties that jobs need in order to scale on a cluster."""

from __future__ import annotations

import re

import pytest

from spendloom.analytics.spend import allocate_cost
from spendloom.model import DCM
from spendloom.operators.labels import label_facts
from spendloom.queries import analytics, deliveries, report, rules, store
from spendloom.sources.exports import ExportReader
from tests.builders import make_rule, make_rulebook
from tests.compare import explain_plan


@pytest.fixture
def lopsided_facts(spark, configure):
    """Return skewed facts (half share one name and group), with auto-broadcast off and low AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_key_expr = "IF(id % 2 = 0, 0, id % 500)"
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "id",
        "DATE '2026-01-01' AS date",
        *(f"{skewed_key_expr} AS {name}" for name in ("campaign_id", "placement_id")),
        *(
            f"string({skewed_key_expr}) AS {name}"
            for name in ("campaign", "brand", "sub_brand", "dsp")
        ),
        *(f"rand(1) AS {name}" for name in ("impressions", "cost")),
    )


def executed_plan(df):
    df.toArrow()
    return explain_plan(df)


def test_label_join_splits_skewed_partition(spark, lopsided_facts):
    unlabelled_df = lopsided_facts.drop("brand", "sub_brand", "dsp")
    assert "skew=true" in executed_plan(
        label_facts(
            unlabelled_df, make_rulebook(spark, make_rule(1, "7", brand="Seven"))
        )
    )


def test_cost_allocation_splits_skewed_partition(lopsided_facts):
    assert "skew=true" in executed_plan(allocate_cost(lopsided_facts, lopsided_facts))


def test_each_rule_is_evaluated_once_when_filtering_on_labels(spark, lopsided_facts):
    unlabelled_df = lopsided_facts.drop("brand", "sub_brand", "dsp")
    labelled_df = label_facts(
        unlabelled_df,
        make_rulebook(spark, make_rule(1, "needle", brand="Found", dsp="Found")),
    )
    assert (
        explain_plan(labelled_df.filter("brand = 'Found' AND dsp = 'Found'")).count(
            "RLIKE("
        )
        == 1
    )


def test_type_casting_codegen_stays_under_jit_method_size_limit(
    spark, tiny_data, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generated_code = explain_plan(
        deliveries.validate_feed_files(spark, tiny_data), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_date_filter_is_pushed_down_to_every_dashboard_scan(spark, tiny_data):
    scans = re.findall(
        r"Location: .*\n(.*\n)?ReadSchema: (.*)",
        explain_plan(report.dashboard_view(spark, tiny_data)),
    )
    assert scans and all(
        "GreaterThanOrEqual(date,2026-01-10)" in filters for filters, _ in scans
    )


def test_labelling_scans_facts_once_after_campaign_name_scan(spark, tiny_data):
    labelled_df = label_facts(
        ExportReader(spark, tiny_data).read(DCM.raw),
        make_rulebook(spark, make_rule(1, "a", brand="A")),
    )
    assert explain_plan(labelled_df).count("dcm_raw.parquet") == 1


@pytest.mark.parametrize("job", [store.ingest_dsp, store.reclassify_all])
def test_write_plans_avoid_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, tiny_data, written_plans, job
):
    job(spark, tiny_data)
    assert len(written_plans) >= 3
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition",
        "".join(written_plans),
    )


def test_heavy_campaigns_query_reads_only_campaign_id(spark, tiny_data):
    plan = explain_plan(deliveries.heavy_campaigns(spark, tiny_data))
    assert (
        plan.count("ReadSchema")
        == plan.count("ReadSchema: struct<campaign_id:string>")
        > 0
    )


@pytest.mark.parametrize(
    "query", [analytics.top_placements, rules.unidentified_backlog]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, tiny_data, query
):
    assert (
        ", Partial"
        in explain_plan(query(spark, tiny_data)).split(") WindowGroupLimit")[1]
    )
