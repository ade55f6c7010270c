"""Queries on spend, pacing and campaign lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.analytics import campaigns, sketches, spend
from spendloom.model import DCM, DSP
from spendloom.operators.lines import valid_lines
from spendloom.operators.relational import stack
from spendloom.plans.derived_tables import sketch_placements
from spendloom.sources.exports import ExportReader


def allocate_cost_to_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate platform cost to ad-server placements in proportion to impressions."""
    export = ExportReader(spark, data_dir)
    return spend.allocate_cost(export.read(DCM.classified), export.read(DSP.classified))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and efficiency by month, brand, sub-brand and platform, with subtotals."""
    return spend.build_spend_rollup(ExportReader(spark, data_dir).read(DSP.classified))


def weekly_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's share of weekly spend per brand."""
    return spend.compute_weekly_platform_share(
        ExportReader(spark, data_dir).read(DSP.classified)
    )


def rolling_brand_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling and month-to-date spend per brand."""
    return spend.compute_rolling_brand_spend(
        ExportReader(spark, data_dir).read(DSP.classified)
    )


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a platform campaign's price was far above or below its baseline."""
    return spend.detect_spend_anomalies(ExportReader(spark, data_dir).read(DSP.raw))


def spend_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spend-weighted sample of labelled platform rows for manual review of labels and invoices."""
    return spend.sample_spend_for_audit(
        ExportReader(spark, data_dir).read(DSP.classified)
    )


def campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each campaign's active days into flights."""
    return campaigns.compute_campaign_flights(ExportReader(spark, data_dir).raw_facts())


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name history of each ad-server campaign. Renames split report rows and break rules."""
    return campaigns.build_campaign_name_history(
        ExportReader(spark, data_dir).read(DCM.raw)
    )


def campaign_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and newly delivered ad-server campaign IDs that are linked by renames and rebookings."""
    export = ExportReader(spark, data_dir)
    return campaigns.build_campaign_lineage(
        stack([export.read(DCM.raw), valid_lines(export.read(DCM.lines), DCM)])
    )


def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an active platform campaign has no data."""
    return campaigns.find_missing_delivery_days(
        ExportReader(spark, data_dir).read(DSP.classified)
    )


def top_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three placements by click-through rate for each ad-server campaign."""
    return campaigns.get_top_placements(ExportReader(spark, data_dir).read(DCM.raw))


def reach_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each campaign's true daily reach and frequency."""
    return campaigns.compute_reach_bounds(ExportReader(spark, data_dir).read(DCM.raw))


def approx_active_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 28-day distinct active placements per platform from stored daily sketches."""
    store = ExportReader(spark, data_dir).trial_store()
    sketch_placements(store)
    return sketches.estimate_active_placements(store.read(sketches.PLACEMENT_SKETCHES))


def approx_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate CPM quantiles per platform and month as price benchmarks."""
    return sketches.compute_cpm_quantiles(
        ExportReader(spark, data_dir).read(DSP.classified)
    )
