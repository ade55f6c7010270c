"""Queries that fit a model to the stored facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.sql import literal
from spendloom.learning import (
    brands,
    clicks,
    forecast,
    prices,
    rule_proposals,
    segments,
)
from spendloom.model import DCM, DSP, RULES
from spendloom.operators.rulebook import Rulebook
from spendloom.sources.exports import ExportReader

# Default cutoff: models train on earlier dates and predict from this date onward.
FIRST_PREDICTED_DAY = date(2026, 3, 1)


def price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of platform, brand and sub-brand on price."""
    return prices.fit_price_effects(ExportReader(spark, data_dir).read(DSP.classified))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve of clicks against spend for each brand and platform."""
    return prices.fit_spend_response_curves(
        ExportReader(spark, data_dir).read(DSP.classified)
    )


def predict_clicks(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return predicted and actual clicks for each ad-server row from ``first_day`` onward."""
    facts = ExportReader(spark, data_dir).read(DCM.raw)
    train_filter = f"date < {literal(first_day)}"
    predictions = clicks.predict_clicks(
        facts.filter(train_filter), facts.filter(f"NOT {train_filter}")
    )
    return predictions.selectExpr("id", "impressions", "clicks", "expected_clicks")


def forecast_campaign_spend(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast daily spend per active platform campaign for the week starting on ``first_day``."""
    return forecast.forecast_campaign_spend(
        ExportReader(spark, data_dir).read(DSP.raw), first_day
    )


def segment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster platform campaigns into five segments."""
    return segments.segment_campaigns(ExportReader(spark, data_dir).read(DSP.raw))


def suggest_brand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a brand for each ad-server campaign name using a model trained on labelled platform campaigns."""
    export = ExportReader(spark, data_dir)
    return brands.suggest_brands(
        export.read(DCM.classified), brands.fit_brand_model(export.read(DSP.classified))
    )


def propose_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose rules that label unidentified facts without changing any identified labels."""
    export = ExportReader(spark, data_dir)
    rulebook = Rulebook.load(export.read(RULES))
    return rule_proposals.propose_rules(
        export.raw_facts(), export.classified_facts(), rulebook
    )
