"""Queries that compute, browse and audit the merged report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spendloom.audits import report as audits
from spendloom.functions.sql import literal
from spendloom.model import DCM, DSP, FEEDS, REPORT, REPORT_VALUES, RULES
from spendloom.operators import browse
from spendloom.operators.browse import DateRange, Page
from spendloom.operators.labels import label_facts
from spendloom.operators.relational import stack
from spendloom.operators.report import (
    additive_report,
    fold_text,
    join_campaigns,
    report_rows,
)
from spendloom.operators.rulebook import Rulebook
from spendloom.plans.reporting import export_report
from spendloom.sources.exports import ExportReader
from spendloom.sources.json_files import read_report_json
from spendloom.sources.scratch import ScratchSpace

# Named dashboard requests as a user would enter them, covering each date-range and pagination case.
DATE_REQUESTS = {
    "both": DateRange.parse("2026-02-01", "2026-02-14"),
    "from": DateRange.parse("2026-03-18", None),
    "until": DateRange.parse("", "2026-1-7"),
    "neither": DateRange.parse(None, None),
    "malformed": DateRange.parse("2026-02-30", "2026-01-10"),
    "reversed": DateRange.parse("2026-03-01", "2026-02-01"),
}
PAGE_REQUESTS = {
    "default": Page(),
    "clicks": Page("ad_clicks", descending=True, number=3),
    "campaign": Page("dsp_campaign", number=25),
    "last": Page("dsp_cost", descending=True, number="last"),
}


def live_report(
    spark: SparkSession, data_dir: str, dates: DateRange = DateRange()
) -> DataFrame:
    """Compute delivery and cost by day, brand, campaign and platform from the raw facts and current rules."""
    export = ExportReader(spark, data_dir)
    rulebook = Rulebook.load(export.read(RULES))
    return report_rows(
        *(
            label_facts(browse.filter_dates(export.read(feed.raw), dates), rulebook)
            for feed in FEEDS
        )
    )


def join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both feeds' campaign totals for the report, including the row counts that cause fan-out."""
    return join_campaigns(*_classified(spark, data_dir))


def aggregate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report from the current classified tables without storing it."""
    return report_rows(*_classified(spark, data_dir))


def report_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report without multiplying platform metrics by the number of placements."""
    return report_rows(*_classified(spark, data_dir), fanout=False)


def report_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report ignoring case and trailing spaces, as some databases do, and zero-fill unmatched metrics."""
    return report_rows(*map(fold_text, _classified(spark, data_dir)), unmatched="zero")


def report_adding_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an additive report with no fan-out or dropped rows, so cost can be reconciled with invoices."""
    return additive_report(*_classified(spark, data_dir))


def filter_report_dates(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, DateRange] = DATE_REQUESTS,
) -> DataFrame:
    """Filter the stored report for multiple date-range requests in a single scan."""
    filtered = browse.filter_by_date_ranges(
        ExportReader(spark, data_dir).read(REPORT), requests
    )
    return filtered.selectExpr("request", "id", *REPORT_VALUES)


def search_report(
    spark: SparkSession, data_dir: str, text: str = "ZORVEX vid 2026-02"
) -> DataFrame:
    """Return the stored report rows that contain all search terms."""
    return browse.search(ExportReader(spark, data_dir).read(REPORT), text).selectExpr(
        "id", *REPORT_VALUES
    )


def page_report(
    spark: SparkSession, data_dir: str, requests: Mapping[str, Page] = PAGE_REQUESTS
) -> DataFrame:
    """Return the requested pages of the stored report, each with its own sort order."""
    report = ExportReader(spark, data_dir).read(REPORT).selectExpr("id", *REPORT_VALUES)
    return stack(
        browse.get_page(report, page).selectExpr(f"{literal(name)} AS request", "*")
        for name, page in requests.items()
    )


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = DateRange.parse("2026-01-10", "2026-03-20"),
    text: str = "zorvex",
    page: Page = Page("dsp_cost", descending=True, number=2),
) -> DataFrame:
    """Apply a dashboard request's date filter, search, sort and pagination, adding row counts and report freshness."""
    export = ExportReader(spark, data_dir)
    report = export.read_covering(REPORT, dates.start, dates.end)
    return browse.dashboard_view(report, dates, text, page, export.last_update(REPORT))


def export_report_json(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = DateRange.parse("2026-01-15", "2026-03-15"),
) -> DataFrame:
    """Export a date range of the stored report as JSON, and read it back as a consumer would."""
    folder = ScratchSpace(spark).new_path("json")
    export_report(ExportReader(spark, data_dir).trial_store(), folder, dates)
    return read_report_json(spark, folder)


def last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report's freshness and whether facts have been loaded since its last update."""
    export = ExportReader(spark, data_dir)
    updated_at = export.last_update(REPORT)
    return audits.compute_report_freshness(
        updated_at,
        *(export.read_updated_since(feed.classified, updated_at) for feed in FEEDS),
    )


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, obsolete and changed rows in the stored report."""
    return audits.detect_report_drift(
        ExportReader(spark, data_dir).read(REPORT), *_classified(spark, data_dir)
    )


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the report's many-to-many join inflates cost."""
    return audits.profile_join_fanout(*_classified(spark, data_dir))


def delivery_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ad-server counts with platform counts."""
    return audits.compute_delivery_discrepancy(*_classified(spark, data_dir))


def unreported_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform spend that the report silently drops."""
    return audits.find_unreported_spend(*_classified(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    export = ExportReader(spark, data_dir)
    return export.read(DCM.classified), export.read(DSP.classified)
