"""Queries that discover, validate and aggregate delivered files and their lines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spendloom.audits import deliveries as audits
from spendloom.model import (
    CSV_UPLOADS,
    DCM,
    DSP,
    FEEDS,
    LABELS,
    LANDING_FILES,
    RULES,
    Feed,
)
from spendloom.operators import deliveries, selection, versions
from spendloom.operators.labels import label_facts
from spendloom.operators.lines import explode_invalid_cells, type_lines
from spendloom.operators.relational import union_feeds
from spendloom.operators.rulebook import Rulebook
from spendloom.plans.derived_tables import (
    RESTATEMENT_HISTORY,
    quarantine_lines,
    quarantine_table,
    record_restatements,
)
from spendloom.session import map_concurrently
from spendloom.sources.exports import ExportReader
from spendloom.sources.scratch import ScratchSpace

BOOKS_CLOSED_AT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def discover_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buying platforms with pending files in the landing area."""
    return selection.discover_providers(
        ExportReader(spark, data_dir).read(LANDING_FILES)
    )


def select_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each landed file to the workers that would read it."""
    return audits.match_files_to_workers(
        ExportReader(spark, data_dir).read(LANDING_FILES)
    )


def check_csv_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uploaded files for missing, extra or reordered columns and ragged records."""
    return audits.audit_csv_layouts(ExportReader(spark, data_dir).read(CSV_UPLOADS))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date string in the feeds with its parsed date, or null if parsing fails."""
    return _apply_to_feeds(spark, data_dir, audits.date_spellings)


def coerce_dcm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ad-server lines to typed columns and report each line's first validation error, if any."""
    return type_lines(ExportReader(spark, data_dir).read(DCM.lines), DCM)


def coerce_dsp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast platform lines to typed columns and report each line's first validation error, if any."""
    return type_lines(ExportReader(spark, data_dir).read(DSP.lines), DSP)


def coerce_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds' lines into one typed table, with blanks as zero and unparseable cells as null."""
    typed = _apply_to_feeds(spark, data_dir, type_lines)
    return typed.selectExpr(
        "feed",
        "file_name",
        "line_no",
        *(DCM.cells | DSP.cells),
        "problem IS NULL AS is_valid",
    )


def check_required_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with lines that are missing a date, campaign or placement."""
    return _apply_to_feeds(spark, data_dir, audits.missing_dimensions)


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into valid and quarantined sets, and return one row per invalid cell."""
    export = ExportReader(spark, data_dir)
    store = export.trial_store(tables=())
    with store.staging() as staging_store:
        map_concurrently(
            spark,
            lambda feed: quarantine_lines(export.read(feed.lines), feed, staging_store),
            FEEDS,
        )
    return union_feeds(
        lambda feed: explode_invalid_cells(store.read(quarantine_table(feed)))
    )


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid ad-server lines within each file."""
    return deliveries.drop_exact_duplicates(
        ExportReader(spark, data_dir).read(DCM.lines), DCM
    )


def check_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting metrics within a single file."""
    return _apply_to_feeds(spark, data_dir, audits.key_conflicts)


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail validation result for each delivered file."""
    return _apply_to_feeds(spark, data_dir, audits.file_verdicts)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a different name, which could overwrite later corrections."""
    return _apply_to_feeds(spark, data_dir, audits.duplicate_deliveries)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose stale metrics override a later correction only because their name sorts after it."""
    export = ExportReader(spark, data_dir)
    scratch = ScratchSpace(spark)

    def audit_feed(feed: Feed) -> DataFrame:
        return audits.find_stale_overwrites(
            deliveries.validate_files(export.read(feed.lines), feed, scratch).sound,
            feed,
        )

    return union_feeds(audit_feed, concurrently_in=spark)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each day's metrics take to arrive and to stabilize."""
    return _apply_to_feeds(spark, data_dir, audits.delivery_lateness)


def heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter campaigns in the incoming ad-server lines."""
    return audits.find_heavy_hitter_campaigns(
        ExportReader(spark, data_dir).read(DCM.lines)
    )


def sum_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each platform file's distinct lines by key and label the results."""
    export = ExportReader(spark, data_dir)
    summed = ScratchSpace(spark).materialize(
        deliveries.sum_split_keys(export.read(DSP.lines), DSP)
    )
    labelled = label_facts(summed, Rulebook.load(export.read(RULES)))
    return labelled.selectExpr(
        "file_name", *DSP.key, *LABELS, *DSP.metrics, "merged_lines"
    )


def union_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid platform files into one fact table with lineage, keeping the row with the max file name per key."""
    files = deliveries.validate_files(
        ExportReader(spark, data_dir).read(DSP.lines), DSP, ScratchSpace(spark)
    )
    return deliveries.get_latest_per_key(
        files.sound, DSP, deliveries.BY_NAME, "count(*) AS file_count"
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the platform metrics with its validity interval."""
    export = ExportReader(spark, data_dir)
    store = export.trial_store(tables=())
    record_restatements(export.read(DSP.lines), store)
    return store.read(RESTATEMENT_HISTORY)


def spend_as_known(
    spark: SparkSession, data_dir: str, moment: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Return daily delivered platform spend as of ``moment``, along with subsequent changes."""
    return versions.spend_as_of(restatement_history(spark, data_dir), moment)


def _apply_to_feeds(
    spark: SparkSession, data_dir: str, step: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    export = ExportReader(spark, data_dir)
    return union_feeds(lambda feed: step(export.read(feed.lines), feed))
