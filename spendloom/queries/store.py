"""Dry runs of the jobs that modify stored tables. Each returns what the job wrote or changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.audits import store as audits
from spendloom.model import DCM, DSP, FEEDS, LABELS, REPORT, STORED_TABLES, Table
from spendloom.operators.constraints import check_constraints
from spendloom.operators.deliveries import validate_files, current_facts
from spendloom.operators.relational import union_feeds, stack
from spendloom.operators.upsert import with_audit_timestamps, upsert
from spendloom.plans import ingest, maintenance, reporting, restate, strict_ingest
from spendloom.queries import TRIAL_RUN_TIME
from spendloom.sources.database import Database
from spendloom.sources.exports import ExportReader
from spendloom.sources.scratch import ScratchSpace

PLATFORM_FACTS = Table(
    "platform_facts", DSP.cells, DSP.key, max_lengths=DSP.raw.max_lengths
)


def initialize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, import the six tables and reinitialize it, profiling each table before and after."""
    export = ExportReader(spark, data_dir)
    store = export.trial_store(tables=())
    store.create_tables()
    initial_counts = audits.profile_tables(store).selectExpr(
        "table_name", "row_count AS rows_when_new"
    )
    maintenance.import_tables(
        store, {table: export.read(table) for table in STORED_TABLES}, strict=False
    )
    store.create_tables()
    return initial_counts.join(audits.profile_tables(store), "table_name")


def store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import both raw tables into a new store and return a daily profile of the stored data."""
    export = ExportReader(spark, data_dir)
    store = export.trial_store(tables=())
    maintenance.import_tables(
        store, {feed.raw: export.read(feed.raw) for feed in FEEDS}, strict=False
    )
    return union_feeds(lambda feed: audits.profile_days(store.read(feed.raw)))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row, impression, click and cost totals for reconciling the fact tables and report after loads."""
    return audits.control_totals(ExportReader(spark, data_dir).read)


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint of the six stored tables."""
    export = ExportReader(spark, data_dir)
    return stack(
        check_constraints(export.read(table), table) for table in STORED_TABLES
    )


def stamp_audit_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Return the audit timestamps each DSP key would have after loading all valid files. Nothing is stored."""
    export = ExportReader(spark, data_dir)
    incoming = current_facts(
        validate_files(export.read(DSP.lines), DSP, ScratchSpace(spark)).sound, DSP
    )
    return upsert(
        export.read(DSP.raw), with_audit_timestamps(incoming, run_time), DSP.raw
    ).drop("id", *DSP.metrics)


def upsert_raw(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Upsert the valid DCM files into the raw table and return the change log."""
    export = ExportReader(spark, data_dir)
    return restate.restate_raw(
        export.read(DCM.lines), DCM, export.trial_store(), run_time
    )


def upsert_classified(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Classify the rows of valid DSP files, upsert them into the classified table and return the change log."""
    export = ExportReader(spark, data_dir)
    return restate.restate_classified(
        export.read(DSP.lines), DSP, export.trial_store(), run_time
    )


def upsert_report(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Recompute the report, upsert it into the stored report and return the change log."""
    return reporting.restate_report(
        ExportReader(spark, data_dir).trial_store(), run_time
    )


def ingest_dsp(
    spark: SparkSession,
    data_dir: str,
    provider: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Ingest the exported lines of one provider (all providers by default) and return the raw DSP table."""
    export = ExportReader(spark, data_dir)
    store = export.trial_store()
    if provider:
        ingest.ingest_provider(export.landing(), store, run_time, provider)
    else:
        ingest.ingest_all_providers(export.landing(), store, run_time)
    return store.read(DSP.raw).drop("id")


def ingest_all_or_nothing(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Run a strict load into a new store and return each worker's outcome. One invalid file fails its worker."""
    export = ExportReader(spark, data_dir)
    return strict_ingest.ingest_all_or_nothing(
        export.landing(), export.trial_store(tables=()), run_time
    )


def generate_report(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Recompute the report from the classified tables and return the stored result."""
    store = ExportReader(spark, data_dir).trial_store()
    reporting.generate_report(store, run_time)
    return store.read(REPORT).drop("id")


def refresh_report_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Recompute only the dates with newly loaded facts and return the stored report."""
    store = ExportReader(spark, data_dir).trial_store()
    reporting.refresh_report(store, run_time)
    return store.read(REPORT).drop("id")


def reclassify_all(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Reclassify all raw facts with the current rules and return the rebuilt report."""
    store = ExportReader(spark, data_dir).trial_store()
    reporting.reclassify_all(store, run_time)
    return store.read(REPORT).drop("id")


def repair_interrupted_load(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Sync the classified DCM table with the raw table and return the facts that needed repair."""
    return maintenance.repair_classified(
        ExportReader(spark, data_dir).trial_store(), DCM, run_time
    )


def prune_superseded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the classified rows whose facts were reloaded with different labels."""
    store = ExportReader(spark, data_dir).trial_store()
    with store.staging() as staging:
        removed = union_feeds(
            lambda feed: maintenance.prune_superseded_labels(staging, feed),
            concurrently_in=spark,
        )
    return removed.selectExpr(
        "feed", "id", "date", "campaign_id", *LABELS, "impressions", "kept_id"
    )


def jdbc_table_io(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the DSP facts to a SQL database, upsert the valid deliveries and read the table back.

    ``database`` defaults to an embedded database, which works only in local mode.
    """
    export = ExportReader(spark, data_dir)
    database = database or Database.in_process(spark)
    database.replace(PLATFORM_FACTS, export.read(DSP.raw))
    with ScratchSpace(spark) as scratch:
        database.upsert(
            PLATFORM_FACTS,
            current_facts(
                validate_files(export.read(DSP.lines), DSP, scratch).sound, DSP
            ),
        )
    return database.read(PLATFORM_FACTS)
