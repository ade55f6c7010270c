"""Strict ingestion for multiple workers: an invalid file fails only the workers that read it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from spendloom.model import DCM, FEEDS, Feed
from spendloom.operators.deliveries import BY_NAME, ValidatedFiles, get_latest_per_key
from spendloom.operators.relational import aggregate, join_null_safe, stack
from spendloom.operators.selection import Workers
from spendloom.operators.upsert import with_audit_timestamps
from spendloom.plans.facts import FactBatch, upsert_facts
from spendloom.plans.manifest import exclude_withdrawn
from spendloom.plans.validation import validate_deliveries
from spendloom.session import map_concurrently
from spendloom.sources.landing import Landing
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Store


def ingest_all_or_nothing(
    landing: Landing, store: Store, run_time: datetime
) -> DataFrame:
    """Load raw rows only for workers whose files are all valid, and return each worker's load status.

    For each feed, all workers' files are validated in a single pass before anything is written.
    """
    with store.staging() as staging_store:
        return stack(
            map_concurrently(
                store.spark,
                lambda feed: _load_workers(landing, feed, staging_store, run_time),
                FEEDS,
            )
        )


def _load_workers(
    landing: Landing, feed: Feed, store: Store, run_time: datetime
) -> DataFrame:
    scratch = ScratchSpace(store.spark)
    workers = (
        Workers.ad_server(store.spark)
        if feed is DCM
        else Workers.providers(landing.listing(scratch))
    )
    selected = exclude_withdrawn(
        workers.select(landing.deliveries(feed, scratch)), feed, store
    )
    files = validate_deliveries(landing, feed, selected, scratch)
    assignments = scratch.materialize(_claims(files, workers))
    failed_workers = assignments.filter("NOT is_sound").selectExpr("worker").distinct()
    valid_assignments = join_null_safe(
        assignments, failed_workers, ["worker"], "left_anti"
    )

    loadable = files.sound.join(valid_assignments, "file_name", "left_semi")
    latest_rows = with_audit_timestamps(
        get_latest_per_key(loadable, feed, (*BY_NAME, "arrived_at")), run_time
    )
    upsert_facts(
        store,
        feed.raw,
        FactBatch.number(landing.with_folder(latest_rows, feed), feed.key, scratch),
    )
    loaded_keys = (
        files.sound.join(valid_assignments, "file_name")
        .selectExpr("worker", *feed.key)
        .distinct()
    )
    return _worker_outcomes(workers, assignments, loaded_keys)


def _claims(files: ValidatedFiles, workers: Workers) -> DataFrame:
    """Return one row per worker and assigned file, with the file's validation status."""
    file_statuses = stack(
        [
            files.sound.selectExpr("file_name", "true AS is_sound"),
            files.rejected.selectExpr("file_name", "false AS is_sound"),
        ]
    )
    return workers.assign(file_statuses.distinct()).selectExpr(
        "file_name", "is_sound", "explode(workers) AS worker"
    )


def _worker_outcomes(
    workers: Workers, assignments: DataFrame, loaded_keys: DataFrame
) -> DataFrame:
    return aggregate(
        stack(
            [
                workers.names,
                assignments,
                loaded_keys.selectExpr("worker", "true AS is_key"),
            ]
        ),
        ["worker"],
        "count(file_name) AS file_count",
        "count_if(NOT is_sound) AS unsound_files",
        "min(IF(is_sound, NULL, file_name)) AS first_unsound",
        "count_if(NOT is_sound) = 0 AS loaded",
        "count(is_key) AS loaded_keys",
    )
