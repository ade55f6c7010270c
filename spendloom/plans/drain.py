"""Drain a landing bucket: load its files, then archive them so the next run does not reprocess them.

The manifest determines which files can be archived and is committed after the facts, so a file is moved only once its
rows are stored. If a run is interrupted between moves, the next run finishes archiving without reloading anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from spendloom.functions.sql import from_micros, literal, to_micros
from spendloom.model import DCM, DELIVERY_COLUMNS, Feed
from spendloom.operators.relational import (
    aggregate,
    collect_distinct_dates,
    union_feeds,
)
from spendloom.plans.incremental import load_new_deliveries
from spendloom.plans.manifest import get_file_history, latest_deliveries
from spendloom.session import map_in_batches
from spendloom.sources.filesystem import matches_listing
from spendloom.sources.landing import LandingFolder
from spendloom.sources.paging import ROWS_PER_PAGE, fetch_pages, materialize
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Store

# Archived files are named archive/<original name>___<UTC run time>.
ARCHIVE = "archive/"
SEPARATOR = "___"
STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"

_IS_ARCHIVED = f"startswith(file_name, '{ARCHIVE}')"


def drain_bucket(
    bucket_uri: str,
    store: Store,
    run_time: datetime,
    date_formats: Sequence[str] = (),
    files_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Load both feeds' files from the bucket, archive the loaded files, and return each file's outcome.

    ``outcome`` is ``old`` (previously archived), ``unclaimed``, ``rejected``, ``archived`` or ``loaded``. A ``loaded``
    file was not moved because it was replaced in the meantime or its archive path exists; files are never overwritten.
    ``won_keys`` counts the raw keys whose stored metrics came from the file, and ``final_name`` is its current name.
    """
    bucket = LandingFolder(
        store.spark,
        bucket_uri,
        date_formats=date_formats,
        files_per_page=files_per_page,
    )
    suffix = SEPARATOR + from_micros(to_micros(run_time)).strftime(STAMP_FORMAT)
    with ScratchSpace(store.spark) as scratch:
        initial_listing = bucket.deliveries(DCM, scratch)
        pending = initial_listing.filter(f"NOT {_IS_ARCHIVED}")
        selected = {
            feed: select(pending) for feed, select in bucket.worker_selections.items()
        }
        load_new_deliveries(bucket, store, selected, run_time)

        latest = union_feeds(
            lambda feed: latest_deliveries(get_file_history(pending, feed, store))
        )
        processed = materialize(
            latest.join(pending, list(DELIVERY_COLUMNS), "left_semi"),
            scratch,
            files_per_page,
        )
        loaded = processed.filter("reasons IS NULL")
        _archive(bucket, loaded.select(*DELIVERY_COLUMNS).distinct(), suffix)

        load_status = aggregate(
            processed, ["file_name"], "bool_or(reasons IS NULL) AS is_loaded"
        )
        winning_rows = union_feeds(
            lambda feed: _get_winning_rows(
                store, feed, loaded.filter(f"feed = {literal(feed.name)}")
            )
        )
        files_with_status = initial_listing.join(load_status, "file_name", "left")
        file_stats = files_with_status.join(
            aggregate(winning_rows, ["file_name"], "count(*) AS won_keys"),
            "file_name",
            "left",
        )
        return ScratchSpace(store.spark).materialize(
            _file_outcomes(file_stats, bucket.deliveries(DCM, scratch), suffix)
        )


def archived_copies(listing: DataFrame) -> DataFrame:
    """Return the latest archive path (``moved_to``) for each original ``file_name`` and ``size_bytes``."""
    original_name = rf"regexp_extract(file_name, r'(?s)^{ARCHIVE}(.+){SEPARATOR}[0-9-]{{10}}_[0-9-]{{8}}\z')"
    copies = listing.selectExpr(
        "file_name AS moved_to", "size_bytes", f"{original_name} AS file_name"
    )
    return aggregate(
        copies.filter("file_name != ''"),
        ["file_name", "size_bytes"],
        "max(moved_to) AS moved_to",
    )


def _archive(bucket: LandingFolder, deliveries: DataFrame, suffix: str) -> None:
    root = bucket.root(DCM)

    def archive_if_unchanged(file: dict) -> None:
        if matches_listing(
            root.status(file["file_name"]), file["size_bytes"], file["arrived_at"]
        ):
            root.move(file["file_name"], ARCHIVE + file["file_name"] + suffix)

    for page in fetch_pages(deliveries, bucket.files_per_page):
        map_in_batches(bucket.spark, archive_if_unchanged, page.to_pylist())


def _get_winning_rows(store: Store, feed: Feed, loaded: DataFrame) -> DataFrame:
    raw = store.read(
        feed.raw.as_stored,
        collect_distinct_dates(loaded.selectExpr("explode(dates) AS date")),
    )
    return raw.join(loaded, ["file_name", "arrived_at"], "left_semi").select(
        "file_name"
    )


def _file_outcomes(
    files: DataFrame, final_listing: DataFrame, suffix: str
) -> DataFrame:
    files = files.selectExpr(
        "*", f"concat('{ARCHIVE}', file_name, {literal(suffix)}) AS archive_name"
    )
    for join_key, flag_column in (
        ("file_name", "has_stayed"),
        ("archive_name", "is_in_archive"),
    ):
        files = files.join(
            final_listing.selectExpr(
                f"file_name AS {join_key}", f"true AS {flag_column}"
            ),
            join_key,
            "left",
        )
    outcome = f"""CASE
        WHEN {_IS_ARCHIVED} THEN 'old'
        WHEN is_loaded IS NULL THEN 'unclaimed'
        WHEN NOT is_loaded THEN 'rejected'
        WHEN has_stayed THEN 'loaded'
        ELSE 'archived'
    END"""
    return files.selectExpr(
        "file_name",
        f"{outcome} AS outcome",
        "nvl(won_keys, 0) AS won_keys",
        "CASE WHEN has_stayed THEN file_name WHEN is_in_archive THEN archive_name END AS final_name",
    )
