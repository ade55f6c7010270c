"""Ingest all selected deliveries into the store.

Each job validates its files page by page, merges them into the affected date partitions in one pass, and commits
only after all tables are written. A job can therefore be interrupted at any point and safely rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.audits.deliveries import match_files_to_workers
from spendloom.functions.sql import comma_join, literal
from spendloom.model import DCM, DELIVERY_COLUMNS, DSP, RULES, Feed
from spendloom.operators.deliveries import BY_NAME
from spendloom.operators.relational import aggregate, union_feeds, stack
from spendloom.operators.rulebook import Rulebook
from spendloom.operators.selection import FileSelector, names_containing
from spendloom.plans.facts import FactBatch, overrule, get_latest_bucketed
from spendloom.plans.manifest import manifest_rows, exclude_withdrawn, with_versions
from spendloom.plans.reporting import generate_report
from spendloom.plans.validation import FileCounts, validate_deliveries
from spendloom.plans.writes import plan_rejected_files_update, plan_upsert
from spendloom.session import map_concurrently
from spendloom.sources.landing import Landing
from spendloom.sources.paging import materialize
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Store

# Loads that read the same lines of a file share one delivery, which is validated once.
_DELIVERY_KEY = ("file_name", "first_load", "last_load")


class InvalidDeliveryError(ValueError):
    """Raised when a strict load encounters an invalid file. Nothing is written."""


class Load(NamedTuple):
    """Configuration for one worker run: the feed, the file selector and the audit timestamp for loaded rows.

    ``as_of`` limits the load to data that had arrived by that time, so a delayed task produces the same result.
    """

    feed: Feed
    selection: FileSelector
    run_time: datetime
    as_of: datetime | None = None

    def in_time(self, df: DataFrame) -> DataFrame:
        return df.filter(f"arrived_at <= {literal(self.as_of)}") if self.as_of else df

    def select(self, files: DataFrame) -> DataFrame:
        return self.in_time(self.selection(files))


def ad_server_load(run_time: datetime) -> Load:
    """Build a load for all files whose name contains the ad server's name."""
    return Load(DCM, names_containing(DCM.name), run_time)


def provider_load(provider: str, run_time: datetime) -> Load:
    """Build a load for all files whose name contains the lowercase provider name."""
    return Load(DSP, names_containing(provider.lower()), run_time)


def all_providers_load(landing: Landing, run_time: datetime) -> Load:
    """Build a load for the files of every provider found in the listing."""
    return Load(DSP, landing.worker_selections[DSP], run_time)


def ingest_ad_server(
    landing: Landing, store: Store, run_time: datetime, *, strict: bool = False
) -> FileCounts:
    """Load every file with ``dcm`` in its name."""
    return run_loads(landing, store, [ad_server_load(run_time)], strict=strict)


def ingest_provider(
    landing: Landing,
    store: Store,
    run_time: datetime,
    provider: str,
    *,
    strict: bool = False,
) -> FileCounts:
    """Load one provider's files. ``provider`` is only used to select files; labels always come from the rules."""
    return run_loads(landing, store, [provider_load(provider, run_time)], strict=strict)


def ingest_all_providers(
    landing: Landing, store: Store, run_time: datetime, *, strict: bool = False
) -> FileCounts:
    """Discover the providers from the listing and load all their files in one job."""
    return run_loads(
        landing, store, [all_providers_load(landing, run_time)], strict=strict
    )


def ingest_and_report(
    landing: Landing, store: Store, run_time: datetime, *, strict: bool = False
) -> FileCounts:
    """Run the full pipeline: create any missing tables, load both feeds concurrently, then update the report."""
    store.create_tables()
    counts = run_loads(
        landing,
        store,
        [ad_server_load(run_time), all_providers_load(landing, run_time)],
        strict=strict,
    )
    generate_report(store, run_time, prune=True)
    return counts


def run_loads(
    landing: Landing, store: Store, loads: Sequence[Load], *, strict: bool = False
) -> FileCounts:
    """Upsert the selected valid files into the raw and classified tables, using the store's current rules.

    This is equivalent to running the loads sequentially, but each file is read and each table rewritten only once.
    Within a load, the file name that sorts last takes precedence for a duplicate key. Invalid files are recorded with
    their reasons in ``Feed.rejected``, or fail the job if ``strict`` is set. Both valid and rejected files are added
    to the manifest. Withdrawn deliveries are skipped.
    """
    loads_by_feed = [
        [load for load in loads if load.feed is feed]
        for feed in {load.feed for load in loads}
    ]
    with ScratchSpace(store.spark) as scratch, store.staging() as staged_store:
        rulebook = Rulebook.load(store.read(RULES), scratch)
        listings = landing.deliveries_by_feed(
            [feed_loads[0].feed for feed_loads in loads_by_feed], scratch
        )

        def run_feed_loads(feed_loads: Sequence[Load]) -> FileCounts:
            return _load_feed(
                landing,
                listings[feed_loads[0].feed],
                staged_store,
                feed_loads,
                rulebook,
                strict,
            )

        return FileCounts.total(
            map_concurrently(store.spark, run_feed_loads, loads_by_feed)
        )


def find_landing_problems(landing: Landing) -> DataFrame:
    """Dry-run all loads and return the files that would be rejected or that no worker selects."""
    listing = landing.listing()
    scratch = ScratchSpace(listing.sparkSession)
    selected = landing.select(landing.worker_selections, scratch)
    rejected = union_feeds(
        lambda feed: validate_deliveries(
            landing, feed, selected[feed], scratch
        ).rejected,
        concurrently_in=scratch.spark,
    )
    unclaimed = (
        match_files_to_workers(listing)
        .filter("status = 'unclaimed'")
        .selectExpr("file_name", "status AS reason")
    )
    return stack([rejected, unclaimed])


def scan_files(
    landing: Landing, feed: Feed, selector: FileSelector, store: Store
) -> DataFrame:
    """Return the unvalidated lines of the selected files. Unreadable files are recorded in ``feed.rejected``."""
    scan = landing.scan(feed, selector, ScratchSpace(store.spark))
    store.write(plan_upsert(feed.rejected, scan.unreadable))
    return scan.lines


def _load_feed(
    landing: Landing,
    listing: DataFrame,
    store: Store,
    loads: Sequence[Load],
    rulebook: Rulebook,
    strict: bool,
) -> FileCounts:
    feed = loads[0].feed
    with ScratchSpace(store.spark) as scratch:
        selected = (
            load.select(listing).selectExpr("*", f"{load_no} AS load_no")
            for load_no, load in enumerate(loads)
        )
        claims = materialize(
            exclude_withdrawn(stack(selected), feed, store),
            scratch,
            landing.files_per_page,
        )
        files = (
            claims.select(*DELIVERY_COLUMNS).distinct()
            if len(loads) > 1
            else claims.drop("load_no")
        )
        assign_deliveries = partial(_assign_lines_to_deliveries, loads, claims, scratch)
        valid_lines, errors = validate_deliveries(
            landing, feed, files, scratch, assign_deliveries, _DELIVERY_KEY
        )
        agg_exprs = ("max(line_count) AS line_count", "max(arrived_at) AS arrived_at")
        rejected = aggregate(errors, feed.rejected.key, *agg_exprs)
        if strict and (
            first_rejection := rejected.orderBy("file_name", "reason").first()
        ):
            raise InvalidDeliveryError(
                f"{first_rejection.file_name}: {first_rejection.reason}"
            )

        def write_facts() -> None:
            run_times = (
                f"array({comma_join(*(literal(load.run_time) for load in loads))})"
            )
            order = ("last_load", *BY_NAME, "arrived_at")
            latest_rows = get_latest_bucketed(
                valid_lines, feed, order, "min(first_load) AS first_load"
            ).selectExpr(
                "* EXCEPT (first_load, last_load)",
                "int(NULL) AS version_no",
                "true AS was_stored",
                f"{run_times}[first_load] AS created_at",
                f"{run_times}[last_load] AS updated_at",
            )
            facts = FactBatch.number(
                landing.with_folder(latest_rows, feed), feed.key, scratch
            )
            overrule(store, feed, facts, rulebook, scratch)

        def write_file_metadata() -> FileCounts:
            manifest_entries = manifest_rows(
                with_versions(files, feed, store), valid_lines, rejected
            )
            store.write(
                plan_rejected_files_update(feed, files, rejected),
                plan_upsert(feed.manifest, manifest_entries),
            )
            return FileCounts.of(files, rejected)

        return map_concurrently(
            store.spark, lambda step: step(), (write_facts, write_file_metadata)
        )[1]


def _assign_lines_to_deliveries(
    loads: Sequence[Load], claims: DataFrame, scratch: ScratchSpace, lines: DataFrame
) -> DataFrame:
    """Emit each line once per delivery it belongs to, keyed by ``_DELIVERY_KEY``. Expects complete files."""
    if len(loads) == 1:
        return (
            loads[0].in_time(lines).selectExpr("*", "0 AS first_load", "0 AS last_load")
        )
    arrivals = scratch.materialize(lines.select("file_name", "arrived_at").distinct())
    load_arrivals = arrivals.join(claims.select("file_name", "load_no"), "file_name")
    visible_arrivals = stack(
        load.in_time(load_arrivals.filter(f"load_no = {load_no}"))
        for load_no, load in enumerate(loads)
    )
    cutoffs = aggregate(
        visible_arrivals, ["file_name", "load_no"], "max(arrived_at) AS seen_until"
    )
    deliveries = aggregate(
        cutoffs,
        ["file_name", "seen_until"],
        "min(load_no) AS first_load",
        "max(load_no) AS last_load",
    )
    return (
        lines.join(scratch.materialize(deliveries), "file_name")
        .filter("arrived_at <= seen_until")
        .drop("seen_until")
    )
