"""Roll back files that were loaded into the store by mistake.

The store keeps only the highest-precedence metrics for each key, along with their source file name. Superseded
metrics are re-read from the other loaded files, using the manifest to skip files with no overlapping dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.sql import array_literal, literal
from spendloom.model import DELIVERY_COLUMNS, FEEDS, Feed, Table
from spendloom.operators.deliveries import BY_NAME, get_latest_per_key
from spendloom.operators.relational import (
    collect_distinct_dates,
    union_feeds,
    join_null_safe,
)
from spendloom.operators.selection import FileSelector
from spendloom.operators.upsert import join_by_key
from spendloom.plans.drain import archived_copies
from spendloom.plans.facts import FactBatch
from spendloom.plans.manifest import latest_deliveries, exclude_withdrawn
from spendloom.plans.reporting import generate_report
from spendloom.plans.validation import validate_deliveries
from spendloom.plans.writes import plan_upsert
from spendloom.session import map_concurrently
from spendloom.sources.landing import Landing
from spendloom.sources.paging import materialize
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Patch, Store

_LINEAGE_KEY = (*BY_NAME, "version_no", "arrived_at")


class LostDeliveryError(ValueError):
    """A file that may contain superseded metrics can no longer be read as originally loaded. Nothing was changed."""


class _RollbackPlan(NamedTuple):
    """The keys sourced from withdrawn files, each with its ``old`` row and, if it can be restored, a ``new`` row."""

    feed: Feed
    keys: FactBatch

    def patch(self, store: Store, table: Table, run_time: datetime) -> Patch:
        """Build a patch that restores or deletes the rows with these raw keys, regardless of their labels."""
        rows = join_null_safe(
            self.keys.candidates_in(store, table), self.keys.rows, self.feed.key, "left"
        )
        restored = {
            name: f"new.{name}" for name in (*self.feed.metrics, *_LINEAGE_KEY)
        } | {"updated_at": literal(run_time)}
        exprs = (
            f"IF(new IS NULL, {name}, {restored.get(name, name)}) AS {name}"
            for name in table.as_stored.columns
        )
        return self.keys.patch(
            table, rows.filter("old IS NULL OR new IS NOT NULL").selectExpr(*exprs)
        )

    def log(self) -> DataFrame:
        return self.keys.rows.selectExpr(
            *self.feed.key,
            *(f"new.{name}" for name in self.feed.metrics),
            "IF(new IS NULL, 'deleted', 'restored') AS change",
            "old.file_name AS withdrawn_file",
            "new.file_name AS restored_file",
        )


def withdraw_deliveries(
    landing: Landing,
    store: Store,
    run_time: datetime,
    selector: FileSelector,
    precedence: Sequence[str] = BY_NAME,
) -> DataFrame:
    """Roll back the loaded files that ``selector`` matches in the manifest, and return one row per affected key.

    Each key is ``restored`` from the highest-precedence remaining loaded file that contains it, even if archived.
    Otherwise it is ``deleted``, because metrics from imports, backfills and replaced files are not retained.
    The report is recomputed for the affected dates. The deliveries are recorded in ``Feed.withdrawn`` so that later
    loads skip them; a corrected file with the same name still loads normally.

    ``precedence`` should match the one used for loading: ``BY_NAME``, or ``BY_ARRIVAL`` after streaming ingestion.
    The raw tables determine what remains to roll back and are committed last, so a rerun completes an interrupted job.
    """
    result_scratch = ScratchSpace(store.spark)
    with ScratchSpace(store.spark) as scratch, store.staging() as staging_store:
        listings = landing.deliveries_by_feed(FEEDS, scratch)

        def plan_rollback(feed: Feed) -> _RollbackPlan:
            affected_keys = _record_withdrawal(
                landing, staging_store, feed, run_time, selector, scratch
            )
            superseded = _read_superseded_metrics(
                landing, listings[feed], staging_store, feed, affected_keys, scratch
            )
            replacements = get_latest_per_key(
                superseded, feed, list(dict.fromkeys([*precedence, *_LINEAGE_KEY]))
            )
            changes = join_by_key(affected_keys.rows, replacements, feed.key).filter(
                "old IS NOT NULL"
            )
            return _RollbackPlan(
                feed, affected_keys._replace(rows=result_scratch.materialize(changes))
            )

        rollbacks = dict(
            zip(FEEDS, map_concurrently(store.spark, plan_rollback, FEEDS))
        )
        staging_store.write(
            *(
                plan.patch(staging_store, feed.classified, run_time)
                for feed, plan in rollbacks.items()
            )
        )
        generate_report(
            staging_store,
            run_time,
            {day for plan in rollbacks.values() for day in plan.keys.dates},
            prune=True,
        )
        staging_store.write(
            *(
                plan.patch(staging_store, feed.raw, run_time)
                for feed, plan in rollbacks.items()
            )
        )
    return union_feeds(lambda feed: rollbacks[feed].log())


def _record_withdrawal(
    landing: Landing,
    store: Store,
    feed: Feed,
    run_time: datetime,
    selector: FileSelector,
    scratch: ScratchSpace,
) -> FactBatch:
    """Mark all loaded deliveries with the selected file names as withdrawn, and return the keys sourced from them."""
    loaded = store.read(feed.manifest).filter("reasons IS NULL")
    selected = join_null_safe(
        loaded, selector(loaded).select("file_name"), ["file_name"], "left_semi"
    )
    withdrawn = materialize(selected, scratch, landing.files_per_page)
    records = withdrawn.selectExpr(
        *DELIVERY_COLUMNS, f"{literal(run_time)} AS withdrawn_at"
    ).distinct()
    store.write(
        plan_upsert(
            feed.withdrawn,
            records,
            resolve={"withdrawn_at": "nvl(old.withdrawn_at, new.withdrawn_at)"},
        )
    )
    raw = store.read(
        feed.raw.as_stored,
        collect_distinct_dates(withdrawn.selectExpr("explode(dates) AS date")),
    )
    affected_rows = raw.filter(f"folder = {literal(landing.address(feed))}").join(
        withdrawn, "file_name", "left_semi"
    )
    return FactBatch.of(
        affected_rows.select(*feed.key, "file_name").distinct(), feed.key, scratch
    )


def _read_superseded_metrics(
    landing: Landing,
    listing: DataFrame,
    store: Store,
    feed: Feed,
    affected_keys: FactBatch,
    scratch: ScratchSpace,
) -> DataFrame:
    """Read the metrics for a small superset of ``affected_keys`` from all loaded files that are not withdrawn."""
    active = exclude_withdrawn(
        latest_deliveries(store.read(feed.manifest)).filter("reasons IS NULL"),
        feed,
        store,
    )
    dates_sql = array_literal((day.isoformat() for day in affected_keys.dates), "date")
    in_place = listing.selectExpr(*DELIVERY_COLUMNS, "true AS in_place")
    candidates = join_null_safe(
        active.filter(f"arrays_overlap(dates, {dates_sql})"),
        in_place,
        list(DELIVERY_COLUMNS),
        "left",
    )
    located = candidates.join(
        archived_copies(listing), ["file_name", "size_bytes"], "left"
    ).selectExpr(
        *DELIVERY_COLUMNS,
        "version_no",
        "in_place",
        "IF(in_place, NULL, moved_to) AS moved_to",
    )
    files = materialize(located, scratch, landing.files_per_page)
    if missing := files.filter("in_place IS NULL AND moved_to IS NULL").first():
        raise LostDeliveryError(
            f"{missing.file_name} was removed or replaced; put it back, load it, or withdraw it too"
        )
    valid_rows, rejected = validate_deliveries(
        landing, feed, files, scratch, wanted=affected_keys.touched
    )
    if invalid := rejected.first():
        raise LostDeliveryError(
            f"{invalid.file_name} was loaded but now gives {invalid.reason}; name its date format"
        )
    return valid_rows.join(files.select("file_name", "version_no"), "file_name")
