"""Jobs that build, refresh and export the stored report.

The report records the write id of each classified date partition it was computed from. A report date is stale if
a source partition has been written since, regardless of the timestamps on its rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from spendloom.model import AD_METRICS, DSP_METRICS, FEEDS, REPORT, RULES, Feed
from spendloom.operators.browse import DateRange
from spendloom.operators.deliveries import get_latest_per_key
from spendloom.operators.labels import label_facts, find_mislabelled_dates
from spendloom.operators.relational import collect_distinct_dates, union_feeds
from spendloom.operators.report import report_rows
from spendloom.operators.rulebook import GREATEST_LABEL, Rulebook, Strategy
from spendloom.operators.upsert import (
    build_change_log,
    merge_pairs,
    join_by_key,
    with_audit_timestamps,
)
from spendloom.plans.writes import plan_date_overwrite
from spendloom.session import map_concurrently
from spendloom.sources.json_files import write_report_json
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Rewrite, Store, full_rewrite

Sources = dict[str, list[str | None]]


def generate_report(
    store: Store,
    run_time: datetime,
    dates: Collection[date] | None = None,
    *,
    prune: bool = False,
) -> None:
    """Recompute the report from the classified tables for ``dates`` (all dates by default) and upsert it.

    Stored rows that the facts no longer produce are kept unless ``prune`` is set. Without pruning, a row written
    before its DSP data arrived remains alongside the matched row, double-counting its ad metrics.
    """
    if dates is None or dates:
        with ScratchSpace(store.spark) as scratch:
            sources = report_sources(store)
            pairs = _report_pairs(store, run_time, dates, prune, scratch)
            _write_report(store, merge_pairs(pairs, REPORT), sources, dates)


def restate_report(store: Store, run_time: datetime) -> DataFrame:
    """Recompute the report for all dates, as in ``generate_report``, and return the change log."""
    scratch = ScratchSpace(store.spark)
    sources = report_sources(store)
    pairs = scratch.materialize(_report_pairs(store, run_time, None, False, scratch))
    _write_report(store, merge_pairs(pairs, REPORT), sources)
    return build_change_log(
        pairs, REPORT.key, [*AD_METRICS, *DSP_METRICS], tolerance=1e-9
    )


def refresh_changed_dates(store: Store, run_time: datetime) -> list[date]:
    """Recompute the dates whose facts were written since they were last reported, and return those dates."""
    dates = _get_changed_dates(store)
    generate_report(store, run_time, dates, prune=True)
    return dates


def refresh_report(store: Store, run_time: datetime) -> list[date]:
    """Like ``refresh_changed_dates``, plus dates with facts timestamped after the report, as in imported tables."""
    watermark = store.last_update(REPORT)
    updated_dates = collect_distinct_dates(
        union_feeds(lambda feed: store.read_updated_since(feed.classified, watermark))
    )
    dates = sorted({*updated_dates, *_get_changed_dates(store)})
    generate_report(store, run_time, dates, prune=True)
    return dates


def report_sources(store: Store) -> Sources:
    """Map each date to its current write id in each classified table."""
    write_ids = [store.write_ids(feed.classified) for feed in FEEDS]
    return {day: [ids.get(day) for ids in write_ids] for day in set().union(*write_ids)}


def relabel(
    store: Store,
    feeds: Iterable[Feed],
    run_time: datetime,
    strategy: Strategy = GREATEST_LABEL,
) -> None:
    """Rebuild the feeds' classified tables from their raw rows using the current rules. Resets audit timestamps."""
    with ScratchSpace(store.spark) as scratch, store.staging() as staged_store:
        rulebook = Rulebook.load(store.read(RULES), scratch)

        def relabel_feed(feed: Feed) -> None:
            labelled = label_facts(
                staged_store.read(feed.raw), rulebook, strategy, scratch
            )
            staged_store.write(
                full_rewrite(feed.classified, with_audit_timestamps(labelled, run_time))
            )

        map_concurrently(store.spark, relabel_feed, feeds)


def relabel_changed_dates(
    store: Store, feed: Feed, run_time: datetime, strategy: Strategy = GREATEST_LABEL
) -> list[date]:
    """Relabel each fact's latest classified row on dates with stale labels, and return those dates."""
    with ScratchSpace(store.spark) as scratch:
        rulebook = Rulebook.load(store.read(RULES), scratch)
        dates = collect_distinct_dates(
            find_mislabelled_dates(store.read(feed.classified), rulebook, strategy)
        )
        latest = get_latest_per_key(
            store.read(feed.classified, dates), feed, ("updated_at", "id")
        )
        labelled = label_facts(latest, rulebook, strategy, scratch)
        store.write(
            plan_date_overwrite(
                feed.classified, with_audit_timestamps(labelled, run_time), dates
            )
        )
    return dates


def reclassify_all(
    store: Store, run_time: datetime, strategy: Strategy = GREATEST_LABEL
) -> None:
    """Fully rebuild both classified tables and the report from the raw tables and the current rules.

    No table is committed until all three have been written.
    """
    with ScratchSpace(store.spark) as scratch, store.staging() as staged_store:
        relabel(staged_store, FEEDS, run_time, strategy)
        report = report_rows(
            *(staged_store.read(feed.classified) for feed in FEEDS), scratch
        )
        _write_report(
            staged_store,
            with_audit_timestamps(report, run_time),
            report_sources(staged_store),
        )


def export_report(store: Store, folder: str, dates: DateRange = DateRange()) -> None:
    """Write the report's rows within ``dates`` to a new folder of JSON files."""
    write_report_json(store.read_between(REPORT, dates.start, dates.end), folder)


def _report_pairs(
    store: Store,
    run_time: datetime,
    dates: Collection[date] | None,
    prune: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    recomputed = report_rows(
        *(store.read(feed.classified, dates) for feed in FEEDS), scratch
    )
    return join_by_key(
        store.read(REPORT, dates),
        with_audit_timestamps(recomputed, run_time),
        REPORT.key,
        "left" if prune else "full",
    )


def _write_report(
    store: Store,
    rows: DataFrame,
    sources: Sources,
    dates: Collection[date] | None = None,
) -> None:
    if dates is not None:
        updated_sources = {day: sources.get(day) for day in map(date.isoformat, dates)}
        sources = {**store.notes(REPORT).get("sources", {}), **updated_sources}
    with store.staging() as staged_store:
        staged_store.write(Rewrite(REPORT, rows, dates))
        staged_store.annotate(REPORT, sources=sources)


def _get_changed_dates(store: Store) -> list[date]:
    current = report_sources(store)
    reported = store.notes(REPORT).get("sources", {})
    return sorted(
        date.fromisoformat(day)
        for day in {*current, *reported}
        if current.get(day) != reported.get(day)
    )
