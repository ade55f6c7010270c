"""Merge late-arriving and restated deliveries into a single table and produce a per-key change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from spendloom.model import RULES, Feed, Table
from spendloom.operators.deliveries import BY_NAME, validate_files, get_latest_per_key
from spendloom.operators.rulebook import Rulebook
from spendloom.operators.upsert import build_change_log, with_audit_timestamps
from spendloom.plans.facts import FactBatch, write_merged_pairs
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Store


def restate_raw(
    lines: DataFrame, feed: Feed, store: Store, run_time: datetime
) -> DataFrame:
    """Upsert the ``lines`` of valid files into the raw table only, and return the change log."""
    scratch = ScratchSpace(store.spark)
    return _upsert_with_log(
        _build_fact_batch(lines, feed, run_time, scratch),
        feed,
        feed.raw,
        store,
        scratch,
    )


def restate_classified(
    lines: DataFrame, feed: Feed, store: Store, run_time: datetime
) -> DataFrame:
    """Like ``restate_raw``, but for the classified table. An existing fact with new labels counts as inserted."""
    scratch = ScratchSpace(store.spark)
    labelled = _build_fact_batch(lines, feed, run_time, scratch).labelled(
        Rulebook.load(store.read(RULES), scratch), scratch
    )
    return _upsert_with_log(labelled, feed, feed.classified, store, scratch)


def _build_fact_batch(
    lines: DataFrame, feed: Feed, run_time: datetime, scratch: ScratchSpace
) -> FactBatch:
    latest_rows = get_latest_per_key(
        validate_files(lines, feed, scratch).sound, feed, (*BY_NAME, "arrived_at")
    )
    return FactBatch.number(
        with_audit_timestamps(latest_rows, run_time), feed.key, scratch
    )


def _upsert_with_log(
    facts: FactBatch, feed: Feed, table: Table, store: Store, scratch: ScratchSpace
) -> DataFrame:
    pairs = scratch.materialize(facts.paired_with(store, table))
    write_merged_pairs(store, table, facts, pairs)
    return build_change_log(pairs, table.key, list(feed.metrics))
