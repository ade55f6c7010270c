"""Track which deliveries from the landing area have been processed or withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import struct
from spendloom.model import DELIVERY_COLUMNS, Feed
from spendloom.operators.relational import aggregate, join_null_safe
from spendloom.sources.store import Store


def latest_deliveries(manifest: DataFrame) -> DataFrame:
    """Return the latest manifest row for each file name."""
    other_columns = [
        name for name in manifest.columns if name not in ("file_name", "version_no")
    ]
    latest = aggregate(
        manifest, ["file_name"], f"max({struct('version_no', *other_columns)}) AS last"
    )
    return latest.select("file_name", "last.*")


def get_file_history(files: DataFrame, feed: Feed, store: Store) -> DataFrame:
    """Return all manifest rows for the file names in ``files``."""
    return store.read(feed.manifest).join(
        files.select("file_name"), "file_name", "left_semi"
    )


def with_versions(deliveries: DataFrame, feed: Feed, store: Store) -> DataFrame:
    """Add a ``version_no`` per file name and an ``is_handled`` flag for deliveries that were already processed."""
    latest = latest_deliveries(
        get_file_history(deliveries, feed, store).select(
            *DELIVERY_COLUMNS, "version_no"
        )
    )
    stored_versions = latest.selectExpr(
        "file_name", "struct(version_no, size_bytes, arrived_at) AS last"
    )
    is_handled = "last.arrived_at <=> arrived_at AND last.size_bytes <=> size_bytes"
    return deliveries.join(stored_versions, "file_name", "left").selectExpr(
        *deliveries.columns,
        f"nvl(last.version_no, 0) + IF({is_handled}, 0, 1) AS version_no",
        f"{is_handled} AS is_handled",
    )


def get_unprocessed_deliveries(
    deliveries: DataFrame, feed: Feed, store: Store
) -> DataFrame:
    """Return the deliveries that are new or replace an earlier version, each with its ``version_no``."""
    return with_versions(
        exclude_withdrawn(deliveries, feed, store), feed, store
    ).filter("NOT is_handled")


def exclude_withdrawn(deliveries: DataFrame, feed: Feed, store: Store) -> DataFrame:
    """Filter out withdrawn deliveries. A corrected file with the same name counts as a new delivery."""
    return join_null_safe(
        deliveries, store.read(feed.withdrawn), list(DELIVERY_COLUMNS), "left_anti"
    )


def manifest_rows(
    versioned_deliveries: DataFrame, valid_lines: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Build ``Feed.manifest`` rows for newly validated deliveries."""
    reasons = aggregate(
        rejected, ["file_name"], "array_sort(collect_set(reason)) AS reasons"
    )
    file_dates = valid_lines.select("file_name", "date").distinct()
    dates_by_file = aggregate(
        file_dates, ["file_name"], "array_sort(collect_list(date)) AS dates"
    )
    entries = versioned_deliveries.join(reasons, "file_name", "left").join(
        dates_by_file, "file_name", "left"
    )
    return entries.selectExpr(
        *DELIVERY_COLUMNS, "version_no", "reasons", "nvl(dates, array()) AS dates"
    )
