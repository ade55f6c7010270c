"""Operators for facts with multiple versions, caused by relabelling in the store or restatement by later deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from spendloom.functions.sql import comma_join, literal, struct
from spendloom.model import LABELS, Feed
from spendloom.operators.relational import aggregate, join_null_safe

_RECENCY_ORDER = ("updated_at", "id", *LABELS)


def get_latest_classified_rows(classified: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently updated row for each raw key, with the key's row count in ``stored_rows``.

    Ties are broken by the highest id or, for rows without an id, by the greatest labels.
    """
    latest = aggregate(
        classified,
        feed.key,
        f"max({struct(*_RECENCY_ORDER, *feed.metrics)}) AS latest",
        "count(*) AS stored_rows",
    )
    return latest.selectExpr(*feed.key, "latest.*", "stored_rows")


def get_superseded_classified_rows(classified: DataFrame, feed: Feed) -> DataFrame:
    """Return rows superseded by a reload under different labels, with the latest row's id in ``kept_id``."""
    latest_duplicates = get_latest_classified_rows(classified, feed).filter(
        "stored_rows > 1"
    )
    versions = join_null_safe(
        classified,
        latest_duplicates.selectExpr(*feed.key, f"{struct(*_RECENCY_ORDER)} AS kept"),
        feed.key,
    )
    return versions.filter(f"{struct(*_RECENCY_ORDER)} != kept").selectExpr(
        *classified.columns, "kept.id AS kept_id"
    )


def restatement_versions(lines: DataFrame, feed: Feed) -> DataFrame:
    """Build an SCD Type 2 history of each raw key's metrics from the typed lines of valid files, in arrival order.

    Consecutive deliveries with equal metrics form one version, valid from ``known_from`` until ``known_until``.
    ``previous`` holds the prior version's metrics. Lines are deduplicated first, so a key's window sees each
    delivery once regardless of its line count.
    """
    metrics_struct = struct(*feed.metrics)
    arrival_window = (
        f"OVER (PARTITION BY {comma_join(*feed.key)} ORDER BY arrived_at, file_name)"
    )
    deliveries = lines.selectExpr(*feed.cells, "file_name", "arrived_at").distinct()
    changes = deliveries.selectExpr(
        "*", f"lag({metrics_struct}) {arrival_window} AS previous"
    ).filter(f"NOT previous <=> {metrics_struct}")
    return changes.selectExpr(
        *feed.key,
        f"row_number() {arrival_window} AS version_no",
        *feed.metrics,
        "file_name",
        "arrived_at AS known_from",
        f"lead(arrived_at) {arrival_window} AS known_until",
        "previous",
    )


def spend_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Reconcile each date's cost at ``as_of`` with its latest cost: known + restated + late-arriving = latest."""
    is_later = f"known_from > {literal(as_of)}"
    return aggregate(
        history,
        ["date"],
        f"sum(IF({is_later} OR known_until <= {literal(as_of)}, 0, cost)) AS known_cost",
        f"sum(IF({is_later} AND version_no > 1, cost - previous_cost, 0)) AS restated_cost",
        f"sum(IF({is_later} AND version_no = 1, cost, 0)) AS late_cost",
        "sum(IF(known_until IS NULL, cost, 0)) AS latest_cost",
    )
