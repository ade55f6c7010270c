"""Upsert incoming rows into stored rows by key. Incoming keys are unique, so the join does not fan out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from spendloom.functions.sql import (
    differs_beyond_tolerance,
    from_micros,
    comma_join,
    literal,
    struct,
)
from spendloom.model import AUDIT_COLUMNS, Table
from spendloom.operators.relational import join_null_safe, get_shuffle_partitions, stack


def with_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set both audit timestamps to ``run_time``, as for newly inserted rows."""
    data_columns = [name for name in df.columns if name not in AUDIT_COLUMNS]
    return df.selectExpr(
        *data_columns, *(f"{literal(run_time)} AS {name}" for name in AUDIT_COLUMNS)
    )


def last_update(df: DataFrame) -> datetime | None:
    """Return the maximum ``updated_at`` in UTC, or None if there are no rows."""
    return from_micros(df.selectExpr("unix_micros(max(updated_at))").first()[0])


def updated_since(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows updated strictly after ``watermark``, or all rows if it is None."""
    return df.filter(f"updated_at > {literal(watermark)}") if watermark else df


def join_by_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join incoming and stored rows on ``key``, packing their other columns into ``new`` and ``old`` structs.

    A struct is null when its side has no matching row. ``how="left"`` keeps only the incoming keys.
    """
    return join_null_safe(
        _pack_non_key_columns(incoming, key, "new"),
        _pack_non_key_columns(stored, key, "old"),
        key,
        how,
    )


def join_by_key_sorted(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], min_partitions: int = 0
) -> DataFrame:
    """Like ``join_by_key``, but range-partitioned and sorted by key to avoid a second shuffle on write.

    Both sides are unioned and sorted, and a window copies each key's incoming values onto its stored rows.
    """
    combined = stack(
        [
            _pack_non_key_columns(incoming, key, "new"),
            _pack_non_key_columns(stored, key, "old"),
        ]
    )
    partition_args = (
        [min_partitions]
        if min_partitions > get_shuffle_partitions(combined.sparkSession)
        else []
    )
    partitioned = combined.repartitionByRange(*partition_args, *key).selectExpr(
        "*", "new IS NULL AS is_stored"
    )
    key_window = f"PARTITION BY {comma_join(*key)} ORDER BY is_stored"
    pairs = partitioned.selectExpr(
        *key,
        f"first(new) OVER ({key_window} ROWS UNBOUNDED PRECEDING) AS new",
        "old",
        f"lead(is_stored) OVER ({key_window}) AS precedes_stored",
    )
    return pairs.filter("old IS NOT NULL OR precedes_stored IS NULL").drop(
        "precedes_stored"
    )


def any_metric_differs(metrics: Sequence[str], tolerance: float) -> str:
    """Build a SQL predicate that is true when ``old`` and ``new`` differ beyond ``tolerance`` in any metric."""
    return " OR ".join(
        differs_beyond_tolerance(f"old.{name}", f"new.{name}", tolerance)
        for name in metrics
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    resolve: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge incoming rows into stored rows: update matching keys, insert new keys and keep the rest."""
    return merge_pairs(join_by_key(stored, incoming, table.key), table, resolve)


def merge_pairs(
    pairs: DataFrame, table: Table, resolve: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge each pair into one table row, preferring ``new``. If there is a ``wins`` column, it decides instead.

    An existing key keeps its ``created_at`` and any columns missing from the incoming rows. ``resolve`` overrides
    individual columns with SQL expressions over ``old`` and ``new``.
    """
    overrides = {
        "created_at": "coalesce(old.created_at, new.created_at)",
        **(resolve or {}),
    }
    incoming_columns = pairs.schema["new"].dataType.names
    use_new = "wins" if "wins" in pairs.columns else "new IS NOT NULL"

    def build_column_expr(name: str) -> str:
        if name in table.key:
            return name
        default_expr = (
            f"IF({use_new}, new.{name}, old.{name})"
            if name in incoming_columns
            else f"old.{name}"
        )
        return f"{overrides.get(name, default_expr)} AS {name}"

    return pairs.selectExpr(*map(build_column_expr, table.columns))


def build_change_log(
    pairs: DataFrame, key: Sequence[str], metrics: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Classify the merge outcome of each incoming key as ``inserted``, ``restated`` or ``confirmed``.

    Summed metrics need a relative ``tolerance``, because floating-point rounding depends on summation order.
    """
    is_restated = any_metric_differs(metrics, tolerance)
    return pairs.filter("new IS NOT NULL").selectExpr(
        *key,
        *(f"new.{name}" for name in metrics),
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_restated} THEN 'restated' ELSE 'confirmed' END AS change",
        *(f"old.{name} AS old_{name}" for name in metrics),
        "coalesce(old.created_at, new.created_at) AS created_at",
        "new.updated_at",
    )


def _pack_non_key_columns(df: DataFrame, key: Sequence[str], alias: str) -> DataFrame:
    return df.selectExpr(
        *key, f"{struct(*(name for name in df.columns if name not in key))} AS {alias}"
    )
