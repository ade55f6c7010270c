"""Turn raw lines into loadable facts: deduplicate, reject invalid files and keep the latest record per key.

A file is valid if all its lines are valid and no raw key has conflicting metrics. Every step groups by both file
and key or joins on file, so even a very large file is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.sql import struct
from spendloom.model import Feed
from spendloom.operators.lines import type_lines, valid_lines
from spendloom.operators.relational import aggregate, sum_exprs
from spendloom.sources.scratch import ScratchSpace

BY_NAME = ("file_name",)
BY_ARRIVAL = ("arrived_at", "file_name")


class ValidatedFiles(NamedTuple):
    """``sound``: one row per valid file and raw key. ``rejected``: the invalid files, as in ``Feed.rejected``."""

    sound: DataFrame
    rejected: DataFrame


def validate_files(
    lines: DataFrame, feed: Feed, scratch: ScratchSpace
) -> ValidatedFiles:
    """Validate every file. The lines are read once, so the loaded data is exactly the data that was validated."""
    return judge_files(scratch.materialize(aggregate_lines(lines, feed)), scratch)


def judge_files(
    condensed: DataFrame, scratch: ScratchSpace, delivery: Sequence[str] = BY_NAME
) -> ValidatedFiles:
    """Split the materialized output of ``aggregate_lines`` into valid and rejected files.

    ``delivery`` lists the columns that identify a file version, for input with several versions of the same file.
    A problem with null version columns applies to all versions of that file.
    """
    rejected = scratch.materialize(_summarize_rejections(condensed, delivery))
    rejected_keys = rejected.selectExpr(*(f"{name} AS bad_{name}" for name in delivery))
    version_conditions = (
        f"nvl({name} = bad_{name}, true)" for name in delivery if name not in BY_NAME
    )
    join_condition = F.expr(
        " AND ".join(["file_name = bad_file_name", *version_conditions])
    )
    valid = condensed.join(rejected_keys, join_condition, "left_anti")
    return ValidatedFiles(valid.drop("problem", "line_count"), rejected)


def get_valid_file_lines(
    lines: DataFrame, feed: Feed, scratch: ScratchSpace
) -> DataFrame:
    """Return the typed lines of all valid files, including duplicates."""
    rejected = scratch.materialize(
        _summarize_rejections(aggregate_lines(lines, feed), BY_NAME).selectExpr(
            "file_name"
        )
    )
    return valid_lines(lines.join(rejected, "file_name", "left_anti"), feed)


def get_latest_per_key(
    df: DataFrame,
    feed: Feed,
    order_by: Sequence[str],
    *agg_exprs: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the metrics and ``order_by`` columns of the latest row for each raw key, plus any ``agg_exprs``.

    If ``df`` is already partitioned by columns derived from the key, pass them as ``within`` to avoid a shuffle.
    """
    key = [*within, *feed.key]
    latest = aggregate(
        df, key, f"max({struct(*order_by, *feed.metrics)}) AS winner", *agg_exprs
    )
    agg_columns = latest.columns[len(key) + 1 :]
    return latest.selectExpr(
        *key, *(f"winner.{name}" for name in (*feed.metrics, *order_by)), *agg_columns
    )


def current_facts(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the facts for a batch load, taking each raw key from the valid file whose name sorts last."""
    return get_latest_per_key(valid_df, feed, BY_NAME).selectExpr(*feed.cells)


def drop_exact_duplicates(lines: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate valid lines within each file, recording the first ``line_no`` and the number of ``copies``."""
    deduplicated = aggregate(
        valid_lines(lines, feed),
        ["file_name", *feed.cells],
        "min(line_no) AS line_no",
        "count(*) AS copies",
    )
    return deduplicated.selectExpr("file_name", "line_no", *feed.cells, "copies")


def sum_split_keys(lines: DataFrame, feed: Feed) -> DataFrame:
    """Recover files that split a key across several lines by summing the distinct valid lines per file and key."""
    deduplicated = (
        valid_lines(lines, feed).selectExpr("file_name", *feed.cells).distinct()
    )
    return aggregate(
        deduplicated,
        ["file_name", *feed.key],
        *sum_exprs(feed.metrics),
        "count(*) AS merged_lines",
    )


def aggregate_lines(
    lines: DataFrame,
    feed: Feed,
    delivery: Sequence[str] = BY_NAME,
    key_filter: Column | None = None,
) -> DataFrame:
    """Aggregate by file, raw key and problem. Comparing min and max detects conflicts without a second shuffle.

    Every line is validated, but if ``key_filter`` is given, valid lines are kept only if their typed key passes it.
    Invalid lines are only counted. Their keys are set to null so that each task shuffles one row per file and problem.
    """
    typed = type_lines(lines, feed)
    if key_filter is not None:
        typed = typed.filter(key_filter | F.col("problem").isNotNull())
    has_conflict = " OR ".join(f"min({name}) != max({name})" for name in feed.metrics)
    aggregated = aggregate(
        typed.withColumns(
            {name: F.expr(f"IF(problem IS NULL, {name}, NULL)") for name in feed.key}
        ),
        [*delivery, "problem", *feed.key],
        *(f"min({name}) AS {name}" for name in feed.metrics),
        "min(arrived_at) AS first_arrived_at",
        "max(arrived_at) AS arrived_at",
        "count(*) AS line_count",
        f"{has_conflict} AS conflicts",
    )
    return aggregated.selectExpr(
        "* EXCEPT (problem, conflicts)",
        "coalesce(problem, IF(conflicts, 'key_conflict', NULL)) AS problem",
    )


def _summarize_rejections(condensed: DataFrame, delivery: Sequence[str]) -> DataFrame:
    return aggregate(
        condensed.filter("problem IS NOT NULL").withColumnRenamed("problem", "reason"),
        [*delivery, "reason"],
        "sum(line_count) AS line_count",
        "max(arrived_at) AS arrived_at",
    )
