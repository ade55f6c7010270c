"""Validate any number of delivered files before anything is written.

Files are read one page at a time. Each page adds one row per file and raw key to a shared table, from which the
validation results and facts are derived. Page size therefore affects only the memory needed to plan a scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from spendloom.model import Feed
from spendloom.operators.deliveries import (
    BY_NAME,
    ValidatedFiles,
    aggregate_lines,
    judge_files,
)
from spendloom.operators.relational import stack
from spendloom.sources.landing import Landing
from spendloom.sources.scratch import ScratchSpace


class FileCounts(NamedTuple):
    """Counts of the selected files that a job loaded and rejected."""

    loaded: int = 0
    rejected: int = 0

    @classmethod
    def of(cls, files: DataFrame, rejected: DataFrame) -> FileCounts:
        combined = stack(
            [files.select("file_name"), rejected.selectExpr("file_name AS bad")]
        )
        return cls(
            *combined.selectExpr(
                "count(file_name) - count(DISTINCT bad)", "count(DISTINCT bad)"
            ).first()
        )

    @classmethod
    def total(cls, counts: Iterable[FileCounts]) -> FileCounts:
        return cls(*map(sum, zip(*counts)))


def validate_deliveries(
    landing: Landing,
    feed: Feed,
    deliveries: DataFrame,
    scratch: ScratchSpace,
    preprocess: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    delivery_key: Sequence[str] = BY_NAME,
    wanted: Column | None = None,
) -> ValidatedFiles:
    """Read and validate the given ``deliveries`` from the landing area. Unreadable files are rejected.

    ``preprocess`` can add columns to each page's lines for ``delivery_key`` to distinguish versions of the same file.
    If a ``wanted`` predicate is given, only matching keys are shuffled, checked for conflicts and returned.
    """
    feed_with_formats = replace(
        feed, date_formats=(*feed.date_formats, *landing.date_formats)
    )
    pages = (
        stack(
            [
                aggregate_lines(
                    preprocess(lines), feed_with_formats, delivery_key, wanted
                ),
                read_errors.withColumnRenamed("reason", "problem"),
            ]
        )
        for lines, read_errors in landing.pages(feed, deliveries)
    )
    return judge_files(scratch.materialize_all(pages), scratch, delivery_key)
