"""Select input files and assign them to workers.

A worker is the ad server or a single buying platform. It reads every file whose relative path contains the worker's
name as a case-sensitive literal substring.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.sql import array_literal, literal
from spendloom.model import DCM
from spendloom.operators.relational import (
    aggregate,
    join_null_safe,
    repartition_evenly,
    with_totals,
)

FileSelector = Callable[[DataFrame], DataFrame]
"""A function that filters rows to a subset of files, based on the ``file_name`` and ``arrived_at`` columns."""

MAX_INLINE_WORKERS = 200


def all_files(rows: DataFrame) -> DataFrame:
    return rows


def select_platform_files(rows: DataFrame) -> DataFrame:
    """Select files whose name does not contain the ad server's name (case-insensitive)."""
    return rows.filter(f"file_name NOT RLIKE '(?i){DCM.name}'")


def names_containing(*substrings: str) -> FileSelector:
    """Return a selector for files whose name contains any of the literal ``substrings`` (case-sensitive)."""
    conditions = [
        f"contains(file_name, {literal(substring)})" for substring in substrings
    ]
    return lambda rows: rows.filter(" OR ".join(conditions) or "false")


def names_matching(pattern: str) -> FileSelector:
    """Return a selector for files whose name contains a match for the regex ``pattern``."""
    return lambda rows: rows.filter(f"file_name RLIKE {literal(pattern)}")


def names_in(*names: str) -> FileSelector:
    """Return a selector for files whose name exactly matches one of ``names``."""
    return lambda rows: rows.filter(
        f"array_contains({array_literal(names, 'string')}, file_name)"
    )


def arrived_after(cutoff: datetime, selector: FileSelector) -> FileSelector:
    """Restrict ``selector`` to files that arrived after ``cutoff``."""
    return lambda rows: selector(rows).filter(f"arrived_at > {literal(cutoff)}")


def discover_providers(listing: DataFrame) -> DataFrame:
    """Infer buying platforms from top-level file names up to the first dot, excluding the ad server's files."""
    candidates = select_platform_files(listing).filter("NOT contains(file_name, '/')")
    provider_files = candidates.selectExpr(
        "substring_index(file_name, '.', 1) AS provider", "size_bytes"
    )
    return aggregate(
        provider_files.filter("provider != ''"),
        ["provider"],
        "count(*) AS file_count",
        "sum(size_bytes) AS size_bytes",
    )


class Workers:
    """A set of workers, given as distinct values of a ``worker`` column.

    Even an unrelated file counts as a provider, so the number of workers is unbounded. Up to ``max_inline`` names are
    inlined as literals in the query plan, which also prunes files. Larger sets are joined on file name substrings.
    """

    def __init__(self, names: DataFrame, max_inline: int = MAX_INLINE_WORKERS) -> None:
        self.names = names
        sample = names.limit(max_inline + 1).collect()
        self._inline = (
            sorted(row.worker for row in sample) if len(sample) <= max_inline else None
        )

    @classmethod
    def ad_server(cls, spark: SparkSession) -> Workers:
        return cls(_ad_server_name(spark))

    @classmethod
    def providers(cls, listing: DataFrame) -> Workers:
        return cls(discover_providers(listing).selectExpr("provider AS worker"))

    @classmethod
    def everyone(cls, listing: DataFrame) -> Workers:
        return cls(
            _ad_server_name(listing.sparkSession).union(
                discover_providers(listing).selectExpr("provider")
            )
        )

    def select(self, rows: DataFrame) -> DataFrame:
        """Select the files that at least one worker reads. Can be used as a ``FileSelector``."""
        if self._inline is not None:
            return names_containing(*self._inline)(rows)
        assignments = self._claims(rows.selectExpr("file_name").distinct())
        return join_null_safe(rows, assignments, ["file_name"], "left_semi")

    def assign(self, files: DataFrame) -> DataFrame:
        """Add a sorted ``workers`` array to a DataFrame with one row per file."""
        if self._inline is not None:
            matching_workers = f"filter({array_literal(self._inline, 'string')}, name -> contains(file_name, name))"
            return files.selectExpr("*", f"{matching_workers} AS workers")
        assigned = files.join(self._claims(files), "file_name", "left")
        return assigned.selectExpr(
            *files.columns, "coalesce(workers, array()) AS workers"
        )

    def _claims(self, files: DataFrame) -> DataFrame:
        """Find each file's workers, checking only substrings with the first character and length of some worker."""
        name_stats = self.names.selectExpr(
            "collect_set(left(worker, 1)) AS letters",
            "collect_set(length(worker)) AS sizes",
        )
        substrings_expr = (
            "transform(sizes, size -> substring(file_name, start + 1, size))"
        )
        substrings = (
            with_totals(repartition_evenly(files.selectExpr("file_name")), name_stats)
            .selectExpr("*", "posexplode(split(file_name, '')) AS (start, letter)")
            .filter("array_contains(letters, letter)")
            .selectExpr("file_name", f"explode({substrings_expr}) AS worker")
        )
        # Spark underestimates the size of exploded rows, so they go on the left of a semi join to avoid a broadcast.
        matches = join_null_safe(substrings, self.names, ["worker"], "left_semi")
        return aggregate(
            matches, ["file_name"], "array_sort(collect_set(worker)) AS workers"
        )


def _ad_server_name(spark: SparkSession) -> DataFrame:
    return spark.sql(f"SELECT {literal(DCM.name)} AS worker")
