"""Seek to any offset in a table's sort order without a full sort (based on Floyd and Rivest, 1975).

Each pass samples the data, picks two boundary rows expected to bracket the target offset, and counts exactly how many
rows precede each. This narrows the search about thirtyfold with two scans and no shuffle. Sampling affects only how
fast the search converges: the counts are exact, and so is the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 10_000
# Maximum offset for the final top-k query.
LEEWAY = 500


@dataclass(frozen=True)
class SortOrder:
    """Sort by the first of ``columns`` in either direction, then by the rest ascending. Null is the smallest value."""

    columns: Sequence[str]
    descending: bool = False

    @property
    def keys(self) -> list[Column]:
        first, *rest = self.columns
        return [F.desc(first) if self.descending else F.asc(first), *map(F.asc, rest)]

    def compare(self, boundary: Sequence[Column]) -> Column:
        """Return a column that is -1 if the row sorts before ``boundary``, 0 if equal to it and 1 if after it."""
        first_cmp = _compare(self.columns[:1], boundary[:1])
        return F.when(
            first_cmp != 0, -first_cmp if self.descending else first_cmp
        ).otherwise(_compare(self.columns, boundary))


def ordered_slice(
    rows: DataFrame, order: SortOrder, offset: int, size: int, total: int | None = None
) -> DataFrame:
    """Return ``size`` rows starting at ``offset``, with their 1-based global position in a leading ``row_no`` column.

    The sort order must cover all columns so that only identical rows tie. Pass a known ``total`` to skip a row count.
    """
    candidates, local_offset = _narrow_to_slice(rows, order, offset, size, total)
    page = candidates.orderBy(*order.keys).offset(local_offset).limit(size)
    row_no = F.lit(offset).cast("bigint") + F.row_number().over(
        Window.orderBy(*order.keys)
    )
    return page.select(row_no.alias("row_no"), "*")


def _narrow_to_slice(
    rows: DataFrame, order: SortOrder, offset: int, size: int, total: int | None
) -> tuple[DataFrame, int]:
    """Return a subset of ``rows`` that contains the slice, and the slice's small offset within that subset.

    Loop invariant: ``search_range`` holds the first ``total`` remaining rows, and the slice starts within it.
    """
    search_range = rows
    while offset > LEEWAY:
        if offset >= (total := search_range.count() if total is None else total):
            return rows.limit(0), 0
        comparisons = [
            order.compare(boundary)
            for boundary in _sample_boundaries(search_range, order, offset, total)
        ]
        counts = search_range.select(
            *(F.array(F.count_if(cmp < 0), F.count_if(cmp <= 0)) for cmp in comparisons)
        ).first()
        n_skipped = 0
        for cmp, (n_before, n_at_or_before) in zip(comparisons, counts):
            if n_at_or_before <= offset:
                rows, search_range, n_skipped = (
                    rows.filter(cmp > 0),
                    search_range.filter(cmp > 0),
                    n_at_or_before,
                )
            elif n_before <= offset:
                return (
                    rows.filter(cmp == 0)
                    .limit(min(n_at_or_before - offset, size))
                    .union(rows.filter(cmp > 0)),
                    0,
                )
            else:
                search_range, total = search_range.filter(cmp < 0), n_before
                rows = search_range if offset + size <= total else rows
                break
        offset, total = offset - n_skipped, total - n_skipped
    return rows, offset


def _sample_boundaries(
    search_range: DataFrame, order: SortOrder, offset: int, total: int
) -> list[list[Column]]:
    """Pick two boundary rows, three standard deviations either side of the expected sample position of ``offset``."""
    sample_df = search_range.select(*order.columns).sample(
        min(SAMPLE_ROWS / total, 1.0)
    )
    sample: list[Row] = sample_df.orderBy(*order.keys).limit(2 * SAMPLE_ROWS).collect()
    expected_index = len(sample) * offset // total
    margin = math.ceil(1.5 * math.sqrt(len(sample)))
    interval = sample[max(expected_index - margin, 0) : expected_index + margin]
    return [
        [
            F.lit(value).cast(field.dataType)
            for value, field in zip(row, sample_df.schema)
        ]
        for row in interval[:1] + interval[-1:]
    ]


def _compare(columns: Sequence[str], values: Sequence[Column]) -> Column:
    """Three-way compare ``columns`` with ``values`` as structs, which follow row sort order with nulls first."""
    row = F.struct(*columns)
    other = F.struct(*(value.alias(name) for name, value in zip(columns, values)))
    return F.when(row < other, -1).when(row > other, 1).otherwise(0)
