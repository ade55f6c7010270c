"""Apply vectorized functions to a text column in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.llm.arrays import counts_to_offsets

SLICE_BYTES = 2**19
_MIN_ROW_BYTES = 64


def to_valid_utf8(column_name: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``limit``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def map_texts(
    compute: Callable[..., pa.Array],
    result_type: str,
    texts: Column,
    *more: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` as an Arrow UDF to row slices of ``texts`` and ``more``. Individual texts are never split."""

    def map_column_batches(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            sizes = np.maximum(pc.binary_length(columns[0]).to_numpy(), _MIN_ROW_BYTES)
            for row_slice in slice_by_size(sizes, slice_bytes):
                yield compute(*(column[row_slice] for column in columns))

    def map_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_column_batches(zip(batches))

    return F.arrow_udf(map_column_batches if more else map_text_batches, result_type)(
        texts, *more
    )
