"""Paginated transfer of small tables, such as file listings, between the executors and the driver."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.sources.filesystem import escape_glob
from spendloom.sources.scratch import ScratchSpace

ROWS_PER_PAGE = 10_000


def fetch_pages(df: DataFrame, page_size: int = ROWS_PER_PAGE) -> Iterator[pa.Table]:
    """Yield ``df`` as one or more pages. Multiple pages are first written to one file each to avoid recomputation."""
    if (single_page := _single_page(df, page_size)) is not None:
        yield single_page
        return
    with ScratchSpace(df.sparkSession) as scratch:
        path = scratch.new_path("pages")
        reader = df.sparkSession.read.schema(df.schema)
        df.hint("rebalance").write.option("maxRecordsPerFile", page_size).parquet(path)
        for file in sorted(reader.parquet(escape_glob(path)).inputFiles()):
            yield reader.parquet(escape_glob(unquote(file))).toArrow()


def combine_pages(
    pages: Iterator[DataFrame], scratch: ScratchSpace | None = None
) -> DataFrame:
    """Combine one or more pages. A single page is returned as is; multiple pages are materialized incrementally."""
    first_page = next(pages)
    second_page = next(pages, None)
    if second_page is None:
        return first_page
    return (scratch or ScratchSpace(first_page.sparkSession)).materialize_all(
        chain([first_page, second_page], pages)
    )


def materialize(
    df: DataFrame, scratch: ScratchSpace, page_size: int = ROWS_PER_PAGE
) -> DataFrame:
    """Materialize ``df`` for cheap reuse: as a local relation if it fits in one page, otherwise in scratch space."""
    single_page = _single_page(df, page_size)
    return (
        scratch.materialize(df)
        if single_page is None
        else scratch.spark.createDataFrame(single_page)
    )


def _single_page(df: DataFrame, page_size: int) -> pa.Table | None:
    head = df.limit(page_size + 1).toArrow()
    return head if len(head) <= page_size else None
