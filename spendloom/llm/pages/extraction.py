"""Main-text extraction over a web crawl.

Each host's pages are hash-partitioned into bounded-size groups, and a wrapper is induced per group. Every page is
included in an alignment and parsed only once, and a host of any size is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import to_valid_utf8
from spendloom.llm.pages.trees import parse_page
from spendloom.llm.pages.wrappers import Wrapper
from spendloom.llm.steps import prepare_lookup_table
from spendloom.operators.relational import aggregate
from spendloom.sources.scratch import ScratchSpace

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(pages: DataFrame, pages_per_group: int = 32) -> DataFrame:
    """Extract the main text, mapping each row of ``page_id``, ``url`` and ``html`` to ``page_id``, ``url`` and ``text``.

    The text contains the article's blocks in page order, one per line, with character references decoded and
    whitespace collapsed. It is empty for null or empty HTML and is never truncated. Ids may be null, other columns
    are ignored, and empty input returns an empty result.

    Duplicate pages and rows count once when detecting boilerplate. A page with no host, or the only page of its host,
    is extracted from its own markup alone. At most ``3 * pages_per_group`` pages are held in memory at once.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    pages_with_host = pages.select(
        "page_id", "url", to_valid_utf8("html").alias("html"), host.alias("host")
    )
    group_counts = aggregate(
        pages_with_host, ["host"], f"count(*) DIV {pages_per_group} AS n_groups"
    )
    large_hosts = ScratchSpace(pages.sparkSession).materialize(
        group_counts.filter("n_groups > 1")
    )
    hashed_pages = pages_with_host.join(
        prepare_lookup_table(large_hosts), "host", "left"
    ).withColumn("ticket", F.xxhash64("page_id", "url", "html"))
    salted_pages = hashed_pages.withColumn(
        "group", F.expr("IF(host IS NULL, ticket, pmod(ticket, nvl(n_groups, 1)))")
    )
    sorted_pages = salted_pages.repartition("host", "group").sortWithinPartitions(
        "host", "group", "ticket"
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in _iter_page_groups(batches, 3 * pages_per_group):
            parsed = [parse_page(html) for html in group["html"].to_pylist()]
            texts = pa.array(map(Wrapper(parsed).extract, parsed), pa.string())
            yield group.select(["page_id", "url"]).append_column("text", texts)

    output_schema = pages_with_host.selectExpr("page_id", "url", "html AS text").schema
    return sorted_pages.select("page_id", "url", "html", "host", "group").mapInArrow(
        extract_partition, output_schema
    )


def _iter_page_groups(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    keyed_rows = (
        (key, batch.slice(row_index, 1))
        for batch in batches
        for row_index, key in enumerate(
            zip(batch["host"].to_pylist(), batch["group"].to_pylist())
        )
    )
    for _, group in groupby(keyed_rows, itemgetter(0)):
        for chunk in batched(group, max_rows):
            yield pa.concat_batches([row for _, row in chunk])
