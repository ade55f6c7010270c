"""The landing zone, which holds delivered files before ingestion."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.sql import literal
from spendloom.model import DCM, DELIVERIES, DELIVERY_COLUMNS, DSP, Feed
from spendloom.operators.relational import aggregate, stack
from spendloom.operators.selection import FileSelector, Workers, names_containing
from spendloom.session import map_with_prefetch
from spendloom.sources.csv_files import FeedScan, parse_feed_files, read_text
from spendloom.sources.filesystem import Folder, matches_listing
from spendloom.sources.listing import list_deliveries, with_content_types
from spendloom.sources.local_rows import create_local_df, create_empty_df
from spendloom.sources.odd_files import HAS_SPECIAL_NAME, read_special_files
from spendloom.sources.paging import (
    ROWS_PER_PAGE,
    fetch_pages,
    combine_pages,
    materialize,
)
from spendloom.sources.scratch import ScratchSpace

# Spark launches a task for every 32 files however small they are, and task overhead then exceeds the read time.
TEXT_BYTES_PER_TASK = 2**23


class Landing(Protocol):
    """The interface that ingestion jobs use to read a landing zone.

    Providers are discovered from ``inventory``, if set. ``date_formats`` lists the Spark datetime
    patterns that senders use in addition to year-month-day.
    """

    inventory: DataFrame | None
    date_formats: Sequence[str] = ()
    files_per_page: int = ROWS_PER_PAGE

    def address(self, feed: Feed) -> str:
        """Return the location of the feed's files. File names are ranked only within the same location."""

    def deliveries(self, feed: Feed, scratch: ScratchSpace | None = None) -> DataFrame:
        """Return one ``DELIVERIES`` row per file available to a load of ``feed``."""

    def pages(self, feed: Feed, deliveries: DataFrame) -> Iterator[FeedScan]:
        """Read ``deliveries`` as ``feed`` files in one or more scans, each valid only until the next is requested."""

    @property
    def worker_selections(self) -> dict[Feed, FileSelector]:
        """Selectors that filter ``deliveries`` to the DCM files and to the files of all DSP providers."""

        def select_provider_files(deliveries: DataFrame) -> DataFrame:
            return Workers.providers(
                deliveries if self.inventory is None else self.inventory
            ).select(deliveries)

        return {DCM: names_containing(DCM.name), DSP: select_provider_files}

    def listing(self, scratch: ScratchSpace | None = None) -> DataFrame:
        """List every object in the DSP landing location with its ``file_name``, ``size_bytes`` and ``content_type``."""
        return (
            with_content_types(self.deliveries(DSP, scratch))
            if self.inventory is None
            else self.inventory
        )

    def deliveries_by_feed(
        self, feeds: Collection[Feed], scratch: ScratchSpace
    ) -> dict[Feed, DataFrame]:
        """Return each feed's ``deliveries``, listing a shared folder only once."""
        feed_by_address = {self.address(feed): feed for feed in feeds}
        listings = {
            address: self.deliveries(feed, scratch)
            for address, feed in feed_by_address.items()
        }
        return {feed: listings[self.address(feed)] for feed in feeds}

    def select(
        self, selections: Mapping[Feed, FileSelector], scratch: ScratchSpace
    ) -> dict[Feed, DataFrame]:
        return {
            feed: selections[feed](files)
            for feed, files in self.deliveries_by_feed(selections, scratch).items()
        }

    def scan(
        self, feed: Feed, selection: FileSelector, scratch: ScratchSpace
    ) -> FeedScan:
        """Read the selected files page by page and materialize them as one table. No other files are opened."""
        pages = self.pages(feed, selection(self.deliveries(feed, scratch)))
        combined = scratch.materialize_all(map(stack, pages))
        unreadable = materialize(
            combined.filter("reason IS NOT NULL").select(*feed.rejected.columns),
            scratch,
        )
        lines = combined.select("file_name", "arrived_at", *feed.cells).join(
            unreadable, "file_name", "left_anti"
        )
        return FeedScan(lines, unreadable)

    def with_folder(self, facts: DataFrame, feed: Feed) -> DataFrame:
        """Add a ``folder`` column with the feed's source location."""
        return facts.selectExpr("*", f"{literal(self.address(feed))} AS folder")


@dataclass(frozen=True)
class LandingFolder(Landing):
    """CSV files under ``path``, or under its ``dcm`` and ``dsp`` subfolders if ``folder_per_feed`` is set.

    Any path the session can access is supported. Every selected file is read or reported as unreadable, regardless of
    its name, and a bad file never blocks the others. Files are listed and opened ``files_per_page`` at a time, because
    Spark plans a scan from an in-memory list of paths. A line's arrival time is its file's modification time, unless
    senders are trusted to supply an ISO 8601 timestamp in ``arrival_column``.
    """

    spark: SparkSession
    path: str
    inventory: DataFrame | None = None
    folder_per_feed: bool = False
    arrival_column: str | None = None
    date_formats: Sequence[str] = ()
    files_per_page: int = ROWS_PER_PAGE

    def folder_of(self, feed: Feed) -> str:
        return f"{self.path}/{feed.name}" if self.folder_per_feed else self.path

    def address(self, feed: Feed) -> str:
        return self.root(feed).path

    def root(self, feed: Feed) -> Folder:
        return Folder(self.spark, self.folder_of(feed)).unmounted()

    def deliveries(self, feed: Feed, scratch: ScratchSpace | None = None) -> DataFrame:
        return list_deliveries(
            self.spark, self.root(feed) / "", scratch, self.files_per_page
        )

    def look_up_all(
        self, feed: Feed, files: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Run ``look_up`` for each distinct ``file_name`` in ``files``, paginating to handle any number of them."""
        pages = fetch_pages(files.select("file_name").distinct(), self.files_per_page)
        return combine_pages(
            (self.look_up(feed, page["file_name"].to_pylist()) for page in pages),
            scratch,
        )

    def look_up(self, feed: Feed, names: Sequence[str]) -> DataFrame:
        """Return the ``deliveries`` that currently exist for a page of file names, without listing the folder."""
        rows = (
            (name, *status)
            for name, status in zip(names, self.root(feed).statuses(names))
            if status
        )
        return create_local_df(
            self.spark, DELIVERIES, (dict(zip(DELIVERY_COLUMNS, row)) for row in rows)
        )

    def pages(self, feed: Feed, deliveries: DataFrame) -> Iterator[FeedScan]:
        """Scan ``deliveries`` page by page. A moved file is read from ``moved_to`` but keeps its original name.

        A file overwritten mid-read may yield a mix of both versions, so file statuses are rechecked after each page
        and an extra scan reports replaced files as unreadable. The next load picks up the new version.
        """
        root = self.root(feed)
        moved_to = "moved_to" if "moved_to" in deliveries.columns else "string(NULL)"
        is_special = f"{HAS_SPECIAL_NAME} OR {moved_to} IS NOT NULL AS is_odd"
        flagged_files = deliveries.selectExpr(
            *DELIVERY_COLUMNS, f"{moved_to} AS moved_to", is_special
        )
        with ExitStack() as exit_stack:

            def open_page(page: pa.Table) -> tuple[pa.Table, ScratchSpace, FeedScan]:
                scratch = exit_stack.enter_context(ScratchSpace(self.spark))
                return page, scratch, self._scan_page(root, feed, page, scratch)

            page_scans = map_with_prefetch(
                self.spark, open_page, fetch_pages(flagged_files, self.files_per_page)
            )
            with closing(page_scans):
                for page, scratch, scan in page_scans:
                    with scratch:
                        yield scan
                    if replaced := _reject_replaced_files(
                        root, page.filter(page["moved_to"].is_null()).to_pylist()
                    ):
                        yield FeedScan(
                            scan.lines.limit(0),
                            create_local_df(self.spark, feed.rejected, replaced),
                        )

    def _scan_page(
        self, root: Folder, feed: Feed, page: pa.Table, scratch: ScratchSpace
    ) -> FeedScan:
        regular = page.filter(pc.invert(page["is_odd"])).select(list(DELIVERY_COLUMNS))
        files = self.spark.createDataFrame(regular).selectExpr(
            "*", "string(NULL) AS reason"
        )
        num_tasks = (
            sum(regular["size_bytes"].to_pylist()) // TEXT_BYTES_PER_TASK
            + self.spark.sparkContext.defaultParallelism
        )
        text = read_text(root, regular["file_name"].to_pylist()).coalesce(num_tasks)
        if special := page.filter(page["is_odd"]).to_pylist():
            files, text = map(
                stack, zip((files, text), read_special_files(root, special, scratch))
            )
        return parse_feed_files(files, text, feed, scratch, self.arrival_column)


@dataclass(frozen=True)
class LandingTables(Landing):
    """Deliveries already split into lines by an upstream collector, with one ``Feed.lines`` table per feed."""

    inventory: DataFrame
    lines: Mapping[Feed, DataFrame]

    def address(self, feed: Feed) -> str:
        return feed.lines.name

    def deliveries(self, feed: Feed, scratch: ScratchSpace | None = None) -> DataFrame:
        return aggregate(
            self.lines[feed],
            ["file_name"],
            "bigint(NULL) AS size_bytes",
            "min(arrived_at) AS arrived_at",
        )

    def pages(self, feed: Feed, deliveries: DataFrame) -> Iterator[FeedScan]:
        lines = self.lines[feed].join(
            deliveries.select("file_name"), "file_name", "left_semi"
        )
        yield FeedScan(lines, create_empty_df(lines.sparkSession, feed.rejected.schema))


def _reject_replaced_files(root: Folder, deliveries: Sequence[dict]) -> list[dict]:
    """Return rejection records for files that were replaced or removed after being listed."""
    statuses = root.statuses([file["file_name"] for file in deliveries])
    return [
        {**file, "reason": "replaced while being read", "line_count": 0}
        for file, status in zip(deliveries, statuses)
        if not matches_listing(status, file["size_bytes"], file["arrived_at"])
    ]
