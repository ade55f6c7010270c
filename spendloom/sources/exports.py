"""Read-only query input: either a folder with one ``<name>.parquet`` per table, or a store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendloom.model import FEEDS, LANDING_FILES, STORED_TABLES, Table
from spendloom.operators.relational import union_feeds
from spendloom.operators.upsert import last_update, updated_since
from spendloom.sources.filesystem import Folder, escape_glob
from spendloom.sources.landing import LandingTables
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Store


@dataclass(frozen=True)
class ExportReader:
    """Reads the tables at ``path`` with their declared schemas. A store is read in its current state."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        if not self._store:
            return self.spark.read.schema(table.schema).parquet(
                escape_glob(f"{self.path}/{table.name}.parquet")
            )
        if table not in STORED_TABLES:
            raise ValueError(
                f"a store does not keep {table.name}; this query needs an export"
            )
        return self._store.read(table)

    def read_covering(
        self, table: Table, start: date | None, end: date | None
    ) -> DataFrame:
        """Read at least the rows in an inclusive date range. A store prunes partitions; an export is read in full."""
        return (
            self._store.read_between(table, start, end)
            if self._store
            else self.read(table)
        )

    def read_updated_since(self, table: Table, since: datetime | None) -> DataFrame:
        if self._store:
            return self._store.read_updated_since(table, since)
        return updated_since(self.read(table), since)

    def last_update(self, table: Table) -> datetime | None:
        """Return the table's last update time, from write metadata for a store or by scanning an export."""
        return (
            self._store.last_update(table)
            if self._store
            else last_update(self.read(table))
        )

    def raw_facts(self) -> DataFrame:
        """Union both raw tables, adding a ``feed`` column."""
        return union_feeds(lambda feed: self.read(feed.raw))

    def classified_facts(self) -> DataFrame:
        """Union both classified tables, adding a ``feed`` column."""
        return union_feeds(lambda feed: self.read(feed.classified))

    def landing(self) -> LandingTables:
        return LandingTables(
            self.read(LANDING_FILES), {feed: self.read(feed.lines) for feed in FEEDS}
        )

    def trial_store(self, tables: tuple[Table, ...] = STORED_TABLES) -> Store:
        """Create a store in scratch space, seeded with ``tables``, for a dry run of a job."""
        folder = Folder(self.spark, self.path)
        store = Store(self.spark, ScratchSpace(self.spark).new_path("store"))
        store.attach(
            {table: self._store or folder / f"{table.name}.parquet" for table in tables}
        )
        return store

    @cached_property
    def _store(self) -> Store | None:
        store = Store(self.spark, self.path)
        return store if store.table_names() else None
