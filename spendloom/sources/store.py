"""Table storage: immutable Parquet folders, plus a small pointer file that lists the current ones.

    <root>/<table>/<write id>/day=2026-03-01/part-....parquet
    <root>/_current/<table>.json

Overwriting a Parquet folder in place can lose data if the job fails midway. A job therefore writes the changed
partitions to a new folder, then commits by replacing the table's pointer. Each table supports one writer at a time,
and a job aborts if another has changed the pointer. Commits are sequential, not atomic across tables, so every job is
designed so that a rerun completes a partial commit.

Each write observes the maximum id and update time of its rows and records them in the pointer, so allocating ids and
checking a table's freshness require no scan.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.sql import from_micros, comma_join, literal, to_micros
from spendloom.functions.times import is_in_dates
from spendloom.model import STORED_TABLES, Table
from spendloom.operators.constraints import conform_to_schema
from spendloom.operators.relational import stack
from spendloom.operators.upsert import last_update, updated_since
from spendloom.session import map_concurrently
from spendloom.sources.filesystem import Folder, escape_glob, multi_path_reader
from spendloom.sources.local_rows import create_empty_df
from spendloom.sources.scratch import DENSE_PARQUET

MAX_APPENDED_FOLDERS = 30
FULL_FILE_BYTES = 2**23
MAX_UNCOMPACTED_FILES = 4


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table after this job read it. Nothing was committed, so it is safe to retry."""


class TablePointer(NamedTuple):
    """A table's current metadata. ``folders`` maps each written day to its folder, or None if the partition is empty.

    ``updated`` holds each folder's upper bound on ``updated_at``, in microseconds, and whether that bound is known to
    be exact. ``last_id`` is the high-water mark of the table's ids, if known.
    """

    schema: str
    folders: Mapping[str, str | None] = {}
    attached: str | None = None
    notes: Mapping[str, Any] = {}
    updated: Mapping[str, tuple[int, bool]] = {}
    last_id: int | None = None

    def overlaid(self, new_entry: TablePointer) -> TablePointer:
        """Return this pointer merged with the folders that a write added or replaced."""
        retained_bounds = {
            day: bound
            for day, bound in self.updated.items()
            if day not in new_entry.folders
        }
        last_id = (
            None
            if None in (self.last_id, new_entry.last_id)
            else max(self.last_id, new_entry.last_id)
        )
        folders = {**self.folders, **new_entry.folders}
        return TablePointer(
            new_entry.schema,
            folders,
            self.attached,
            {},
            {**retained_bounds, **new_entry.updated},
            last_id,
        )


class Rewrite(NamedTuple):
    """An overwrite of a table, or only its ``dates``, with a DataFrame or a transformation of the stored rows."""

    table: Table
    change: DataFrame | Callable[[DataFrame], DataFrame]
    dates: Collection[date] | None = None


class Patch(NamedTuple):
    """A selective overwrite: ``rows`` replace the stored rows on ``dates`` that match the ``replaces`` predicate.

    Other rows in those partitions are copied to new files without a shuffle. Only small files are compacted, together
    with ``rows`` unless ``in_day_order`` is set. A patch with ``is_large`` set produces full-size files on its own, so
    a partition's existing files are compacted only when there are more than ``MAX_UNCOMPACTED_FILES``.
    """

    table: Table
    rows: DataFrame
    dates: Collection[date]
    replaces: Column
    in_day_order: bool = False
    is_large: bool = False


class Append(NamedTuple):
    """An append to an unpartitioned table such as a log. Folders are compacted at ``MAX_APPENDED_FOLDERS``."""

    table: Table
    rows: DataFrame


def full_rewrite(table: Table, rows: DataFrame) -> Rewrite:
    """Build a change that overwrites the entire table with ``rows``."""
    return Rewrite(table, rows)


class Store:
    """Reads and writes the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._pointers = Folder(spark, self.root / "_current")
        self._staged: dict[str, dict[str, TablePointer]] | None = None
        self._seen: dict[str, str | None] = {}
        self._switched_last: set[str] = set()
        # Folders are immutable, so repeated reads of the same partitions can reuse one file listing.
        self._parquet = lru_cache(maxsize=8)(self._read_parquet)

    def table_names(self) -> list[str]:
        return sorted(self._entries())

    def create_tables(self, tables: Iterable[Table] = STORED_TABLES) -> None:
        """Create missing tables as empty. Existing tables must match their declared schema, ignoring metadata columns."""
        with self.staging() as txn:
            for table in tables:
                if (entry := txn._pointer(table.pointer).get(table.name)) is None:
                    txn._stage(table, txn._entry(table))
                elif not (
                    entry.schema.startswith(table.schema)
                    and table.as_stored.schema.startswith(entry.schema)
                ):
                    raise ValueError(
                        f"{table.name} exists with another schema: {entry.schema}"
                    )

    def attach(self, sources: Mapping[Table, str | Store]) -> None:
        """Back empty tables with external Parquet data or another store, used for every day not overwritten since."""
        with self.staging() as txn:
            for table, source in sources.items():
                if (entry := txn._entry(table)).folders or entry.attached:
                    raise ValueError(f"{table.name} already has contents")
                if isinstance(source, Store):
                    entry = source._entry(table)
                    folders = {
                        day: folder and source._path(folder)
                        for day, folder in entry.folders.items()
                    }
                    txn._stage(table, entry._replace(folders=folders))
                else:
                    txn._stage(table, entry._replace(attached=source, last_id=None))

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``dates``. A table with no data returns an empty DataFrame."""
        if dates is not None:
            return self._read_dates(table, dates)
        entry = self._entry(table)
        return self._scan(table.schema, entry, entry.folders)

    def may_have_rows(self, table: Table, dates: Collection[date]) -> bool:
        """Return False if the table is known to be empty on ``dates``, without opening any data files."""
        entry = self._entry(table)
        return any(entry.folders.get(day.isoformat(), entry.attached) for day in dates)

    def read_named(self, name: str) -> DataFrame:
        """Read a table by name, using the schema it was written with."""
        entries = self._entries()
        if name not in entries:
            raise ValueError(f"the store has no table {name!r}, only {sorted(entries)}")
        return self._scan(entries[name].schema, entries[name], entries[name].folders)

    def read_between(
        self, table: Table, start: date | None, end: date | None
    ) -> DataFrame:
        """Read the rows in an inclusive date range. Either bound may be None to leave it unbounded."""
        entry, start, end = self._entry(table), start or date.min, end or date.max
        days = [
            day for day in entry.folders if start.isoformat() <= day <= end.isoformat()
        ]
        return self._scan(table.schema, entry, days).filter(
            f"date >= {literal(start)} AND date <= {literal(end)}"
        )

    def read_updated_since(self, table: Table, watermark: datetime | None) -> DataFrame:
        """Read the rows updated after ``watermark``, pruning partitions whose write metrics rule out such rows."""
        entry = self._entry(table)
        pruned_days = {
            day
            for day, (bound, _) in entry.updated.items()
            if watermark and bound <= to_micros(watermark)
        }
        return updated_since(
            self._scan(table.schema, entry, entry.folders.keys() - pruned_days),
            watermark,
        )

    def last_update(self, table: Table) -> datetime | None:
        """Return the maximum ``updated_at``. Files are scanned only if attached or if the latest row was removed."""
        exact_bounds = (
            bound for bound, is_exact in self._entry(table).updated.values() if is_exact
        )
        known_max = from_micros(max(exact_bounds, default=None))
        return last_update(self.read_updated_since(table, known_max)) or known_max

    def last_id(self, table: Table) -> int:
        """Return the non-negative high-water mark of the table's ids, scanning once if none is recorded."""
        with self.staging() as txn:
            if (entry := txn._entry(table)).last_id is None:
                entry = entry._replace(
                    last_id=txn.read(table)
                    .selectExpr("greatest(max(id), 0)")
                    .first()[0]
                )
                txn._stage(table, entry)
        return entry.last_id

    def write(self, *changes: Rewrite | Patch | Append) -> None:
        """Stage changes to distinct tables concurrently; once all succeed, commit them in the given order."""
        with self.staging() as txn:
            for change, entry in zip(
                changes, map_concurrently(self.spark, txn._write_aside, changes)
            ):
                txn._stage(change.table, entry)

    @contextmanager
    def staging(self) -> Iterator[Store]:
        """Yield a transactional view that reads its own writes and commits them in order only if the block succeeds."""
        if self._staged is not None:
            yield self
            return
        txn = copy.copy(self)
        txn._staged, txn._seen, txn._switched_last = {}, {}, set()
        yield txn
        if conflicts := [
            pointer
            for pointer in txn._staged
            if txn._switched(pointer) != self._switched(pointer)
        ]:
            raise ConcurrentWriteError(
                f"another job has written {', '.join(conflicts)} meanwhile; run this one again"
            )
        for pointer in sorted(
            txn._staged, key=lambda pointer: pointer in txn._switched_last
        ):
            entries = {
                name: entry._asdict() for name, entry in txn._pointer(pointer).items()
            }
            self._pointers.replace_text(
                f"{pointer}.json", json.dumps(entries, indent=1, sort_keys=True)
            )

    def write_ids(self, table: Table) -> dict[str, str]:
        """Map each written day, in ISO format, to a version token that changes when the partition is overwritten."""
        return {
            day: folder.split("/")[-2] if folder else ""
            for day, folder in self._entry(table).folders.items()
        }

    def notes(self, table: Table) -> Mapping[str, Any]:
        """Return the custom metadata recorded by the table's last writer."""
        return self._entry(table).notes

    def annotate(self, table: Table, **notes: Any) -> None:
        """Store small JSON values as table metadata until the next write."""
        with self.staging() as txn:
            txn._stage(table, txn._entry(table)._replace(notes=notes))

    def superseded_folders(self, grace: timedelta = timedelta(days=1)) -> list[str]:
        """List data folders replaced more than ``grace`` ago. The grace period must exceed any job's run time."""
        cutoff = datetime.now(timezone.utc) - grace
        idle_tables = self._entries(cutoff)
        superseded = []
        for name, entry in self._entries().items():
            old_writes = set(self.root.matching(f"{name}/*", cutoff))
            active_folders = set(entry.folders.values())
            for write_folder in sorted(old_writes):
                for partition in self.root.matching(f"{write_folder}/day=*") or [
                    write_folder
                ]:
                    current_write = (
                        entry.folders.get(partition.rpartition("=")[2]) or ""
                    ).rpartition("/")[0]
                    if partition not in active_folders and (
                        name in idle_tables or current_write in old_writes
                    ):
                        superseded.append(self.root / partition)
        return superseded

    def _switched(self, pointer: str) -> str | None:
        """Return the text of a committed pointer file. A staging view caches it to provide repeatable reads."""
        if self._staged is None:
            return self._pointers.read_text(f"{pointer}.json")
        if pointer not in self._seen:
            self._seen.setdefault(pointer, self._pointers.read_text(f"{pointer}.json"))
        return self._seen[pointer]

    def _pointer(self, pointer: str) -> dict[str, TablePointer]:
        committed = json.loads(self._switched(pointer) or "{}")
        return {name: TablePointer(**entry) for name, entry in committed.items()} | (
            self._staged or {}
        ).get(pointer, {})

    def _entries(
        self, committed_before: datetime | None = None
    ) -> dict[str, TablePointer]:
        pointers = (
            file.removesuffix(".json")
            for file in self._pointers.matching("*.json", committed_before)
        )
        return {
            name: entry
            for pointer in pointers
            for name, entry in self._pointer(pointer).items()
        }

    def _entry(self, table: Table) -> TablePointer:
        return self._pointer(table.pointer).get(
            table.name, TablePointer(table.as_stored.schema)
        )

    def _stage(self, table: Table, entry: TablePointer) -> None:
        self._staged.setdefault(table.pointer, {})[table.name] = entry
        if table.records_work:
            self._switched_last.add(table.pointer)

    def _path(self, folder: str) -> str:
        """Resolve a folder relative to the root. Folders from another store are already absolute URIs."""
        return folder if ":" in folder else self.root / folder

    def _read_parquet(self, schema: str, *paths: str) -> DataFrame:
        return (
            multi_path_reader(self.spark)
            .schema(schema)
            .parquet(*map(escape_glob, paths))
        )

    def _read_dates(
        self, table: Table, dates: Collection[date], file_filter: str = "true"
    ) -> DataFrame:
        entry = self._entry(table)
        days = set(map(date.isoformat, dates))
        pruned_entry = (
            entry._replace(attached=None) if days <= entry.folders.keys() else entry
        )
        return self._scan(table.schema, pruned_entry, days, file_filter).filter(
            is_in_dates(dates)
        )

    def _scan(
        self,
        schema: str,
        entry: TablePointer,
        days: Iterable[str],
        file_filter: str = "true",
    ) -> DataFrame:
        """Scan the partitions for ``days`` and any attached data, filtering files with a ``_metadata`` predicate."""
        paths = [
            self._path(folder)
            for day in sorted(days)
            if (folder := entry.folders.get(day))
        ]
        dfs = [self._parquet(schema, *paths).filter(file_filter)] if paths else []
        if entry.attached:
            is_overwritten = is_in_dates(map(date.fromisoformat, entry.folders))
            dfs.append(
                self._parquet(schema, entry.attached).filter(
                    f"{file_filter} AND NOT {is_overwritten}"
                )
            )
        return stack(dfs) if dfs else create_empty_df(self.spark, schema)

    def _write_aside(self, change: Rewrite | Patch | Append) -> TablePointer:
        table = change.table.as_stored
        entry = self._entry(table)
        if isinstance(change, Append):
            if entry.attached or len(entry.folders) >= MAX_APPENDED_FOLDERS:
                return self._write_folder(
                    table, stack([self.read(table), change.rows]).hint("rebalance")
                )
            return entry.overlaid(self._write_folder(table, change.rows))
        _, rows, dates = change[:3]
        if dates is not None and not dates:
            return entry
        if isinstance(change, Patch):
            should_compact = self._files_to_gather(change)
            to_compact_df, passthrough_df = (
                self._read_dates(table, dates, file_filter).filter(~change.replaces)
                for file_filter in (should_compact, f"NOT {should_compact}")
            )
            if change.in_day_order:
                new_entry = self._write_folder(
                    table,
                    to_compact_df,
                    in_full_files=conform_to_schema(rows, table).union(passthrough_df),
                )
            else:
                new_entry = self._write_folder(
                    table,
                    conform_to_schema(rows, table).union(to_compact_df),
                    in_full_files=passthrough_df,
                )
        else:
            new_entry = self._write_folder(
                table,
                rows if isinstance(rows, DataFrame) else rows(self.read(table, dates)),
            )
        if dates is None:
            return new_entry
        replaced_days = dict.fromkeys(map(date.isoformat, dates))
        if unexpected_days := sorted(new_entry.folders.keys() - replaced_days.keys()):
            raise ValueError(
                f"a change to {table.name} gave rows outside its dates, on {unexpected_days}"
            )
        return entry.overlaid(
            new_entry._replace(folders={**replaced_days, **new_entry.folders})
        )

    def _files_to_gather(self, patch: Patch) -> str:
        """Build a SQL predicate on ``_metadata`` that selects the files to compact."""
        table = patch.table.as_stored
        predicates = [f"_metadata.file_size < {FULL_FILE_BYTES}"]
        if patch.is_large:
            entry = self._entry(table)._replace(attached=None)
            files = self._scan(
                table.schema, entry, map(date.isoformat, patch.dates)
            ).inputFiles()
            file_counts = Counter(file.split("/")[-2] for file in files)
            if skipped_folders := [
                literal(folder)
                for folder, count in file_counts.items()
                if count <= MAX_UNCOMPACTED_FILES
            ]:
                folder_expr = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
                predicates.append(
                    f"{folder_expr} NOT IN ({comma_join(*skipped_folders)})"
                )
        return f"({' AND '.join(predicates)})"

    def _write_folder(
        self, table: Table, rows: DataFrame, in_full_files: DataFrame | None = None
    ) -> TablePointer:
        """Write rows to a new folder and return a pointer that covers only this write."""
        write_id = uuid.uuid4().hex
        observation = Observation()
        folder = f"{table.name}/{write_id}"
        rows = conform_to_schema(rows, table)
        if table.is_dated:
            # Rebalancing splits large partitions across tasks and coalesces small ones into full-size files.
            clustered_df = stack(
                filter(None, [rows.hint("rebalance", "date"), in_full_files])
            )
            observed_df = clustered_df.observe(
                observation, *_build_write_metrics(table, "date")
            )
            writer = observed_df.selectExpr("*", "date AS day").write.options(
                **DENSE_PARQUET
            )
            writer.partitionBy("day").parquet(self.root / folder)
            folders = {
                partition.rpartition("=")[2]: partition
                for partition in self.root.matching(f"{folder}/day=*")
            }
        else:
            rows.observe(
                observation, *_build_write_metrics(table, literal(write_id))
            ).write.parquet(self.root / folder)
            folders = {write_id: folder}
        metrics = observation.get
        bounds = {
            day: (
                metrics["latest"],
                metrics["all_at_once"] or day == metrics["latest_in"],
            )
            for day in folders
        }
        return TablePointer(
            table.schema,
            folders,
            updated={} if metrics["latest"] is None else bounds,
            last_id=metrics["last_id"],
        )


def _build_write_metrics(table: Table, folder_key: str) -> list[Column]:
    """Build the metrics to observe during a write. Only min/max aggregates are used, as task retries cannot alter them."""
    micros_expr = (
        "unix_micros(updated_at)" if "updated_at" in table.columns else "bigint(NULL)"
    )
    metrics = {
        "last_id": "greatest(max(id), 0)" if "id" in table.columns else "bigint(NULL)",
        "latest": f"max({micros_expr})",
        "latest_in": f"string(max_by({folder_key}, {micros_expr}))",
        "all_at_once": f"min({micros_expr}) = max({micros_expr}) AND min({micros_expr} IS NOT NULL)",
    }
    return [F.expr(metric).alias(name) for name, metric in metrics.items()]
