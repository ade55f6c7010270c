"""Command-line interface. Run ``python -m spendloom <command> ...`` or ``spark-submit spendloom/__main__.py``."""

from __future__ import annotations

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.audits.store import profile_tables
from spendloom.model import (
    DCM,
    DSP,
    FEEDS,
    REPORT,
    RULE_CHANGES,
    RULES,
    STORED_TABLES,
    Feed,
)
from spendloom.operators.browse import DateRange, Page, dashboard_view
from spendloom.operators.deliveries import BY_ARRIVAL, BY_NAME
from spendloom.operators.rule_edits import validate_rules
from spendloom.operators.rulebook import GREATEST_LABEL, STRATEGIES
from spendloom.operators.selection import arrived_after, names_in, names_matching
from spendloom.plans import (
    backfill,
    drain,
    incremental,
    ingest,
    maintenance,
    reporting,
    withdrawal,
)
from spendloom.plans.validation import FileCounts
from spendloom.queries.catalog import QUERIES, run_query
from spendloom.session import build_session
from spendloom.sources.database import Database
from spendloom.sources.exports import ExportReader
from spendloom.sources.landing import LandingFolder
from spendloom.sources.local_rows import create_empty_df
from spendloom.sources.paging import ROWS_PER_PAGE
from spendloom.sources.store import Store
from spendloom.streaming import files, monitors, tasks
from spendloom.streaming.batches import Run, keep_running, stream_table

MONITORS = {
    monitors.BRAND_SPEND.name: monitors.stream_brand_spend,
    monitors.ARRIVAL_WINDOWS.name: monitors.stream_arrival_windows,
    monitors.RESTATEMENT_ALERTS.name: monitors.stream_restatement_alerts,
    monitors.FEED_READINESS.name: monitors.stream_feed_readiness,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendloom", description="Load, label and report advertising delivery."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *paths: str, with_run_time: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="FOLDER")
        if "landing" in paths or "uploads" in paths:
            format_help = "a further spelling of dates, as a Spark pattern such as MM/dd/yyyy; can be repeated"
            subparser.add_argument(
                "--date-format",
                action="append",
                default=[],
                metavar="PATTERN",
                help=format_help,
            )
        if "landing" in paths:
            subparser.add_argument(
                "--files-per-page",
                type=int,
                default=ROWS_PER_PAGE,
                help="files opened at a time",
            )
        if with_run_time:
            subparser.add_argument(
                "--run-time",
                type=_parse_utc_time,
                default=datetime.now(timezone.utc),
                help="ISO 8601",
            )
        return subparser

    init_parser = add_command("init", _init, "store")
    init_parser.add_argument(
        "--import-from",
        metavar="SOURCE",
        help="an export folder or a JDBC URL with the six tables",
    )
    init_parser.add_argument(
        "--lenient",
        action="store_true",
        help="record broken constraints and import all rows anyway",
    )

    add_command("check", _check, "landing")

    load_parser = add_command("load", _load, "landing", "store", with_run_time=True)
    load_parser.add_argument(
        "feed", choices=["dcm", "dsp", "all"], help="'all' also updates the report"
    )
    load_filters = load_parser.add_mutually_exclusive_group()
    load_filters.add_argument("--provider", help="with 'dsp': load only this platform")
    load_filters.add_argument(
        "--pattern",
        help="with 'dcm' or 'dsp': load the files whose name matches this expression",
    )
    load_parser.add_argument(
        "--since",
        type=_parse_utc_time,
        help="read only files modified after this ISO 8601 time",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="let one bad file stop the load"
    )

    add_command("update", _update, "landing", "store", with_run_time=True)
    add_command("retry", _retry, "landing", "store", with_run_time=True)
    add_command("backfill", _backfill, "uploads", "store", with_run_time=True)
    drain_parser = add_command("drain", _drain, "landing", "store", with_run_time=True)

    withdraw_parser = add_command(
        "withdraw", _withdraw, "landing", "store", with_run_time=True
    )
    withdraw_filters = withdraw_parser.add_mutually_exclusive_group(required=True)
    withdraw_filters.add_argument(
        "--file",
        action="append",
        metavar="NAME",
        help="a loaded file's name; can be repeated",
    )
    withdraw_filters.add_argument(
        "--pattern", help="withdraw the loaded files whose name matches this expression"
    )
    withdraw_parser.add_argument(
        "--by-arrival",
        action="store_true",
        help="restore from the latest file, as 'watch' would",
    )

    report_parser = add_command("report", _report, "store", with_run_time=True)
    report_parser.add_argument(
        "--changed-days",
        action="store_true",
        help="only days loaded since; implies --prune",
    )
    report_parser.add_argument(
        "--prune", action="store_true", help="drop rows that the facts no longer give"
    )

    reset_parser = add_command("reset", _reset, "store", with_run_time=True)
    reset_parser.add_argument(
        "--strategy", choices=STRATEGIES, default=GREATEST_LABEL.name
    )

    add_command("repair", _repair, "store", with_run_time=True)
    add_command("status", _status, "store")
    show_parser = add_command("show", _show, "store")
    show_parser.add_argument("table", help="such as dcm_rejected or rule_log")
    show_parser.add_argument(
        "--where", default="true", metavar="CONDITION", help="a Spark SQL condition"
    )
    add_command("superseded", _superseded, "store").add_argument(
        "--grace-hours", type=float, default=24
    )

    rules_parser = add_command("rules", _rules, "store")
    rules_parser.add_argument(
        "--changes", metavar="FILE", help="JSON lines to apply first"
    )
    rules_parser.add_argument(
        "--check",
        action="store_true",
        help="apply nothing; print the problems of rules and changes",
    )

    export_parser = add_command("export", _export, "store", "out")
    view_parser = add_command("view", _view, "store")
    for date_range_parser in (export_parser, view_parser):
        date_range_parser.add_argument("--start", metavar="DAY")
        date_range_parser.add_argument("--end", metavar="DAY")
    view_parser.add_argument("--search", default="")
    view_parser.add_argument("--sort-by", default="date")
    view_parser.add_argument("--descending", action="store_true")
    view_parser.add_argument(
        "--page", type=lambda text: text if text == "last" else int(text), default=1
    )
    view_parser.add_argument("--page-size", type=int, default=10)

    add_command("send", _send, "queue").add_argument(
        "task", help="dcm, dsp, dsp.<provider> or report"
    )
    operate_parser = add_command(
        "operate", _operate, "queue", "landing", "store", "checkpoint"
    )
    watch_parser = add_command("watch", _watch, "landing", "store", "checkpoint")
    monitor_parser = add_command("monitor", _monitor, "lines", "store", "checkpoint")
    monitor_parser.add_argument("table", choices=MONITORS)
    for stream_parser in (operate_parser, watch_parser, monitor_parser):
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; by default, catch up and end",
        )
        stream_parser.add_argument(
            "--restarts",
            type=int,
            default=3,
            help="how often to resume after a failure",
        )
        stream_parser.add_argument(
            "--delay", type=float, default=30, help="seconds to wait before resuming"
        )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument(
        "--data",
        "--store",
        required=True,
        metavar="FOLDER",
        help="an export or a store",
    )
    query_parser.add_argument(
        "--out", metavar="FOLDER", help="write all rows as Parquet to this new folder"
    )
    for output_parser in (show_parser, query_parser, drain_parser, withdraw_parser):
        output_parser.add_argument(
            "--limit", type=int, default=1000, help="the most rows to print"
        )
    return parser


def _init(spark: SparkSession, options: Namespace) -> None:
    """Create any missing tables in the store."""
    store = Store(spark, options.store)
    store.create_tables()
    if location := options.import_from:
        source = (
            Database(spark, location)
            if location.startswith("jdbc:")
            else ExportReader(spark, location)
        )
        table_dfs = {table: source.read(table) for table in STORED_TABLES}
        maintenance.import_tables(store, table_dfs, strict=not options.lenient)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Print the files that a load would reject or that no worker reads, without loading anything."""
    _print_rows(
        ingest.find_landing_problems(_build_landing_folder(spark, options)).orderBy(
            "file_name", "reason"
        )
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Validate, label and upsert delivered CSV files, and print how many were loaded and rejected."""
    landing = _build_landing_folder(spark, options)
    store = Store(spark, options.store)
    run_time = options.run_time
    feeds = [feed for feed in FEEDS if options.feed in (feed.name, "all")]
    if (options.pattern and len(feeds) > 1) or (options.provider and feeds != [DSP]):
        raise SystemExit(
            "--provider needs the feed 'dsp', and --pattern needs 'dcm' or 'dsp'"
        )

    def build_load(feed: Feed) -> ingest.Load:
        if options.pattern:
            return ingest.Load(feed, names_matching(options.pattern), run_time)
        if options.provider:
            return ingest.provider_load(options.provider, run_time)
        return (
            ingest.ad_server_load(run_time)
            if feed is DCM
            else ingest.all_providers_load(landing, run_time)
        )

    loads = list(map(build_load, feeds))
    if options.since:
        loads = [
            load._replace(selection=arrived_after(options.since, load.selection))
            for load in loads
        ]
    counts = ingest.run_loads(landing, store, loads, strict=options.strict)
    if options.feed == "all":
        reporting.refresh_changed_dates(store, run_time)
    _print_counts(counts)


def _update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new and replaced files, and refresh the report for the affected dates."""
    landing = _build_landing_folder(spark, options)
    store = Store(spark, options.store)
    _print_counts(
        incremental.ingest_incremental(landing, store, options.run_time).files
    )


def _retry(spark: SparkSession, options: Namespace) -> None:
    """Validate only the rejected files again, usually with --date-format, and load those that are now sound."""
    landing = _build_landing_folder(spark, options)
    store = Store(spark, options.store)
    _print_counts(incremental.retry_rejected(landing, store, options.run_time).files)


def _drain(spark: SparkSession, options: Namespace) -> None:
    """Load a bucket's files, archive the loaded ones, and print each file's outcome unless it is 'old'."""
    store = Store(spark, options.store)
    outcomes = drain.drain_bucket(
        options.landing,
        store,
        options.run_time,
        options.date_format,
        options.files_per_page,
    )
    reporting.refresh_changed_dates(store, options.run_time)
    _print_rows(outcomes.filter("outcome != 'old'").orderBy("file_name"), options.limit)


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back loaded files from the tables and the report, and print the restored or deleted keys."""
    landing = _build_landing_folder(spark, options)
    store = Store(spark, options.store)
    selection = (
        names_in(*options.file) if options.file else names_matching(options.pattern)
    )
    precedence = BY_ARRIVAL if options.by_arrival else BY_NAME
    _print_rows(
        withdrawal.withdraw_deliveries(
            landing, store, options.run_time, selection, precedence
        ),
        options.limit,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of manually prepared CSV files and record each outcome in the upload_receipts table."""
    store = Store(spark, options.store)
    _print_counts(
        backfill.backfill_uploads(
            options.uploads, store, options.run_time, options.date_format
        )
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Recompute the report from the classified tables."""
    store = Store(spark, options.store)
    if options.changed_days:
        reporting.refresh_report(store, options.run_time)
    else:
        reporting.generate_report(store, options.run_time, prune=options.prune)


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Reclassify all facts with the current rules and rebuild the report."""
    reporting.reclassify_all(
        Store(spark, options.store), options.run_time, STRATEGIES[options.strategy]
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the classified tables with the raw tables and drop superseded classifications."""
    for feed in FEEDS:
        maintenance.reconcile_classified(
            Store(spark, options.store), feed, options.run_time
        )


def _status(spark: SparkSession, options: Namespace) -> None:
    """Print each table's row count, date coverage and last update time."""
    _print_rows(profile_tables(Store(spark, options.store)))


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print the rows of any stored table."""
    _print_rows(
        Store(spark, options.store).read_named(options.table).filter(options.where),
        options.limit,
    )


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the data folders that no table has referenced within the grace period."""
    for folder in Store(spark, options.store).superseded_folders(
        timedelta(hours=options.grace_hours)
    ):
        print(folder)


def _rules(spark: SparkSession, options: Namespace) -> None:
    """Print the labelling rules in order of priority."""
    store = Store(spark, options.store)
    changes = create_empty_df(spark, RULE_CHANGES.schema)
    if options.changes:
        changes = spark.read.json(options.changes, RULE_CHANGES.schema, mode="FAILFAST")
    if options.check:
        _print_rows(validate_rules(store.read(RULES), changes, posix_classes=True))
        return
    if options.changes:
        maintenance.change_rules(store, changes)
    _print_rows(store.read(RULES).orderBy("id"))


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the report as JSON files, or to a database table of the same name if --out is a JDBC URL."""
    store = Store(spark, options.store)
    date_range = DateRange.parse(options.start, options.end)
    if options.out.startswith("jdbc:"):
        Database(spark, options.out).replace(
            REPORT, store.read_between(REPORT, date_range.start, date_range.end)
        )
    else:
        reporting.export_report(store, options.out, date_range)


def _view(spark: SparkSession, options: Namespace) -> None:
    """Print one page of the report."""
    page = Page(options.sort_by, options.descending, options.page, options.page_size)
    store = Store(spark, options.store)
    date_range = DateRange.parse(options.start, options.end)
    report = store.read_between(REPORT, date_range.start, date_range.end)
    _print_rows(
        dashboard_view(
            report, date_range, options.search, page, store.last_update(REPORT)
        ).orderBy("row_no")
    )


def _send(spark: SparkSession, options: Namespace) -> None:
    """Queue a task for the worker."""
    tasks.send_task(spark, options.queue, options.task, datetime.now(timezone.utc))


def _operate(spark: SparkSession, options: Namespace) -> None:
    """Run the worker that consumes tasks from the queue."""
    landing = _build_landing_folder(spark, options)
    store = Store(spark, options.store)
    _run_stream(partial(tasks.operate, options.queue, landing, store), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Update the tables and report as files are added or replaced in the landing folder."""
    _run_stream(
        partial(
            files.watch,
            _build_landing_folder(spark, options),
            Store(spark, options.store),
        ),
        options,
    )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Update a monitoring table as Parquet files of delivered lines arrive in the dcm and dsp subfolders."""
    streams = {
        feed: stream_table(spark, f"{options.lines}/{feed.name}", feed.lines)
        for feed in FEEDS
    }
    _run_stream(
        partial(MONITORS[options.table], streams, Store(spark, options.store)), options
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on an export or a store."""
    result = run_query(spark, options.data, options.name)
    if options.out:
        result.write.parquet(options.out)
    else:
        _print_rows(result, options.limit)


def _build_landing_folder(spark: SparkSession, options: Namespace) -> LandingFolder:
    formats = options.date_format
    page_size = options.files_per_page
    return LandingFolder(
        spark, options.landing, date_formats=formats, files_per_page=page_size
    )


def _run_stream(job: Callable[[Run], StreamingQuery], options: Namespace) -> None:
    keep_running(
        partial(job, Run(options.checkpoint, options.every)),
        options.restarts,
        options.delay,
    )


def _print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print rows as JSON lines and warn if ``limit`` truncates them. With no limit, fetch one partition at a time."""
    json_df = df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    for index, (line,) in enumerate(
        json_df.toLocalIterator() if limit is None else json_df.take(limit + 1)
    ):
        if index == limit:
            print(
                f"there are more than {limit} rows; raise --limit to see them",
                file=sys.stderr,
            )
        else:
            print(line)


def _print_counts(counts: FileCounts | backfill.BackfillCounts) -> None:
    """Print a load's file counts, and exit with an error if files were rejected and none were loaded."""
    print(json.dumps(counts._asdict()))
    if counts.rejected and not counts.loaded:
        raise SystemExit("every file was rejected")


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
