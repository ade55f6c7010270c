"""Monitoring tables maintained from streams of delivered lines, one stream per feed with the ``Feed.lines`` schema.

Lines are validated individually without waiting for the whole file, so the tables reflect all deliveries, loaded or not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.times import days_late, to_utc_date
from spendloom.model import DCM, DSP, LABEL_COLUMNS, REPORT_JOIN_KEY, RULES, Feed, Table
from spendloom.operators.deliveries import get_latest_per_key
from spendloom.operators.labels import label_facts
from spendloom.operators.lines import type_lines, valid_lines
from spendloom.operators.relational import (
    aggregate,
    collect_distinct_dates,
    union_feeds,
    stack,
    sum_exprs,
)
from spendloom.operators.rulebook import Rulebook
from spendloom.plans.writes import plan_date_overwrite, plan_upsert
from spendloom.sources.local_rows import create_empty_df
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Rewrite, Store, full_rewrite
from spendloom.streaming.batches import Run, start, start_merging

_LINE_ORDER = ("arrived_at", "file_name", "line_no")
_LINE_COUNTS = {
    "line_count": "bigint",
    "invalid_lines": "bigint",
    "late_lines": "bigint",
}
_WINDOW = {
    "date": "date",
    "feed": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
}
_FIRST_SEEN_COLUMNS = ("ad_first_seen", "dsp_first_seen")

LATEST_PLATFORM_LINES = Table(
    "dsp_latest_lines", {**DSP.lines.columns, **DSP.cells}, DSP.key
)
BRAND_SPEND = Table(
    "brand_spend",
    {
        "date": "date",
        "brand": "string",
        "dsp": "string",
        "key_count": "bigint",
        **DSP.metrics,
    },
    key=("date", "brand", "dsp"),
)
FILE_ARRIVALS = Table(
    "file_arrivals",
    {**_WINDOW, "file_name": "string", "batch_id": "bigint", **_LINE_COUNTS},
    key=(*_WINDOW, "file_name", "batch_id"),
)
ARRIVAL_WINDOWS = Table(
    "arrival_windows",
    {**_WINDOW, "file_count": "bigint", **_LINE_COUNTS},
    tuple(_WINDOW),
)
RESTATEMENT_ALERTS = Table(
    "restatement_alerts",
    {
        "file_name": "string",
        **DSP.dimensions,
        "new_cost": "double",
        "stored_cost": "double",
        "arrived_at": "timestamp",
    },
    key=("file_name", *DSP.key, "new_cost"),
)
FEED_READINESS = Table(
    "feed_readiness",
    {
        "date": "date",
        **LABEL_COLUMNS,
        **dict.fromkeys([*_FIRST_SEEN_COLUMNS, "ready_at"], "timestamp"),
        "status": "string",
    },
    key=REPORT_JOIN_KEY,
    optional=(*_FIRST_SEEN_COLUMNS, "ready_at"),
)


def stream_brand_spend(
    lines: Mapping[Feed, DataFrame], store: Store, run: Run
) -> StreamingQuery:
    """Maintain ``BRAND_SPEND`` from the latest line per key, so a restatement replaces the earlier values."""

    def merge_batch(batch_df: DataFrame, txn: Store, scratch: ScratchSpace) -> None:
        incoming_df = scratch.materialize(
            get_latest_per_key(batch_df, DSP, _LINE_ORDER)
        )
        dates = collect_distinct_dates(incoming_df)
        txn.write(
            Rewrite(
                LATEST_PLATFORM_LINES,
                lambda stored_df: get_latest_per_key(
                    stack([stored_df, incoming_df]), DSP, _LINE_ORDER
                ),
                dates,
            )
        )
        latest_df = txn.read(LATEST_PLATFORM_LINES, dates)
        labelled_df = label_facts(latest_df, Rulebook.load(txn.read(RULES), scratch))
        totals_df = aggregate(
            labelled_df,
            BRAND_SPEND.key,
            "count(*) AS key_count",
            *sum_exprs(DSP.metrics),
        )
        txn.write(plan_date_overwrite(BRAND_SPEND, totals_df, dates))

    return start_merging(valid_lines(lines[DSP], DSP), store, run, merge_batch)


def stream_arrival_windows(
    lines: Mapping[Feed, DataFrame],
    store: Store,
    run: Run,
    length: str = "24 hours",
    slide: str = "6 hours",
    late_after_days: int = 14,
) -> StreamingQuery:
    """Maintain ``ARRIVAL_WINDOWS``: counts of files and of total, invalid and late lines per sliding arrival window.

    The query is stateless. Each micro-batch upserts its counts per window and file into ``FILE_ARRIVALS``, partitioned
    by the window's start ``date``, and re-aggregates those dates. A replayed batch overwrites its own counts. A new
    checkpoint reprocesses all lines, so it resets both tables.
    """

    def flag_lines(feed: Feed) -> DataFrame:
        return type_lines(lines[feed], feed).selectExpr(
            "file_name",
            "arrived_at",
            "problem IS NOT NULL AS is_invalid",
            f"problem IS NULL AND {days_late('arrived_at')} > {late_after_days} AS is_late",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_file_df = aggregate(
            batch_df.selectExpr(
                "*", f"window(arrived_at, '{length}', '{slide}') AS span"
            ),
            ["feed", "span", "file_name"],
            "count(*) AS line_count",
            "count_if(is_invalid) AS invalid_lines",
            "count_if(is_late) AS late_lines",
        )
        window_exprs = (
            f"{to_utc_date('span.start')} AS date",
            "span.start AS window_start",
            "span.end AS window_end",
        )
        with ScratchSpace(store.spark) as scratch, store.staging() as txn:
            if batch_id == 0:
                txn.write(
                    *(
                        full_rewrite(t, create_empty_df(store.spark, t.schema))
                        for t in (FILE_ARRIVALS, ARRIVAL_WINDOWS)
                    )
                )
            counts_df = scratch.materialize(
                per_file_df.selectExpr(
                    "* EXCEPT (span)", *window_exprs, f"{batch_id}L AS batch_id"
                )
            )
            dates = collect_distinct_dates(counts_df)
            txn.write(plan_upsert(FILE_ARRIVALS, counts_df, dates))
            agg_exprs = (
                "count(DISTINCT file_name) AS file_count",
                *sum_exprs(_LINE_COUNTS),
            )
            windows_df = aggregate(txn.read(FILE_ARRIVALS, dates), _WINDOW, *agg_exprs)
            txn.write(plan_date_overwrite(ARRIVAL_WINDOWS, windows_df, dates))

    return start(union_feeds(flag_lines), run, process_batch)


def stream_restatement_alerts(
    lines: Mapping[Feed, DataFrame],
    store: Store,
    run: Run,
    min_amount: float = 1.0,
    min_share: float = 0.1,
) -> StreamingQuery:
    """Add a row to ``RESTATEMENT_ALERTS`` when a line changes a stored cost by more than both thresholds.

    Alerts are upserted by key, so duplicate lines and replayed batches do not create duplicate alerts.
    """

    def merge_batch(batch_df: DataFrame, txn: Store, scratch: ScratchSpace) -> None:
        costs_df = batch_df.withColumnRenamed("cost", "new_cost")
        incoming_df = scratch.materialize(
            aggregate(costs_df, RESTATEMENT_ALERTS.key, "min(arrived_at) AS arrived_at")
        )
        dates = collect_distinct_dates(incoming_df)
        stored_df = aggregate(
            txn.read(DSP.raw, dates),
            DSP.key,
            "max(struct(updated_at, cost)).cost AS stored_cost",
        )
        alerts_df = incoming_df.join(stored_df, list(DSP.key)).filter(
            f"abs(new_cost - stored_cost) > greatest({min_amount}D, {min_share}D * abs(stored_cost))"
        )
        update_exprs = {"arrived_at": "least(old.arrived_at, new.arrived_at)"}
        txn.write(plan_upsert(RESTATEMENT_ALERTS, alerts_df, dates, update_exprs))

    return start_merging(valid_lines(lines[DSP], DSP), store, run, merge_batch)


def stream_feed_readiness(
    lines: Mapping[Feed, DataFrame], store: Store, run: Run
) -> StreamingQuery:
    """Maintain ``FEED_READINESS``: for each date and label set, when both feeds became available or which is pending."""

    def merge_batch(batch_df: DataFrame, txn: Store, scratch: ScratchSpace) -> None:
        keys_df = scratch.materialize(
            aggregate(batch_df, ["feed", *DCM.key], "min(arrived_at) AS arrived_at")
        )
        arrivals_df = label_facts(
            keys_df, Rulebook.load(txn.read(RULES), scratch), scratch=scratch
        ).selectExpr(
            *REPORT_JOIN_KEY,
            f"IF(feed = '{DCM.name}', arrived_at, NULL) AS ad_first_seen",
            f"IF(feed = '{DSP.name}', arrived_at, NULL) AS dsp_first_seen",
        )
        txn.write(
            Rewrite(
                FEED_READINESS,
                lambda stored_df: _aggregate_readiness(stack([stored_df, arrivals_df])),
                collect_distinct_dates(keys_df),
            )
        )

    return start_merging(
        union_feeds(lambda feed: valid_lines(lines[feed], feed)),
        store,
        run,
        merge_batch,
    )


def _aggregate_readiness(arrivals_df: DataFrame) -> DataFrame:
    return aggregate(
        arrivals_df,
        REPORT_JOIN_KEY,
        *(f"min({name}) AS {name}" for name in _FIRST_SEEN_COLUMNS),
    ).selectExpr(
        "*",
        """CASE
            WHEN ad_first_seen >= dsp_first_seen THEN ad_first_seen
            WHEN ad_first_seen < dsp_first_seen THEN dsp_first_seen
        END AS ready_at""",
        """CASE
            WHEN ad_first_seen IS NULL THEN 'waiting_for_dcm'
            WHEN dsp_first_seen IS NULL THEN 'waiting_for_dsp'
            ELSE 'ready'
        END AS status""",
    )
