"""Jobs that maintain derived tables: quarantined lines, restatement history and daily sketches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from spendloom.analytics.sketches import (
    PLACEMENT_SKETCHES,
    build_daily_placement_sketches,
)
from spendloom.model import DCM, DSP, Feed, Table
from spendloom.operators.deliveries import get_valid_file_lines
from spendloom.operators.lines import invalid_lines, valid_lines
from spendloom.operators.versions import restatement_versions
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Rewrite, Store, full_rewrite

RESTATEMENT_HISTORY = Table(
    "dsp_history",
    {
        **DSP.dimensions,
        "version_no": "int",
        **DSP.metrics,
        "file_name": "string",
        "known_from": "timestamp",
        "known_until": "timestamp",
        "previous_cost": "double",
    },
    key=(*DSP.key, "version_no"),
    optional=("known_until", "previous_cost"),
)


def quarantine_table(feed: Feed) -> Table:
    """Define the table of raw invalid lines and their validation errors."""
    problems_type = (
        "array<struct<column_name: string, problem: string, cell_text: string>>"
    )
    return Table(
        f"{feed.name}_quarantine",
        {**feed.lines.columns, "problems": problems_type},
        feed.lines.key,
    )


def loadable_table(feed: Feed) -> Table:
    """Define the table of valid lines cast to the feed's column types."""
    return Table(
        f"{feed.name}_loadable", {**feed.lines.columns, **feed.cells}, feed.lines.key
    )


def quarantine_lines(lines: DataFrame, feed: Feed, store: Store) -> None:
    """Write typed valid lines to the loadable table and unmodified invalid lines to the quarantine table."""
    store.write(
        full_rewrite(quarantine_table(feed), invalid_lines(lines, feed)),
        full_rewrite(loadable_table(feed), valid_lines(lines, feed)),
    )


def record_restatements(dsp_lines: DataFrame, store: Store) -> None:
    """Rebuild the DSP restatement history, which supports point-in-time spend queries."""
    with ScratchSpace(store.spark) as scratch:
        versions = restatement_versions(
            get_valid_file_lines(dsp_lines, DSP, scratch), DSP
        )
        store.write(
            full_rewrite(
                RESTATEMENT_HISTORY,
                versions.selectExpr("*", "previous.cost AS previous_cost"),
            )
        )


def sketch_placements(store: Store, dates: Collection[date] | None = None) -> None:
    """Rebuild the daily sketches of active placements. Pass ``dates`` to refresh only newly loaded dates."""
    store.write(
        Rewrite(
            PLACEMENT_SKETCHES,
            build_daily_placement_sketches(store.read(DCM.classified, dates)),
            dates,
        )
    )
