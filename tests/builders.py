"""Builders for small test inputs. All brands, campaigns and figures in the tests are fictional."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spendloom.model import DCM, DSP, LABELS, MATCH_FIELDS, RULES, Feed
from spendloom.operators.rulebook import Rulebook
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.store import Store, full_rewrite

DCM_HEADER = ",".join(DCM.cells)
DSP_HEADER = ",".join(DSP.cells)


def day(number: int) -> date:
    return date(2026, 1, number)


def make_timestamp(day_number: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in February, later than any date returned by ``day``."""
    return datetime(2026, 2, day_number, hour, tzinfo=timezone.utc)


def make_rule(
    rule_id: int | None, pattern: str | None, on: str = "campaign", **labels: str
) -> dict:
    flags = {f"use_{name}": name in on.split() for name in MATCH_FIELDS}
    return {
        "id": rule_id,
        "pattern": pattern,
        **labels,
        **flags,
        "created_at": make_timestamp(1),
        "updated_at": make_timestamp(1),
    }


def make_rule_change(
    change_id: int,
    change_type: str,
    rule_id: int | None = None,
    pattern: str | None = None,
    **labels: str,
) -> dict:
    rule = make_rule(None, pattern, **labels)
    return {
        **rule,
        "change_id": change_id,
        "change_type": change_type,
        "rule_id": rule_id,
        "changed_at": make_timestamp(change_id),
    }


def make_rulebook(spark: SparkSession, *rules: dict) -> Rulebook:
    return Rulebook.load(create_local_df(spark, RULES, rules))


def set_rules(store: Store, *rules: dict) -> None:
    store.write(
        full_rewrite(RULES, create_local_df(store.spark, RULES, rules).coalesce(1))
    )


def make_facts(spark: SparkSession, feed: Feed, *rows: tuple) -> DataFrame:
    """Build facts from tuples of the feed's typed fields, optionally followed by the three labels. Ids start at 1."""
    table = feed.classified if rows and len(rows[0]) > len(feed.cells) else feed.raw
    records = (dict(zip([*feed.cells, *LABELS], row)) for row in rows)
    timestamps = {"created_at": make_timestamp(1), "updated_at": make_timestamp(1)}
    return create_local_df(
        spark,
        table,
        ({"id": i, **row, **timestamps} for i, row in enumerate(records, 1)),
    )


def lines(
    spark: SparkSession,
    feed: Feed,
    files: dict[str, list[str]],
    arrived_at: datetime = make_timestamp(1),
) -> DataFrame:
    """Build a DataFrame of delivered lines from pipe-delimited records."""
    rows = (
        {
            "file_name": name,
            "line_no": line_no,
            "arrived_at": arrived_at,
            **dict(zip(feed.cells, record.split("|"))),
        }
        for name, records in files.items()
        for line_no, record in enumerate(records, 1)
    )
    return create_local_df(spark, feed.lines, rows)


def write_delivery(
    folder: Path, name: str, *records: str, arrived_at: datetime = make_timestamp(1)
) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(records).encode())
    os.utime(path, (arrived_at.timestamp(), arrived_at.timestamp()))
