"""Merge incoming facts into the raw and classified tables, with one join per table.

A Bloom filter on the incoming keys prunes the stored side first, so only potentially affected rows are joined. The
filter is built on the driver and copied to every stage that uses it, so it must stay small. For a large load, it
covers only the dates with the fewest keys. A second filter covers additional dates by campaign, which has much lower
cardinality than the full key. The remaining dates are merged in full.

Every stored fact has an immutable id. Facts in a load get serial numbers based only on their keys, and a new row's id
is the table's maximum id plus its serial number. Ids are therefore deterministic for a given load and table state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spendloom.functions.sql import comma_join, struct
from spendloom.functions.times import is_in_dates
from spendloom.model import Feed, Table
from spendloom.operators.deliveries import get_latest_per_key
from spendloom.operators.key_filter import may_hold_key
from spendloom.operators.labels import label_facts
from spendloom.operators.relational import aggregate
from spendloom.operators.rulebook import Rulebook
from spendloom.operators.upsert import merge_pairs, join_by_key, join_by_key_sorted
from spendloom.session import map_concurrently
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Patch, Rewrite, Store

# Number of interleaved serial number sequences, so that no single task has to number all facts.
ID_BUCKETS = 4096
# A Bloom filter for this many keys takes half a megabyte.
MAX_FILTERED_KEYS = 2**18
# A task can sort this many incoming rows, plus the matching stored rows, in memory.
KEYS_PER_TASK = 2**19

# For a key inserted by a stream, created_at is its earliest arrival time, even if that file is read late.
_WAS_STORED = "coalesce(new.was_stored OR coalesce(old.was_stored, old IS NOT NULL), old.was_stored)"
_CREATED_AT = "IF({was_stored}, coalesce(old.created_at, new.created_at), least(old.created_at, new.created_at))"


class FactBatch(NamedTuple):
    """A batch of incoming ``rows``, unique by key and numbered by ``serial``, and the ``dates`` they cover.

    ``touched`` matches every stored row whose key is in the batch. It has few false positives, except on the
    highest-volume dates of a large load. ``n_keys`` is an upper bound on the row count.
    """

    rows: DataFrame
    dates: Sequence[date]
    touched: Column
    n_keys: int

    @classmethod
    def number(
        cls, rows: DataFrame, key: Sequence[str], scratch: ScratchSpace
    ) -> FactBatch:
        bucketed = rows if "lane" in rows.columns else _with_id_bucket(rows, key)
        row_number = (
            f"bigint(row_number() OVER (PARTITION BY lane ORDER BY {comma_join(*key)}))"
        )
        return cls.of(
            bucketed.selectExpr(
                "* EXCEPT (lane)", f"{row_number} * {ID_BUCKETS} - lane AS serial"
            ),
            key,
            scratch,
        )

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], scratch: ScratchSpace
    ) -> FactBatch:
        """Materialize ``rows`` unchanged. The count is only used for planning, so overcounting on task retry is safe."""
        stats = Observation()
        materialized = scratch.materialize(
            rows.observe(
                stats, F.expr("collect_set(date) AS dates"), F.expr("count(*) AS n")
            )
        )
        return cls(
            materialized,
            sorted(stats.get["dates"]),
            _affected_rows_condition(materialized, key, stats.get["n"]),
            stats.get["n"],
        )

    @property
    def is_large(self) -> bool:
        return self.n_keys > MAX_FILTERED_KEYS

    def labelled(self, rulebook: Rulebook, scratch: ScratchSpace) -> FactBatch:
        return self._replace(rows=label_facts(self.rows, rulebook, scratch=scratch))

    def candidates_in(self, store: Store, table: Table) -> DataFrame:
        """Read the stored rows that this batch may affect."""
        return store.read(table.as_stored, self.dates).filter(self.touched)

    def patch(self, table: Table, rows: DataFrame, in_day_order: bool = False) -> Patch:
        """Build a patch that replaces the table's candidate rows with ``rows``."""
        return Patch(table, rows, self.dates, self.touched, in_day_order, self.is_large)

    def paired_with(self, store: Store, table: Table) -> DataFrame:
        """Join this batch to the table's candidate rows as in ``join_by_key``, sorted by date if ``is_large``."""
        stored = self.candidates_in(store, table)
        required_columns = {*table.as_stored.columns, "serial", "was_stored"}
        incoming = self.rows.select(
            *(name for name in self.rows.columns if name in required_columns)
        )
        if not self.is_large:
            return join_by_key(stored, incoming, table.key)
        return join_by_key_sorted(
            stored, incoming, _date_first(table.key), self.n_keys // KEYS_PER_TASK
        )


class MergeResult(NamedTuple):
    """Raw row ``pairs``, flagged ``wins`` where the incoming row takes precedence, and upsert counts per date."""

    pairs: DataFrame
    inserted: Counter[date]
    updated: Counter[date]


def get_latest_bucketed(
    valid_lines: DataFrame, feed: Feed, order: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Run ``get_latest_per_key`` within id buckets (``lane``), so ``FactBatch.number`` needs no shuffle or sort."""
    return get_latest_per_key(
        _with_id_bucket(valid_lines, feed.key).repartition("lane"),
        feed,
        order,
        *agg_exprs,
        within=["lane"],
    )


def write_merged_pairs(
    store: Store,
    table: Table,
    facts: FactBatch,
    pairs: DataFrame,
    resolve: Mapping[str, str] | None = None,
) -> None:
    """Replace the batch's candidate rows with the result of ``merge_pairs``, assigning ids to new rows."""
    if not facts.dates:
        return
    with store.staging() as staged_store:
        id_override = {
            "id": f"coalesce(old.id, {staged_store.last_id(table)}L + new.serial)"
        }
        merged = merge_pairs(pairs, table.as_stored, {**id_override, **(resolve or {})})
        staged_store.write(facts.patch(table, merged, in_day_order=facts.is_large))


def upsert_facts(
    store: Store,
    table: Table,
    facts: FactBatch,
    resolve: Mapping[str, str] | None = None,
) -> None:
    """Upsert the facts into one table, overwriting stored rows with matching keys."""
    write_merged_pairs(store, table, facts, facts.paired_with(store, table), resolve)


def overrule(
    store: Store,
    feed: Feed,
    facts: FactBatch,
    rulebook: Rulebook,
    scratch: ScratchSpace,
) -> None:
    """Upsert the facts into the feed's raw table, and the labelled facts into its classified table."""

    def write_table(table: Table) -> None:
        write_fn = (
            upsert_facts if store.may_have_rows(table, facts.dates) else _insert_facts
        )
        write_fn(
            store,
            table,
            facts if table is feed.raw else facts.labelled(rulebook, scratch),
        )

    map_concurrently(store.spark, write_table, (feed.raw, feed.classified))


def upsert_facts_by_precedence(
    store: Store,
    feed: Feed,
    facts: FactBatch,
    precedence: Sequence[str],
    rulebook: Rulebook,
    scratch: ScratchSpace,
) -> MergeResult:
    """Like ``overrule``, but keep a stored row if its source ranks higher on the ``precedence`` columns.

    Raw rows record their source, so the result does not depend on how files are split across runs. Precedence applies
    only within one ``folder``: stored rows from another folder, such as a backfill's, are always overwritten.
    """
    old_rank, new_rank = (
        struct("0", *(f"{side}.{name}" for name in precedence))
        for side in ("old", "new")
    )
    use_new = f"new IS NOT NULL AND (NOT new.folder <=> old.folder OR {new_rank} >= {old_rank})"
    flagged_pairs = facts.paired_with(store, feed.raw).selectExpr(
        "*", f"{use_new} AS wins"
    )
    pairs = scratch.materialize(
        flagged_pairs.selectExpr("*", f"{_WAS_STORED} AS was_stored")
    )
    changed = pairs.filter("wins OR NOT was_stored AND new.created_at < old.created_at")
    daily_counts = aggregate(
        changed,
        ["date"],
        "count_if(old IS NULL) AS inserted",
        "count_if(wins) AS written",
    ).collect()
    dates = sorted(row.date for row in daily_counts)

    def write_table(table: Table) -> None:
        if table is feed.raw:
            resolve = {
                "was_stored": "was_stored",
                "created_at": _CREATED_AT.format(was_stored="was_stored"),
            }
            write_merged_pairs(
                store,
                table,
                facts._replace(dates=dates),
                pairs.filter(is_in_dates(dates)),
                resolve,
            )
        else:
            value_exprs = (
                f"IF(wins, new.{name}, old.{name}) AS {name}"
                for name in (*feed.metrics, "updated_at")
            )
            rows = changed.selectExpr(
                *feed.key, *value_exprs, "new.created_at", "new.serial", "was_stored"
            )
            labelled = facts._replace(rows=rows, dates=dates).labelled(
                rulebook, scratch
            )
            upsert_facts(
                store,
                table,
                labelled,
                {"created_at": _CREATED_AT.format(was_stored="new.was_stored")},
            )

    map_concurrently(
        store.spark, write_table, (feed.raw, feed.classified) if dates else ()
    )
    inserted = Counter({row.date: row.inserted for row in daily_counts})
    return MergeResult(
        pairs,
        +inserted,
        Counter({row.date: row.written for row in daily_counts}) - inserted,
    )


def _insert_facts(store: Store, table: Table, facts: FactBatch) -> None:
    """Insert facts for dates that have no stored rows, which needs no join or sort by key."""
    if facts.dates:
        with store.staging() as staged_store:
            rows = facts.rows.selectExpr(
                "*", f"{staged_store.last_id(table)}L + serial AS id"
            )
            staged_store.write(Rewrite(table, rows, facts.dates))


def _with_id_bucket(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        "*", f"pmod(xxhash64({comma_join(*key)}), {ID_BUCKETS}) AS lane"
    )


def _date_first(key: Sequence[str]) -> list[str]:
    return sorted(key, key=lambda name: name != "date")


def _affected_rows_condition(
    rows: DataFrame, key: Sequence[str], n_keys: int
) -> Column:
    if n_keys <= MAX_FILTERED_KEYS:
        return may_hold_key(rows, key, n_keys)
    _, overflow_dates = _split_dates_by_filter_capacity(rows)
    is_overflow_date = F.expr(is_in_dates(overflow_dates))
    campaign_key = _date_first(key)[:2]
    key_filter = may_hold_key(rows.filter(~is_overflow_date), key, MAX_FILTERED_KEYS)
    campaign_filter_dates, unfiltered_dates = _split_dates_by_filter_capacity(
        rows.filter(is_overflow_date).select(*campaign_key).distinct()
    )
    if not campaign_filter_dates:
        return is_overflow_date | key_filter
    use_campaign_filter = F.expr(is_in_dates(campaign_filter_dates))
    campaign_filter = may_hold_key(
        rows.filter(use_campaign_filter), campaign_key, MAX_FILTERED_KEYS
    )
    return F.expr(is_in_dates(unfiltered_dates)) | F.when(
        use_campaign_filter, campaign_filter
    ).otherwise(key_filter)


def _split_dates_by_filter_capacity(rows: DataFrame) -> tuple[list[date], list[date]]:
    """Split dates into those that fit in one Bloom filter, lowest row count first, and the rest."""
    daily_counts = sorted(
        aggregate(rows, ["date"], "count(*) AS n").collect(),
        key=lambda row: (row.n, row.date),
    )
    split_index = sum(
        total <= MAX_FILTERED_KEYS
        for total in accumulate(row.n for row in daily_counts)
    )
    return [row.date for row in daily_counts[:split_index]], [
        row.date for row in daily_counts[split_index:]
    ]
