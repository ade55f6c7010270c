"""Small deliveries must be cheap to upsert, regardless of the size of the target date partitions."""

from __future__ import annotations

import pytest

from spendloom.model import DSP
from spendloom.operators import key_filter
from spendloom.operators.key_filter import may_hold_key
from spendloom.operators.rulebook import FIRST_MATCH
from spendloom.operators.upsert import with_audit_timestamps
from spendloom.plans.restate import restate_classified, restate_raw
from spendloom.sources import store as store_module
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import full_rewrite
from tests.builders import make_timestamp, lines
from tests.compare import assert_rows_equal, explain_plan, collect_rows

ROWS_PER_DAY = 30_000


def make_large_partition(spark):
    df = spark.range(1, ROWS_PER_DAY + 1).selectExpr(
        "id",
        "DATE '2026-01-01' AS date",
        "id AS campaign_id",
        "'x' AS campaign",
        *(f"1 AS {name}" for name in DSP.metrics),
        *(f"'{label}' AS {column}" for column, label in FIRST_MATCH.defaults.items()),
    )
    return with_audit_timestamps(df, make_timestamp(1))


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(key_filter.MAX_WORDS, 0.01), (16, 1)]
)
def test_key_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_others
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    df = spark.range(200_000).selectExpr(
        "id", "nullif(string(id % 7), '0') AS name", "id % 10 = 0 AS is_key"
    )
    filtered_df = df.filter(may_hold_key(df.filter("is_key"), ["id", "name"], 20_000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(is_key)", "count_if(NOT is_key)"
    ).first()
    assert true_positives == 20_000 and false_positives <= most_others * 180_000
    assert "Exchange" not in explain_plan(filtered_df)


@pytest.mark.parametrize(
    "full_file_bytes", [1, 2**40], ids=["large files", "small files"]
)
@pytest.mark.parametrize(
    ("restate", "table"), [(restate_raw, DSP.raw), (restate_classified, DSP.classified)]
)
def test_restating_one_key_joins_only_affected_rows(
    spark, store, monkeypatch, restate, table, full_file_bytes
):
    store.write(full_rewrite(table, make_large_partition(spark)))
    rows_before = set(collect_rows(store.read(table)))
    row_counts = []
    original_materialize = ScratchSpace.materialize

    def materialize_spy(scratch, df):
        materialized_df = original_materialize(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    monkeypatch.setattr(store_module, "FULL_FILE_BYTES", full_file_bytes)
    change_log_df = restate(
        lines(spark, DSP, {"a": ["2026-01-01|77|x|1|1|9", "2026-01-01|0|x|1|1|5"]}),
        DSP,
        store,
        make_timestamp(2),
    )

    assert max(row_counts) == 2
    assert_rows_equal(
        change_log_df.select("campaign_id", "change", "old_cost"),
        [(77, "restated", 1.0), (0, "inserted", None)],
    )
    rows_after = collect_rows(store.read(table))
    assert len(rows_after) == ROWS_PER_DAY + 1 and [
        row[0] for row in rows_before - set(rows_after)
    ] == [77]
    assert_rows_equal(
        store.read(table).filter("cost > 1").selectExpr(f"id > {ROWS_PER_DAY}", "cost"),
        [(False, 9.0), (True, 5.0)],
    )
    # Unchanged rows from a large file skip the shuffle used for changed rows, so they stay in a separate file.
    assert len(store.read(table).inputFiles()) == (2 if full_file_bytes == 1 else 1)
