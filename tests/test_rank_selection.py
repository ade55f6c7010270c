from __future__ import annotations

import pytest

from spendloom.operators import rank_selection
from spendloom.operators.rank_selection import SortOrder, ordered_slice
from tests.compare import explain_plan, collect_rows

N_ROWS = 6_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame where a third of the rows are identical and the rest contain nulls and many ties."""
    base_df = spark.range(0, N_ROWS, 1, 5).selectExpr("IF(id % 3 = 0, 11, id) AS n")
    return base_df.selectExpr(
        "IF(n % 5 = 0, NULL, double(n % 13 - 6)) AS cost",
        "IF(n % 7 = 0, NULL, element_at(array('a', 'B', 'é', '～', '🙂', ''), int(n % 6) + 1)) AS name",
        "date_add(DATE '2026-01-01', int(n % 400)) AS date",
    )


@pytest.mark.parametrize(
    "order",
    [
        SortOrder(["cost", "name", "date"], descending=True),
        SortOrder(["name", "date", "cost"]),
    ],
    ids=["down", "up"],
)
def test_slice_matches_full_sort_at_any_offset(rows, monkeypatch, order):
    monkeypatch.setattr(rank_selection, "SAMPLE_ROWS", 900)
    monkeypatch.setattr(rank_selection, "LEEWAY", 20)
    sorted_rows = collect_rows(rows.orderBy(*order.keys))
    numbered_rows = [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
    most_common_row = collect_rows(rows.limit(1))[0]
    ties_start = sorted_rows.index(most_common_row)
    ties_end = N_ROWS - sorted_rows[::-1].index(most_common_row)
    for offset in (
        0,
        21,
        ties_start - 4,
        ties_start + 900,
        ties_end - 3,
        ties_end,
        N_ROWS - 5,
        N_ROWS,
        10**12,
    ):
        assert (
            sorted(collect_rows(ordered_slice(rows, order, offset, 9)))
            == numbered_rows[offset : offset + 9]
        )


def test_slice_is_correct_with_undersized_sample(spark, monkeypatch):
    monkeypatch.setattr(rank_selection, "SAMPLE_ROWS", 1)
    slice_df = ordered_slice(
        spark.range(3_000), SortOrder(["id"], descending=True), 2_000, 2
    )
    assert collect_rows(slice_df) == [(2_001, 999), (2_002, 998)]


def test_large_offset_uses_small_top_k_without_shuffle_or_materialization(
    spark, written_plans
):
    unsorted_df = spark.range(1_000_003).selectExpr("id * 7919 % 1000003 AS n")
    slice_df = ordered_slice(unsorted_df, SortOrder(["n"]), 654_321, 3)
    assert collect_rows(slice_df) == [(654_322 + i, 654_321 + i) for i in range(3)]
    plan = explain_plan(slice_df, "simple")
    assert (
        int(plan.split("TakeOrderedAndProject(limit=")[1].split(",")[0])
        <= rank_selection.LEEWAY + 3
    )
    assert "Exchange" not in plan and written_plans == []
