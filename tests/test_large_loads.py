"""Large loads must produce the same tables as small loads, with bounded memory and few shuffles."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendloom.model import DCM, DSP, REPORT
from spendloom.operators.labels import label_facts
from spendloom.operators.selection import names_in
from spendloom.operators.upsert import (
    join_by_key,
    join_by_key_sorted,
    with_audit_timestamps,
)
from spendloom.plans import facts as facts_module
from spendloom.plans import validation
from spendloom.plans.facts import FactBatch, upsert_facts
from spendloom.plans.ingest import (
    all_providers_load,
    ingest_and_report,
    ingest_all_providers,
    provider_load,
    run_loads,
)
from spendloom.plans.withdrawal import LostDeliveryError, withdraw_deliveries
from spendloom.sources.landing import LandingFolder
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import MAX_UNCOMPACTED_FILES, Patch, full_rewrite
from tests.builders import (
    DCM_HEADER,
    DSP_HEADER,
    make_timestamp,
    day,
    write_delivery,
    make_rule,
    make_rulebook,
)
from tests.compare import assert_rows_equal, explain_plan, collect_rows


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def landing(spark, tmp_path):
    for name, cost in (("a.csv", 1), ("b.csv", 2)):
        write_delivery(
            tmp_path / "landing", name, DSP_HEADER, f"2026-01-01,1,x,1,1,{cost}"
        )
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def condensed_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled and materialized by each validation."""
    original_judge_files = validation.judge_files
    row_counts = []

    def judge_files_spy(condensed_df, *args):
        row_counts.append(condensed_df.count())
        return original_judge_files(condensed_df, *args)

    monkeypatch.setattr(validation, "judge_files", judge_files_spy)
    return row_counts


def make_dsp_facts(spark, first_id: int, last_id: int):
    """Build facts for campaigns ``first_id`` to ``last_id``: every 100th on January 1, the rest on January 2."""
    df = spark.range(first_id, last_id + 1).selectExpr(
        "date_add(DATE '2026-01-01', IF(id % 100 = 0, 0, 1)) AS date",
        "id AS campaign_id",
        "'x' AS campaign",
        *(f"{sql_type}(1) AS {name}" for name, sql_type in DSP.metrics.items()),
    )
    return with_audit_timestamps(df, make_timestamp(1))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def count_row_number_shuffles(plans: list[str]) -> list[int]:
    return [count_shuffles(plan) for plan in plans if "row_number()" in plan]


def test_large_load_builds_key_filter_from_small_partitions_only(
    spark, scratch, monkeypatch
):
    filter_sizes = []
    original_may_hold_key = facts_module.may_hold_key

    def may_hold_key_spy(keys, key, expected_keys):
        filter_sizes.append((keys.count(), expected_keys))
        return original_may_hold_key(keys, key, expected_keys)

    monkeypatch.setattr(facts_module, "may_hold_key", may_hold_key_spy)
    key_predicate = FactBatch.of(
        make_dsp_facts(spark, 1, 400_000), DSP.key, scratch
    ).touched

    assert filter_sizes == [(4_000, 2**18)]
    filtered_df = make_dsp_facts(spark, 1, 800_000).filter(key_predicate)
    count_exprs = (
        "count_if(campaign_id <= 400000)",
        "count_if(campaign_id > 400000 AND day(date) = 1) < 40",
    )
    assert_rows_equal(filtered_df.selectExpr(*count_exprs), [(400_000, True)])


def test_label_join_does_not_broadcast_facts(spark, scratch):
    labelled_df = label_facts(
        scratch.materialize(make_dsp_facts(spark, 1, 50_000)),
        make_rulebook(spark, make_rule(1, "x", brand="X")),
    )
    assert "BuildLeft" not in explain_plan(labelled_df)


def test_large_load_is_merged_and_written_with_one_shuffle(
    spark, store, scratch, written_plans
):
    for first_id in (1, 100_001):
        upsert_facts(
            store,
            DSP.raw,
            FactBatch.number(
                make_dsp_facts(spark, first_id, first_id + 299_999), DSP.key, scratch
            ),
        )
    initial_plan, incremental_plan = written_plans[1::2]

    # The second shuffle only compacts unchanged rows from small files.
    assert (count_shuffles(initial_plan), count_shuffles(incremental_plan)) == (1, 2)
    assert_rows_equal(
        store.read(DSP.raw).selectExpr("count(*)", "count(DISTINCT id)"),
        [(400_000, 400_000)],
    )


@pytest.mark.parametrize("min_tasks", [0, 11])
def test_sorted_join_matches_regular_join_with_null_and_duplicate_stored_keys(
    spark, min_tasks
):
    stored_df = spark.sql(
        "VALUES (1, 'a', 1), (1, 'a', 2), (1, 'A', 3), (NULL, 'a', 4), (2, NULL, NULL), (2, NULL, 6)"
    )
    incoming_df = spark.sql(
        "VALUES (1, 'a', 7), (1, 'a ', 8), (NULL, 'a', NULL), (0, 'a', 9), (2, '', 10)"
    )
    join_keys = ["col1", "col2"]
    actual_df = join_by_key_sorted(stored_df, incoming_df, join_keys, min_tasks)
    expected_df = join_by_key(stored_df, incoming_df, join_keys)
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_queued_loads_are_ranked_and_numbered_in_one_shuffle(
    store, landing, written_plans
):
    run_loads(
        landing,
        store,
        [
            all_providers_load(landing, make_timestamp(2)),
            provider_load("a", make_timestamp(3)),
        ],
    )
    assert count_row_number_shuffles(written_plans) == [1]
    assert_rows_equal(
        store.read(DSP.raw).select("cost", "created_at", "updated_at"),
        [(1.0, make_timestamp(2), make_timestamp(3))],
    )


def test_classified_merge_does_not_read_lineage_columns(store, landing, written_plans):
    for run_time in (make_timestamp(2), make_timestamp(3)):
        ingest_all_providers(landing, store, run_time)
    merge_plan = [
        plan for plan in written_plans if "serial" in plan and "sub_brand" in plan
    ][-1]
    assert not re.search("ReadSchema: .*(file_name|folder)", merge_plan)


def test_full_pipeline_ranks_and_numbers_each_feed_in_one_shuffle(
    store, landing, written_plans, tmp_path
):
    write_delivery(
        tmp_path / "landing", "dcm.csv", DCM_HEADER, "2026-01-01,1,x,1,p,5,1,1"
    )
    ingest_and_report(landing, store, make_timestamp(2))
    assert count_row_number_shuffles(written_plans) == [1, 1]
    assert_rows_equal(
        store.read(REPORT).select("ad_impressions", "dsp_cost"), [(5.0, 2.0)]
    )


def test_withdrawal_filters_reread_files_to_affected_keys(
    store, landing, tmp_path, condensed_rows
):
    write_delivery(
        tmp_path / "landing",
        "a.csv",
        DSP_HEADER,
        *(f"2026-01-01,{n},x,1,1,1" for n in range(2000)),
    )
    ingest_all_providers(landing, store, make_timestamp(2))
    condensed_rows.clear()
    change_log_df = withdraw_deliveries(
        landing, store, make_timestamp(3), names_in("b.csv")
    )
    assert_rows_equal(
        change_log_df.select("campaign_id", "restored_file", "cost"),
        [(1, "a.csv", 1.0)],
    )
    assert sum(condensed_rows) == 1


def test_withdrawal_raises_on_unparseable_line(store, landing, tmp_path):
    write_delivery(tmp_path / "landing", "a.csv", DSP_HEADER, "20260101,1,x,1,1,1")
    ingest_all_providers(
        replace(landing, date_formats=["yyyyMMdd"]), store, make_timestamp(2)
    )
    with pytest.raises(
        LostDeliveryError, match="a.csv was loaded but now gives bad_date"
    ):
        withdraw_deliveries(landing, store, make_timestamp(3), names_in("b.csv"))


def test_partition_over_key_limit_falls_back_to_campaign_filter(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(facts_module, "MAX_FILTERED_KEYS", 50)
    stored_df = spark.range(10_000).selectExpr(
        "DATE '2026-01-01' AS date",
        "id % 100 AS campaign_id",
        "'x' AS campaign",
        "id AS placement_id",
        "'p' placement",
    )
    key_predicate = FactBatch.of(
        stored_df.filter("campaign_id < 3"), DCM.key, scratch
    ).touched
    assert_rows_equal(
        stored_df.filter(key_predicate).selectExpr("count(*)", "max(campaign_id)"),
        [(300, 2)],
    )


def test_large_patches_compact_partition_only_at_file_count_threshold(spark, store):
    store.write(full_rewrite(DSP.raw, make_dsp_facts(spark, 1, 1)))
    file_counts = []
    last_id = MAX_UNCOMPACTED_FILES + 2
    for campaign_id in range(2, last_id + 1):
        replace_condition = F.col("campaign_id") == campaign_id
        store.write(
            Patch(
                DSP.raw,
                make_dsp_facts(spark, campaign_id, campaign_id),
                [day(2)],
                replace_condition,
                is_large=True,
            )
        )
        file_counts.append(len(store.read(DSP.raw).inputFiles()))
    assert file_counts[0] == 2 and max(file_counts) <= MAX_UNCOMPACTED_FILES + 1
    assert_rows_equal(
        store.read(DSP.raw).select("campaign_id"), zip(range(1, last_id + 1))
    )


def test_invalid_lines_are_aggregated_into_one_row_per_file(
    store, landing, tmp_path, condensed_rows
):
    write_delivery(
        tmp_path / "landing",
        "c.csv",
        DSP_HEADER,
        *(f"20260101,{n},x,1,1,1" for n in range(500)),
    )
    ingest_all_providers(landing, store, make_timestamp(2))
    assert condensed_rows == [3]
    assert_rows_equal(
        store.read(DSP.rejected),
        [("c.csv", "bad_date in date", 500, make_timestamp(1))],
    )


def test_load_into_empty_partitions_skips_join_and_reload_preserves_ids(
    store, landing, written_plans, monkeypatch
):
    monkeypatch.setattr(facts_module, "MAX_FILTERED_KEYS", 0)
    ingest_all_providers(landing, store, make_timestamp(2))
    assert not any("rangepartitioning" in plan for plan in written_plans)
    ((original_id,),) = collect_rows(store.read(DSP.raw), "id")
    ingest_all_providers(landing, store, make_timestamp(3))
    for table in (DSP.raw, DSP.classified):
        assert_rows_equal(
            store.read(table).select("id", "cost", "created_at", "updated_at"),
            [(original_id, 2.0, make_timestamp(2), make_timestamp(3))],
        )
