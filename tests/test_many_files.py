"""Per-file overhead must stay low: no dedicated Spark task and few Py4J calls."""

from __future__ import annotations

import threading
import uuid

import pytest
from py4j.java_gateway import JavaMember

from spendloom.model import DSP, Table
from spendloom.operators.selection import names_in
from spendloom.plans import drain
from spendloom.plans.ingest import ingest_all_providers
from spendloom.plans.withdrawal import withdraw_deliveries
from spendloom.session import map_with_prefetch
from spendloom.sources.csv_files import read_text
from spendloom.sources.filesystem import Folder
from spendloom.sources.landing import LandingFolder
from spendloom.sources.odd_files import read_special_files
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import full_rewrite
from tests.builders import DSP_HEADER, make_timestamp, write_delivery
from tests.compare import assert_rows_equal

N_FILES = 600


@pytest.fixture
def names(tmp_path) -> list[str]:
    file_names = [f"a {n}+%é.csv" for n in range(N_FILES)]
    for name in file_names:
        write_delivery(tmp_path, name, DSP_HEADER)
    return file_names


@pytest.fixture
def jvm_calls(monkeypatch) -> list[str]:
    original_call, calls = JavaMember.__call__, []

    def call_spy(member: JavaMember, *args):
        calls.append(member.name)
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", call_spy)
    return calls


def count_listing_tasks(spark, plan_scan) -> int:
    """Count the tasks launched while planning a scan with Spark's default partition discovery parallelism."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        plan_scan()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids)


def test_file_status_lookups_are_batched(spark, tmp_path, names, jvm_calls):
    (tmp_path / "folder").mkdir()
    statuses = Folder(spark, str(tmp_path)).statuses(["absent", *names, "folder"])
    assert statuses == [None, *[(len(DSP_HEADER), make_timestamp(1))] * N_FILES, None]
    assert len(jvm_calls) < N_FILES / 4


def test_delivery_file_listing_is_batched(spark, tmp_path, names):
    assert (
        0
        < count_listing_tasks(
            spark, lambda: read_text(Folder(spark, str(tmp_path)), names)
        )
        < N_FILES / 2
    )


def test_date_partition_listing_is_batched(spark, store):
    table = Table("days", {"date": "date"}, key=("date",))
    store.write(
        full_rewrite(
            table, spark.range(150).selectExpr("date_from_unix_date(int(id)) AS date")
        )
    )
    assert 0 < count_listing_tasks(spark, lambda: store.read(table)) < 150


def test_special_name_file_listing_is_batched(spark, tmp_path):
    files = [
        {
            "file_name": f"_{n}.csv",
            "size_bytes": len(DSP_HEADER),
            "arrived_at": make_timestamp(1),
        }
        for n in range(150)
    ]
    for file in files:
        write_delivery(tmp_path, file["file_name"], DSP_HEADER)
    with ScratchSpace(spark) as scratch:
        assert (
            0
            < count_listing_tasks(
                spark,
                lambda: read_special_files(
                    Folder(spark, str(tmp_path)), files, scratch
                ),
            )
            < 150
        )


def test_archiving_uses_one_status_call_and_one_move_call_per_file(
    spark, tmp_path, names, jvm_calls
):
    landing = LandingFolder(spark, str(tmp_path))
    drain._archive(landing, landing.deliveries(DSP), "_done")
    assert {path.name for path in (tmp_path / "archive").iterdir()} == {
        f"{name}_done" for name in names
    }
    assert len(jvm_calls) < 3 * N_FILES


def test_withdrawal_batches_status_lookups_for_remaining_files(
    spark, store, tmp_path, jvm_calls
):
    for n in range(10, 50):
        write_delivery(
            tmp_path / "landing", f"a{n}.csv", DSP_HEADER, f"2026-01-01,1,x,1,1,{n}"
        )
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    ingest_all_providers(landing, store, make_timestamp(2))
    change_log_df = withdraw_deliveries(
        landing, store, make_timestamp(3), names_in("a49.csv")
    )
    assert_rows_equal(
        change_log_df.select("restored_file", "cost"), [("a48.csv", 48.0)]
    )
    assert "getFileStatus" not in jvm_calls


def test_small_files_are_combined_into_few_input_partitions(spark, tmp_path, names):
    landing = LandingFolder(spark, str(tmp_path))
    partition_counts = [
        scan.lines.rdd.getNumPartitions()
        for scan in landing.pages(DSP, landing.deliveries(DSP))
    ]
    assert (
        len(partition_counts) == 1
        and partition_counts[0] <= spark.sparkContext.defaultParallelism
    )


def test_prefetches_exactly_one_page(spark):
    started_events = [threading.Event() for _ in range(3)]
    results = map_with_prefetch(spark, lambda i: started_events[i].set() or i, range(3))
    assert (
        next(results) == 0
        and started_events[1].wait(60)
        and not started_events[2].is_set()
    )
    assert list(results) == [1, 2]
