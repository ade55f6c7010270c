from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from spendloom.model import DCM, DSP, REPORT, RULES, STORED_TABLES
from spendloom.operators.upsert import with_audit_timestamps
from spendloom.plans.reporting import generate_report
from spendloom.plans.writes import plan_date_overwrite, plan_upsert
from spendloom.queries.report import last_update
from spendloom.sources import store as store_module
from spendloom.sources.exports import ExportReader
from spendloom.sources.local_rows import create_local_df, create_empty_df
from spendloom.sources.scratch import ScratchSpace, resolve_shared_folder
from spendloom.sources.store import Append, ConcurrentWriteError, Store, full_rewrite
from tests.builders import make_timestamp, day, make_facts, make_rule, set_rules
from tests.compare import assert_rows_equal


def make_spend_facts(spark, *day_and_cost):
    return make_facts(
        spark,
        DSP,
        *((day(day_num), 7, "fizz", 1.0, 1, cost) for day_num, cost in day_and_cost),
    )


def select_daily_costs(df):
    return df.selectExpr("day(date)", "cost")


def test_new_tables_are_empty_with_expected_schema(store):
    store.create_tables()
    assert store.table_names() == sorted(table.name for table in STORED_TABLES)
    assert store.read(DSP.raw).dtypes == list(DSP.raw.columns.items())
    assert store.read(DSP.raw).isEmpty()
    with pytest.raises(ValueError, match="another schema"):
        store.create_tables([replace(RULES, columns={"id": "string"})])


def test_write_preserves_other_partitions_and_existing_snapshots(spark, store):
    store.write(
        full_rewrite(DSP.raw, make_spend_facts(spark, (1, 1.0), (2, 2.0), (3, 3.0)))
    )
    snapshot_df = store.read(DSP.raw)
    store.write(
        plan_upsert(
            DSP.raw, make_spend_facts(spark, (2, 20.0), (4, 40.0)), [day(2), day(4)]
        )
    )
    store.write(
        plan_date_overwrite(DSP.raw, create_empty_df(spark, DSP.raw.schema), [day(3)])
    )

    assert_rows_equal(
        select_daily_costs(store.read(DSP.raw)), [(1, 1.0), (2, 20.0), (4, 40.0)]
    )
    assert_rows_equal(select_daily_costs(snapshot_df), [(1, 1.0), (2, 2.0), (3, 3.0)])
    assert_rows_equal(
        select_daily_costs(store.read_between(DSP.raw, day(2), None)),
        [(2, 20.0), (4, 40.0)],
    )
    assert set(store.read(DSP.raw, [day(1)]).inputFiles()) < set(
        snapshot_df.inputFiles()
    )
    assert store.superseded_folders() == []
    superseded = [
        Path(folder.removeprefix("file:"))
        for folder in store.superseded_folders(grace=timedelta(0))
    ]
    (empty_write_folder,) = [
        folder for folder in superseded if not any(folder.rglob("*.parquet"))
    ]
    superseded.remove(empty_write_folder)
    assert [folder.name for folder in superseded] == [
        "day=2026-01-02",
        "day=2026-01-03",
    ]


def test_repeated_writes_keep_one_pointer_file_per_table(store):
    for rule_id in range(3):
        set_rules(store, make_rule(rule_id, "fizz"))
    assert [
        path.name
        for path in Path(store.root.path.removeprefix("file:"), "_current").iterdir()
    ] == ["classifications.json"]


def test_append_compacts_only_when_folder_limit_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 2)
    files = []
    for rule_id in range(3):
        store.write(
            Append(
                RULES,
                create_local_df(spark, RULES, [make_rule(rule_id, "fizz")]).coalesce(1),
            )
        )
        files.append(set(store.read(RULES).inputFiles()))
    assert files[0] < files[1] and len(files[2]) == 1
    assert_rows_equal(store.read(RULES).select("id"), [(0,), (1,), (2,)])


def test_trial_store_writes_do_not_modify_live_store(spark, store):
    store.write(full_rewrite(DSP.raw, make_spend_facts(spark, (1, 1.0), (2, 2.0))))
    live_reader = ExportReader(spark, store.root.path)
    trial_store = live_reader.trial_store()
    trial_store.write(
        plan_date_overwrite(DSP.raw, make_spend_facts(spark, (2, 20.0)), [day(2)])
    )
    assert_rows_equal(
        select_daily_costs(trial_store.read(DSP.raw)), [(1, 1.0), (2, 20.0)]
    )
    assert_rows_equal(
        select_daily_costs(live_reader.read(DSP.raw)), [(1, 1.0), (2, 2.0)]
    )
    with pytest.raises(ValueError, match="needs an export"):
        live_reader.read(DSP.lines)


def test_read_uses_attached_data_for_dates_not_overwritten(spark, store, tmp_path):
    make_spend_facts(spark, (1, 1.0), (2, 2.0), (3, 3.0)).write.parquet(
        str(tmp_path / "export")
    )
    store.attach({DSP.raw: str(tmp_path / "export")})
    store.write(
        plan_date_overwrite(
            DSP.raw, make_spend_facts(spark, (2, 20.0)), [day(2), day(3)]
        )
    )
    assert_rows_equal(select_daily_costs(store.read(DSP.raw)), [(1, 1.0), (2, 20.0)])
    assert [folder.name for folder in tmp_path.rglob("day=*")] == ["day=2026-01-02"]
    with pytest.raises(ValueError, match="already has contents"):
        store.attach({DSP.raw: str(tmp_path / "export")})


def test_interrupted_job_does_not_commit_staged_writes(spark, store):
    store.write(full_rewrite(DSP.raw, make_spend_facts(spark, (1, 1.0))))
    with pytest.raises(KeyboardInterrupt), store.staging() as staging_store:
        staging_store.write(full_rewrite(DSP.raw, make_spend_facts(spark, (1, 9.0))))
        assert_rows_equal(select_daily_costs(staging_store.read(DSP.raw)), [(1, 9.0)])
        assert_rows_equal(select_daily_costs(store.read(DSP.raw)), [(1, 1.0)])
        raise KeyboardInterrupt
    assert_rows_equal(select_daily_costs(store.read(DSP.raw)), [(1, 1.0)])


def test_write_rejects_rows_outside_declared_dates(spark, store):
    store.write(full_rewrite(DSP.raw, make_spend_facts(spark, (1, 1.0))))
    with pytest.raises(ValueError, match="outside its dates"):
        store.write(plan_upsert(DSP.raw, make_spend_facts(spark, (1, 9.0)), [day(2)]))


def test_concurrent_writes_to_different_tables_succeed(spark, store):
    with store.staging() as staging_store:
        set_rules(staging_store, make_rule(1, "slow"))
        store.write(full_rewrite(DSP.raw, make_spend_facts(spark, (1, 1.0))))
    assert store.table_names() == [RULES.name, DSP.raw.name]


def test_concurrent_writes_to_same_table_abort_later_commit(spark, store):
    with pytest.raises(
        ConcurrentWriteError, match="dsp_raw"
    ), store.staging() as staging_store:
        set_rules(staging_store, make_rule(1, "slow"))
        staging_store.write(
            plan_upsert(DSP.raw, make_spend_facts(spark, (1, 1.0)), [day(1)])
        )
        store.write(plan_upsert(DSP.raw, make_spend_facts(spark, (2, 2.0)), [day(2)]))
    assert store.table_names() == [DSP.raw.name]
    assert_rows_equal(select_daily_costs(store.read(DSP.raw)), [(2, 2.0)])


def test_last_update_and_last_id_use_metadata_to_skip_file_scans(
    spark, store, monkeypatch
):
    ads_df = make_facts(
        spark,
        DCM,
        *(
            (day(day_num), 1, "fizz", 1, "p", 1.0, 1, 1.0, "", "", "")
            for day_num in (1, 2, 3)
        ),
    )
    store.write(full_rewrite(DCM.classified, ads_df))
    generate_report(store, make_timestamp(2))
    generate_report(store, make_timestamp(3), [day(2)])
    scanned_folders = []
    original_read_parquet = Store._read_parquet

    def spy_read_parquet(self, schema, *paths):
        scanned_folders.extend(path.rpartition("/")[2] for path in paths)
        return original_read_parquet(self, schema, *paths)

    monkeypatch.setattr(Store, "_read_parquet", spy_read_parquet)
    assert_rows_equal(
        last_update(spark, store.root.path), [("success", make_timestamp(3), 0, 0, 0)]
    )
    assert (
        Store(spark, store.root.path).last_id(DCM.classified) == 3
        and scanned_folders == []
    )

    store.write(
        plan_date_overwrite(
            DCM.classified,
            with_audit_timestamps(ads_df.filter("id = 1"), make_timestamp(4)),
            [day(1), day(3)],
        )
    )
    assert_rows_equal(
        last_update(spark, store.root.path), [("success", make_timestamp(3), 1, 0, 1)]
    )
    assert store.last_id(DCM.classified) == 3 and scanned_folders == ["day=2026-01-01"]


def test_last_update_is_correct_after_overwriting_latest_rows_with_older_rows(
    spark, store, tmp_path
):
    rng, update_times = random.Random(5), {
        day_num: 4 + day_num for day_num in range(1, 5)
    }

    def make_timestamped_facts(times_by_day):
        df = make_spend_facts(
            spark, *((day_num, float(time)) for day_num, time in times_by_day.items())
        )
        timestamp_expr = "make_timestamp(2026, 2, int(cost), 0, 0, 0, 'UTC')"
        return df.selectExpr("* EXCEPT (updated_at)", f"{timestamp_expr} AS updated_at")

    assert store.last_update(REPORT) is None
    make_timestamped_facts(update_times).write.parquet(str(tmp_path / "export"))
    store.attach({DSP.raw: str(tmp_path / "export")})
    for _ in range(8):
        overwrite_days = {
            max(update_times, key=update_times.get, default=1),
            rng.randint(1, 4),
            rng.randint(1, 4),
        }
        new_times = {
            day_num: rng.randint(1, 20)
            for day_num in overwrite_days
            if rng.random() < 0.8
        }
        store.write(
            plan_date_overwrite(
                DSP.raw,
                make_timestamped_facts(new_times),
                list(map(day, overwrite_days)),
            )
        )
        update_times = {
            day_num: time
            for day_num, time in update_times.items()
            if day_num not in overwrite_days
        } | new_times
        assert store.last_update(DSP.raw) == make_timestamp(max(update_times.values()))


def test_new_metadata_column_reads_as_null_for_existing_rows(spark, store):
    store.write(
        full_rewrite(
            replace(DSP.raw, bookkeeping={"file_name": "string"}),
            make_spend_facts(spark, (1, 1.0)),
        )
    )
    store.create_tables()
    assert_rows_equal(
        store.read(DSP.raw.as_stored).select("cost", "folder"), [(1.0, None)]
    )


def test_large_date_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    single_day_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "DATE '2026-01-01' AS date",
        "id AS campaign_id",
        "'x' AS campaign",
        *(f"id AS {name}" for name in DSP.metrics),
    )
    store.write(
        full_rewrite(DSP.raw, with_audit_timestamps(single_day_df, make_timestamp(1)))
    )
    assert len(store.read(DSP.raw).inputFiles()) > 4


def test_scratch_space_uses_shared_folder_and_deletes_only_its_subfolder(spark):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    with ScratchSpace(spark) as scratch:
        scratch_dir = Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
        ).parents[1]
        assert scratch_dir.exists() and checkpoint_dir.parent in scratch_dir.parents
    assert checkpoint_dir.exists() and not scratch_dir.exists()


def test_local_warehouse_without_checkpoint_dir_requires_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, *default: {"spark.sql.warehouse.dir": "/w"}.get(name),
    )
    assert resolve_shared_folder(spark) == "file:/w"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        resolve_shared_folder(spark)
