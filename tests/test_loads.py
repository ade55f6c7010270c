from __future__ import annotations

import pytest

from spendloom.model import DCM, DSP, REPORT, Feed
from spendloom.operators.selection import all_files
from spendloom.operators.upsert import with_audit_timestamps
from spendloom.plans import ingest, reporting
from spendloom.plans.derived_tables import (
    loadable_table,
    quarantine_lines,
    quarantine_table,
)
from spendloom.plans.restate import restate_raw
from spendloom.plans.strict_ingest import ingest_all_or_nothing
from spendloom.sources.landing import LandingFolder
from spendloom.sources.store import Store, full_rewrite
from tests.builders import (
    DCM_HEADER,
    DSP_HEADER,
    make_timestamp,
    day,
    write_delivery,
    make_facts,
    lines,
    make_rule,
    set_rules,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.odd_names import (
    SPECIAL_FILE_NAMES,
    UNREADABLE_FILES,
    write_special_name_files,
)

OLD_LABELS = ("Old", "", "")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


def test_reload_updates_metrics_and_rule_change_inserts_rows(folder, landing, store):
    set_rules(store, make_rule(1, "fizz", brand="Fizz"))
    write_delivery(
        folder,
        "bidx.csv",
        DSP_HEADER,
        "2026-01-01,7,fizz,1,1,10",
        "2026-01-02,7,fizz,1,1,20",
    )
    write_delivery(
        folder,
        "bidx.z.csv",
        DSP_HEADER,
        "2026-01-01,7,fizz,1,1,99",
        "total,7,fizz,1,1,99",
    )
    write_delivery(
        folder,
        "bidx.short.csv",
        "date,campaign_id,campaign,clicks",
        "2026-01-01,7,fizz,1",
    )
    write_delivery(folder, "bidx.mended.csv", DSP_HEADER, "total,7,fizz,1,1,99")
    write_delivery(folder, "other.csv", DSP_HEADER, "2026-01-01,8,pop,1,1,99")
    ingest.ingest_provider(landing, store, make_timestamp(1), "BidX")

    set_rules(store, make_rule(1, "fizz", brand="Fizzy"))
    write_delivery(
        folder,
        "bidx.csv",
        "cost,date,campaign,campaign_id,clicks,impressions",
        "25,2026-1-2,fizz,7.0,1,1",
    )
    write_delivery(folder, "bidx.mended.csv", DSP_HEADER, "2026-01-02,7,fizz,1,1,25")
    ingest.ingest_provider(landing, store, make_timestamp(2), "BidX")

    compared_columns = ["date", "cost", "created_at", "updated_at"]
    assert_rows_equal(
        store.read(DSP.raw).select(compared_columns),
        [
            (day(1), 10.0, make_timestamp(1), make_timestamp(1)),
            (day(2), 25.0, make_timestamp(1), make_timestamp(2)),
        ],
    )
    assert_rows_equal(
        store.read(DSP.classified)
        .filter("day(date) = 2")
        .select("brand", *compared_columns),
        [
            ("Fizz", day(2), 20.0, make_timestamp(1), make_timestamp(1)),
            ("Fizzy", day(2), 25.0, make_timestamp(2), make_timestamp(2)),
        ],
    )
    assert_rows_equal(
        store.read(DSP.rejected).select("file_name", "reason"),
        [
            ("bidx.z.csv", "bad_date in date"),
            ("bidx.short.csv", "no column impressions, cost"),
        ],
    )


def test_batched_loads_behave_like_sequential_loads(folder, landing, store):
    write_delivery(folder, "aim.csv", DSP_HEADER, "2026-01-01,7,fizz,1,1,10")
    write_delivery(
        folder,
        "zap.csv",
        DSP_HEADER,
        "2026-01-01,7,fizz,1,1,20",
        "2026-01-01,8,pop,1,1,30",
    )
    ingest.run_loads(
        landing,
        store,
        [
            ingest.all_providers_load(landing, make_timestamp(1)),
            ingest.provider_load("aim", make_timestamp(2)),
        ],
    )
    assert_rows_equal(
        store.read(DSP.raw).select("campaign", "cost", "created_at", "updated_at"),
        [
            ("fizz", 10.0, make_timestamp(1), make_timestamp(2)),
            ("pop", 30.0, make_timestamp(1), make_timestamp(1)),
        ],
    )


def test_files_with_special_names_are_loaded_or_rejected_without_blocking_others(
    folder, landing, store
):
    write_special_name_files(folder)
    assert ingest.ingest_ad_server(landing, store, make_timestamp(1)) == (
        len(SPECIAL_FILE_NAMES),
        len(UNREADABLE_FILES),
    )
    assert_rows_equal(
        store.read(DCM.raw.as_stored).select("campaign", "file_name"),
        zip(SPECIAL_FILE_NAMES, SPECIAL_FILE_NAMES),
    )
    assert_rows_equal(
        store.read(DCM.rejected).select("file_name", "reason"), UNREADABLE_FILES.items()
    )


def test_ids_are_unique_and_stable_across_restatements_row_order_and_reruns(
    spark, folder, landing, tmp_path
):
    records = [f"2026-01-0{1 + i % 2},{i},fizz,1,1,1" for i in range(5_000)]

    def ingest_and_get_ids(store, *csv_lines):
        write_delivery(folder, "aim.csv", DSP_HEADER, *csv_lines)
        ingest.ingest_provider(landing, store, make_timestamp(1), "aim")
        return [
            dict(collect_rows(store.read(table), "campaign_id", "id"))
            for table in (DSP.raw, DSP.classified)
        ]

    baseline_store, rerun_store = (
        Store(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    initial_ids = ingest_and_get_ids(baseline_store, *records[:3_000])
    assert (
        ingest_and_get_ids(rerun_store, *reversed(records[:3_000]))
        == initial_ids
        == ingest_and_get_ids(rerun_store, *records[:3_000])
    )
    final_ids = ingest_and_get_ids(
        baseline_store, *(record + "0" for record in records)
    )
    assert ingest_and_get_ids(rerun_store, *reversed(records)) == final_ids
    for before, after in zip(initial_ids, final_ids):
        assert before.items() <= after.items() and len(set(after.values())) == 5_000
        assert 0 < min(before.values()) and max(before.values()) < min(
            after[key] for key in after.keys() - before
        )


def test_strict_load_writes_nothing_if_any_file_is_invalid(folder, landing, store):
    write_delivery(folder, "dcm_1.csv", DCM_HEADER, "2026-01-01,1,fizz,1,video,1,1,1")
    write_delivery(
        folder,
        "dcm_2.csv",
        DCM_HEADER,
        "2026-01-01,1,fizz,1,video,1,1,1",
        "2026-01-01,1,fizz,1,video,2,1,1",
    )
    with pytest.raises(ingest.InvalidDeliveryError, match="dcm_2.csv: key_conflict"):
        ingest.ingest_ad_server(landing, store, make_timestamp(1), strict=True)
    assert store.table_names() == []


def test_invalid_file_fails_only_workers_that_read_it(folder, landing, store):
    write_delivery(folder, "bidx.1.csv", DSP_HEADER, "2026-01-01,1,stopped,1,1,1")
    write_delivery(folder, "bidx.2.csv", "date,cost", "2026-01-01,1")
    write_delivery(folder, "bidxgo.csv", DSP_HEADER, "2026-01-01,2,shared,1,1,2")
    write_delivery(
        folder,
        "aim.csv",
        DSP_HEADER,
        "2026-01-01,2,shared,1,1,3",
        "2026-01-01,3,own,1,1,4",
    )
    assert_rows_equal(
        ingest_all_or_nothing(landing, store, make_timestamp(1)),
        [
            ("dcm", 0, 0, None, True, 0),
            ("aim", 1, 0, None, True, 2),
            ("bidx", 3, 1, "bidx.2.csv", False, 0),
            ("bidxgo", 1, 0, None, True, 1),
        ],
    )
    assert_rows_equal(
        store.read(DSP.raw).select("campaign", "cost"), [("shared", 2.0), ("own", 4.0)]
    )


def test_change_log_matches_written_rows(spark, store):
    stored_rows = [
        (day(1), 1, name, 1.0, 1, 1.0) for name in ("same", "other", "undelivered")
    ]
    store.write(full_rewrite(DSP.raw, make_facts(spark, DSP, *stored_rows)))
    records = [
        "2026-01-01|1|same|1|1|1.0",
        "2026-01-01|1|other|1|1|2",
        "2026-01-02|1|new|1|1|3",
    ]
    assert_rows_equal(
        restate_raw(
            lines(spark, DSP, {"a": records}), DSP, store, make_timestamp(2)
        ).select("campaign", "change", "old_cost"),
        [
            ("same", "confirmed", 1.0),
            ("other", "restated", 1.0),
            ("new", "inserted", None),
        ],
    )
    assert_rows_equal(
        store.read(DSP.raw).selectExpr(
            "IF(id > 3, 4, id)", "cost", "created_at", "updated_at"
        ),
        [
            (1, 1.0, make_timestamp(1), make_timestamp(2)),
            (2, 2.0, make_timestamp(1), make_timestamp(2)),
            (3, 1.0, make_timestamp(1), make_timestamp(1)),
            (4, 3.0, make_timestamp(2), make_timestamp(2)),
        ],
    )


def test_every_line_is_either_loadable_or_quarantined_unchanged(spark, store):
    quarantine_lines(
        lines(
            spark, DSP, {"a": ["2026-1-1|7.0|fizz|NA|1|2", "2026-1-1|7.0|fizz|NA|x|2"]}
        ),
        DSP,
        store,
    )
    assert_rows_equal(
        store.read(loadable_table(DSP)),
        [("a", 1, make_timestamp(1), day(1), 7, "fizz", 0.0, 1, 2.0)],
    )
    expected_errors = [
        {"column_name": "clicks", "problem": "bad_number", "cell_text": "x"}
    ]
    assert_rows_equal(
        store.read(quarantine_table(DSP)),
        [
            (
                "a",
                2,
                make_timestamp(1),
                "2026-1-1",
                "7.0",
                "fizz",
                "NA",
                "x",
                "2",
                expected_errors,
            )
        ],
    )


def test_custom_feed_requires_only_a_feed_definition(folder, landing, store):
    social_feed = Feed(
        "social", {"date": "date", "campaign": "string"}, {"likes": "bigint"}
    )
    set_rules(store, make_rule(1, "fizz", brand="Fizz"))
    write_delivery(folder, "likes.csv", "date,campaign,likes", "2026-01-01,fizz,12")
    ingest.run_loads(
        landing, store, [ingest.Load(social_feed, all_files, make_timestamp(1))]
    )
    assert_rows_equal(
        store.read(social_feed.classified).select("brand", "likes"), [("Fizz", 12)]
    )


def test_unmatched_report_row_remains_after_late_arriving_dsp_data_until_pruned(
    spark, store
):
    ad_rows = [
        (day(day_of_month), 1, "fizz", 1, "video", 1.0, 1, 1.0, *OLD_LABELS)
        for day_of_month in (1, 2)
    ]
    late_dsp_df = make_facts(spark, DSP, (day(2), 9, "buy", 1.0, 1, 5.0, *OLD_LABELS))
    store.write(full_rewrite(DCM.classified, make_facts(spark, DCM, *ad_rows)))
    reporting.generate_report(store, make_timestamp(2))
    store.write(full_rewrite(DSP.classified, late_dsp_df))
    reporting.generate_report(store, make_timestamp(3))

    def read_report():
        return store.read(REPORT).select("date", "dsp_cost", "created_at", "updated_at")

    assert_rows_equal(
        read_report(),
        [
            (day(1), None, make_timestamp(2), make_timestamp(3)),
            (day(2), None, make_timestamp(2), make_timestamp(2)),
            (day(2), 5.0, make_timestamp(3), make_timestamp(3)),
        ],
    )
    store.write(
        full_rewrite(
            DSP.classified, with_audit_timestamps(late_dsp_df, make_timestamp(4))
        )
    )
    unchanged_files = store.read(REPORT, [day(1)]).inputFiles()
    assert reporting.refresh_report(store, make_timestamp(5)) == [day(2)]
    assert store.read(REPORT, [day(1)]).inputFiles() == unchanged_files
    assert reporting.refresh_report(store, make_timestamp(6)) == []
    assert_rows_equal(
        read_report(),
        [
            (day(1), None, make_timestamp(2), make_timestamp(3)),
            (day(2), 5.0, make_timestamp(3), make_timestamp(5)),
        ],
    )


def test_failed_reclassification_preserves_existing_tables(spark, store, monkeypatch):
    fact = (day(1), 1, "fizz", 1, "video", 1.0, 1, 1.0)
    set_rules(store, make_rule(1, "fizz", brand="Fizz"))
    store.write(
        full_rewrite(DCM.raw, make_facts(spark, DCM, fact)),
        full_rewrite(
            DCM.classified, make_facts(spark, DCM, (day(9), *fact[1:], *OLD_LABELS))
        ),
    )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(reporting, "report_rows", lambda *args: 1 / 0)
        reporting.reclassify_all(store, make_timestamp(2))
    assert_rows_equal(
        store.read(DCM.classified).select("date", "brand"), [(day(9), "Old")]
    )

    reporting.reclassify_all(store, make_timestamp(3))
    for table in (DCM.classified, REPORT):
        assert_rows_equal(
            store.read(table).select("date", "brand", "created_at"),
            [(day(1), "Fizz", make_timestamp(3))],
        )


def test_rule_change_rewrites_only_affected_partitions(spark, store):
    rows = [
        (day(day_of_month), 1, name, 1.0, 1, 1.0)
        for day_of_month, name in [(1, "pop"), (2, "pop"), (2, "fizz"), (3, "fizz")]
    ]
    store.write(full_rewrite(DSP.raw, make_facts(spark, DSP, *rows)))
    reporting.relabel(store, [DSP], make_timestamp(2))
    assert reporting.relabel_changed_dates(store, DSP, make_timestamp(3)) == []
    set_rules(store, make_rule(1, "fizz", brand="Fizz"))
    assert reporting.relabel_changed_dates(store, DSP, make_timestamp(4)) == [
        day(2),
        day(3),
    ]
    assert_rows_equal(
        store.read(DSP.classified).selectExpr(
            "day(date)", "brand = 'Fizz'", "updated_at"
        ),
        [
            (1, False, make_timestamp(2)),
            (2, False, make_timestamp(4)),
            (2, True, make_timestamp(4)),
            (3, True, make_timestamp(4)),
        ],
    )
