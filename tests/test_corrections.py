"""Tests for post-load fixes: corrections that override backfills, retries of rejected files, and file withdrawals."""

from __future__ import annotations

from dataclasses import replace

import pytest

from spendloom.model import AUDIT_COLUMNS, DCM, DSP, REPORT
from spendloom.operators.deliveries import BY_ARRIVAL
from spendloom.operators.selection import names_matching
from spendloom.plans import drain, ingest
from spendloom.plans.withdrawal import LostDeliveryError, withdraw_deliveries
from spendloom.sources import landing as landing_module
from spendloom.sources.filesystem import Folder
from spendloom.sources.landing import LandingFolder
from spendloom.sources.store import Store
from tests.builders import (
    DCM_HEADER,
    DSP_HEADER,
    make_timestamp,
    day,
    write_delivery,
    make_rule,
    set_rules,
)
from tests.compare import assert_rows_equal, collect_rows

DATE_FORMATS = ("MM/dd/yyyy", "yyyyMMdd", "dd MMM yyyy")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the names of the files passed to ``read_text``."""
    file_names = []
    original_read_text = landing_module.read_text

    def spy_read_text(root, page):
        file_names.extend(page)
        return original_read_text(root, page)

    monkeypatch.setattr(landing_module, "read_text", spy_read_text)
    return file_names


def write_correct_files(folder) -> None:
    write_delivery(
        folder,
        "dcm.csv",
        DCM_HEADER,
        *(f"2026-01-0{day_of_month},1,fizz,1,p,1,3,1" for day_of_month in (1, 2, 3)),
    )
    write_delivery(
        folder,
        "aim.1.csv",
        DSP_HEADER,
        "2026-01-01,1,fizz,1,1,10",
        "2026-01-01,2,pop,1,1,11",
    )
    write_delivery(
        folder,
        "aim.2.csv",
        DSP_HEADER,
        "2026-01-01,1,fizz,1,1,99",
        "total,1,fizz,1,1,99",
    )
    write_delivery(folder, "aim.9.csv", DSP_HEADER, "2026-01-03,1,fizz,1,1,90")


def write_incorrect_files(folder) -> None:
    write_delivery(
        folder,
        "aim.3_fix.csv",
        DSP_HEADER,
        "2026-01-01,1,fizz,1,1,30",
        "2026-01-03,1,fizz,1,1,31",
    )
    write_delivery(
        folder,
        "aim.4_fix.csv",
        DSP_HEADER,
        "2026-01-01,1,fizz,1,1,40",
        "2026-01-02,1,fizz,1,1,41",
    )


def assert_same_table_data(store: Store, expected_store: Store) -> None:
    for table in (DCM.raw, DCM.classified, DSP.raw, DSP.classified, REPORT):
        assert_rows_equal(
            *(
                collect_rows(source.read(table).drop("id", *AUDIT_COLUMNS))
                for source in (store, expected_store)
            )
        )


@pytest.fixture(scope="module")
def never_wrong(spark, tmp_path_factory) -> Store:
    base_dir = tmp_path_factory.mktemp("never_wrong")
    write_correct_files(base_dir / "landing")
    store = Store(spark, str(base_dir / "store"))
    ingest.ingest_and_report(
        LandingFolder(spark, str(base_dir / "landing")), store, make_timestamp(1)
    )
    return store


@pytest.fixture
def wrongly_loaded(folder, landing, store) -> Store:
    write_correct_files(folder)
    write_incorrect_files(folder)
    ingest.ingest_and_report(landing, store, make_timestamp(1))
    return store


def test_withdrawal_restores_superseded_rows_and_deletes_inserted_rows(
    landing, wrongly_loaded, never_wrong, opened
):
    store = wrongly_loaded
    original_ids = set(
        collect_rows(wrongly_loaded.read(DSP.raw), "id", "date", "campaign")
    )
    set_rules(store, make_rule(1, "fizz", brand="Relabelled since"))
    assert_rows_equal(
        withdraw_deliveries(
            landing, store, make_timestamp(2), names_matching(r"_fix\.csv$")
        ).select("date", "cost", "change", "withdrawn_file", "restored_file"),
        [
            (day(1), 10.0, "restored", "aim.4_fix.csv", "aim.1.csv"),
            (day(2), None, "deleted", "aim.4_fix.csv", None),
        ],
    )
    assert opened == ["aim.1.csv"]
    assert_same_table_data(store, never_wrong)
    assert (
        set(collect_rows(store.read(DSP.raw), "id", "date", "campaign")) < original_ids
    )
    assert_rows_equal(
        store.read(DSP.raw).select("cost", "updated_at"),
        [
            (10.0, make_timestamp(2)),
            (11.0, make_timestamp(1)),
            (90.0, make_timestamp(1)),
        ],
    )
    assert set(collect_rows(store.read(REPORT), "date", "updated_at")) == {
        (day(1), make_timestamp(2)),
        (day(2), make_timestamp(2)),
        (day(3), make_timestamp(1)),
    }


def test_interrupted_withdrawal_completes_on_rerun(
    landing, wrongly_loaded, never_wrong, monkeypatch
):
    original_replace_text = Folder.replace_text
    fix_file_selector = names_matching("_fix")

    def fail_before_report_commit(root, name, text):
        assert name != "report.json"
        original_replace_text(root, name, text)

    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(Folder, "replace_text", fail_before_report_commit)
        withdraw_deliveries(
            landing, wrongly_loaded, make_timestamp(2), fix_file_selector
        )
    assert (
        withdraw_deliveries(
            landing, wrongly_loaded, make_timestamp(2), fix_file_selector
        ).count()
        == 2
    )
    assert_same_table_data(wrongly_loaded, never_wrong)


def test_withdrawal_restores_from_archive_and_fails_if_source_file_is_missing(
    folder, landing, store
):
    write_correct_files(folder)
    write_incorrect_files(folder)
    write_delivery(
        folder,
        "aim.0.csv",
        DSP_HEADER,
        "2026-01-01,1,fizz,1,1,5",
        arrived_at=make_timestamp(1, 9),
    )
    drain.drain_bucket(str(folder), store, make_timestamp(1))
    (archived_path,) = folder.glob("archive/aim.1.csv*")
    renamed_path = archived_path.rename(folder / "archive/mislaid")
    with pytest.raises(LostDeliveryError, match="aim.1.csv was removed"):
        withdraw_deliveries(landing, store, make_timestamp(2), names_matching("_fix"))
    assert store.read(DSP.withdrawn).isEmpty()
    renamed_path.rename(archived_path)
    withdraw_deliveries(
        landing, store, make_timestamp(2), names_matching("_fix"), BY_ARRIVAL
    )
    assert_rows_equal(
        store.read(DSP.raw.as_stored).select("cost", "file_name"),
        [(5.0, "aim.0.csv"), (11.0, "aim.1.csv"), (90.0, "aim.9.csv")],
    )
