"""Tests for ingestion from a URI that requires the session's Hadoop configuration, using any page size."""

from __future__ import annotations

import bz2
import gzip
import uuid
from pathlib import Path

import pyarrow as pa
import pytest

from spendloom.model import DCM, DSP, FEEDS
from spendloom.operators.selection import all_files
from spendloom.plans import drain, ingest
from spendloom.sources import landing as landing_module
from spendloom.sources import listing
from spendloom.sources.filesystem import Folder
from spendloom.sources.landing import LandingFolder
from spendloom.sources.odd_files import read_special_files
from spendloom.sources.paging import fetch_pages
from spendloom.sources.scratch import ScratchSpace
from spendloom.sources.store import Store
from tests.builders import DCM_HEADER, DSP_HEADER, make_timestamp, write_delivery
from tests.compare import assert_rows_equal, collect_rows

ARCHIVE_TIMESTAMP_SUFFIX = "___2026-02-03_04-00-00"


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "bucket").mkdir()
    return tmp_path / "bucket"


@pytest.fixture
def address(configure, folder) -> str:
    mount = f"m{uuid.uuid4().hex}"
    configure({f"fs.viewfs.mounttable.{mount}.link./in": folder.as_uri()})
    return f"viewfs://{mount}/in"


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_compression_is_detected_from_file_content(spark, folder, address):
    csv_bytes = f"{DSP_HEADER}\nd,1,c,2,3,4\n".encode()
    archives = {
        "a.gz": bz2.compress(csv_bytes),
        "_b": gzip.compress(csv_bytes),
        "c.zstd": pa.compress(csv_bytes, "zstd", True),
    }
    for name, content in archives.items():
        (folder / name).write_bytes(content)
    scan = LandingFolder(spark, address).scan(DSP, all_files, ScratchSpace(spark))
    assert_rows_equal(
        scan.lines.select("file_name", "cost"), [(name, "4") for name in archives]
    )

    # Deliberately truncate the synthetic archives.
    for name, content in archives.items():
        (folder / name).write_bytes(content[:-9])
    scan = LandingFolder(spark, address).scan(DSP, all_files, ScratchSpace(spark))
    assert_rows_equal(
        scan.unreadable.select("file_name", "reason"),
        [(name, "broken archive") for name in archives],
    )
    assert scan.lines.isEmpty()


def test_reads_hundreds_of_files_with_special_names_through_one_link(
    spark, folder, address
):
    names = [f"{n % 3}=$1/_{n} 06:00 é%2F+[#?]*.csv.gz" for n in range(800)]
    for i, name in enumerate(names):
        write_delivery(folder, name, name)
        if i % 2:
            (folder / name).write_bytes(gzip.compress(name.encode()))
    landing = LandingFolder(spark, address)
    _, text_df = read_special_files(
        landing.root(DSP),
        landing.deliveries(DSP).toArrow().to_pylist(),
        ScratchSpace(spark),
    )
    assert_rows_equal(text_df.select("file_name", "line"), zip(names, names))


def test_lists_all_files_in_large_directory_tree_and_mount_root(spark, folder, address):
    names = [f"{n % 70}/{n % 3}:/" * (n % 4) + f"{n}.csv" for n in range(600)]
    for name in names:
        write_delivery(folder, name, name)
    assert_rows_equal(
        listing.list_deliveries(spark, address, page_rows=250),
        [(name, len(name), make_timestamp(1)) for name in names],
    )
    mount_root = LandingFolder(spark, address.removesuffix("in"))
    assert_rows_equal(
        mount_root.listing().select("file_name"), [(f"in/{name}",) for name in names]
    )
    with pytest.raises(Exception, match="FileNotFound"):
        LandingFolder(spark, f"{address}/misspelt").listing()


def test_folder_digest_detects_added_and_modified_files(spark, folder, address):
    digests = [listing.folder_digest(spark, address)]
    for name, text, arrival in [
        ("a", "1", make_timestamp(1)),
        ("a", "1", make_timestamp(2)),
        ("a", "12", make_timestamp(2)),
        ("sub/_b", "", make_timestamp(2)),
    ]:
        write_delivery(folder, name, text, arrived_at=arrival)
        digests.append(listing.folder_digest(spark, address))
    assert (
        len(set(digests)) == 5 and listing.folder_digest(spark, address) == digests[-1]
    )


@pytest.mark.parametrize("count", [0, 7, 8, 50])
def test_pagination_returns_each_row_exactly_once(spark, count):
    pages = [page["id"].to_pylist() for page in fetch_pages(spark.range(count), 7)]
    assert sorted(sum(pages, [])) == list(range(count))
    assert len(pages) == max(1, -(-count // 7)) and max(map(len, pages)) <= 7


def test_page_size_does_not_affect_table_data_or_ids(
    spark, folder, address, tmp_path, monkeypatch
):
    for i in range(5):
        records = (
            f"2026-01-0{1 + key % 2},{key},fizz,1,p,1,{i},1" for key in range(i, i + 3)
        )
        write_delivery(folder, f"{'old/' * (i % 2)}dcm_{i}.csv", DCM_HEADER, *records)
    write_delivery(
        folder,
        "_dcm.csv",
        f"extra,{DCM_HEADER}",
        'x,2026-01-01,9,"two\nlines",1,p,1,1,1',
    )
    write_delivery(folder, "dcm_bad.csv", DCM_HEADER, "total,1,fizz,1,p,1,1,1")
    write_delivery(folder, "dcm_empty.csv")
    single_page_store, paged_store = (
        Store(spark, str(tmp_path / name)) for name in ("at once", "paged")
    )
    assert ingest.ingest_ad_server(
        LandingFolder(spark, address), single_page_store, make_timestamp(2)
    ) == (6, 2)

    page_sizes = []
    original_parse = landing_module.parse_feed_files
    original_pages = listing._pages

    def record_page_size(page):
        page_sizes.append(page.count())
        return page

    monkeypatch.setattr(
        landing_module,
        "parse_feed_files",
        lambda page, *args: original_parse(record_page_size(page), *args),
    )
    monkeypatch.setattr(
        listing, "_pages", lambda *args: map(record_page_size, original_pages(*args))
    )
    assert ingest.ingest_ad_server(
        LandingFolder(spark, address, files_per_page=2), paged_store, make_timestamp(2)
    ) == (6, 2)
    assert page_sizes == [2] * 8
    for table in (DCM.raw.as_stored, DCM.classified, DCM.rejected, DCM.manifest):
        assert_rows_equal(
            paged_store.read(table), collect_rows(single_page_store.read(table))
        )
        assert len(list((tmp_path / "paged" / table.name).iterdir())) == 1


def populate_bucket(folder: Path) -> None:
    write_delivery(folder, "dcm 06:00.csv", DCM_HEADER, "2026-01-01,1,fizz,1,p,1,3,1")
    write_delivery(
        folder,
        "bidx.csv",
        DSP_HEADER,
        "2026-01-01,7,shared,1,1,10",
        "2026-01-01,8,own,1,1,20",
    )
    write_delivery(folder, "a/bidx.csv", DSP_HEADER, "2026-01-01,7,shared,1,1,99")
    write_delivery(
        folder, "a/bidx via dcm.csv", DSP_HEADER, "2026-01-02,7,shared,1,1,30"
    )
    write_delivery(folder, "a/bidx bad.csv", DSP_HEADER, "total,7,shared,1,1,99")
    write_delivery(folder, "a/notes.txt", "call back")
    write_delivery(
        folder, "archive/bidx.z.csv", DSP_HEADER, "2026-01-01,7,shared,1,1,99"
    )


def expected_archived_contents(original_contents: dict[str, bytes]) -> dict[str, bytes]:
    unmoved_files = ("a/bidx bad.csv", "a/notes.txt", "archive/bidx.z.csv")
    return {
        (
            name
            if name in unmoved_files
            else f"archive/{name}{ARCHIVE_TIMESTAMP_SUFFIX}"
        ): content
        for name, content in original_contents.items()
    }


def test_drain_archives_only_loaded_files(folder, address, store):
    populate_bucket(folder)
    original_contents = read_folder_contents(folder)
    assert_rows_equal(
        drain.drain_bucket(address, store, make_timestamp(3, 4)),
        [
            (
                "dcm 06:00.csv",
                "archived",
                1,
                f"archive/dcm 06:00.csv{ARCHIVE_TIMESTAMP_SUFFIX}",
            ),
            ("bidx.csv", "archived", 2, f"archive/bidx.csv{ARCHIVE_TIMESTAMP_SUFFIX}"),
            (
                "a/bidx.csv",
                "archived",
                0,
                f"archive/a/bidx.csv{ARCHIVE_TIMESTAMP_SUFFIX}",
            ),
            (
                "a/bidx via dcm.csv",
                "archived",
                1,
                f"archive/a/bidx via dcm.csv{ARCHIVE_TIMESTAMP_SUFFIX}",
            ),
            ("a/bidx bad.csv", "rejected", 0, "a/bidx bad.csv"),
            ("a/notes.txt", "unclaimed", 0, "a/notes.txt"),
            ("archive/bidx.z.csv", "old", 0, "archive/bidx.z.csv"),
        ],
    )
    write_ids = [store.write_ids(feed.raw) for feed in FEEDS]
    assert (
        drain.drain_bucket(address, store, make_timestamp(9))
        .filter("outcome = 'archived'")
        .isEmpty()
    )
    assert (
        read_folder_contents(folder) == expected_archived_contents(original_contents)
        and [store.write_ids(feed.raw) for feed in FEEDS] == write_ids
    )


@pytest.mark.parametrize("stopped_in", ["replace_text", "move"])
def test_interrupted_drain_loses_no_files_and_completes_on_rerun(
    folder, address, store, monkeypatch, stopped_in
):
    populate_bucket(folder)
    original_contents = read_folder_contents(folder)
    original_method = getattr(Folder, stopped_in)

    def fail_after_provider_file(root, name, arg):
        assert name in ("bidx.csv", "dsp_raw.json")
        return original_method(root, name, arg)

    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(Folder, stopped_in, fail_after_provider_file)
        drain.drain_bucket(address, store, make_timestamp(3, 4))
    assert original_contents.keys() - read_folder_contents(folder).keys() == (
        {"bidx.csv"} if stopped_in == "move" else set()
    )
    drain.drain_bucket(address, store, make_timestamp(3, 4))
    assert read_folder_contents(folder) == expected_archived_contents(original_contents)
    assert_rows_equal(
        store.read(DSP.classified).select("cost"), [(10.0,), (20.0,), (30.0,)]
    )


def test_file_is_not_archived_if_replaced_during_drain_or_archive_path_exists(
    folder, address, store, monkeypatch
):
    for name in ("aim.csv", "zap.csv"):
        write_delivery(folder, name, DSP_HEADER, f"2026-01-01,7,{name},1,1,10")
    write_delivery(
        folder, f"archive/zap.csv{ARCHIVE_TIMESTAMP_SUFFIX}", "an earlier file"
    )
    original_load = drain.load_new_deliveries

    def load_then_overwrite_file(*args):
        original_load(*args)
        write_delivery(
            folder,
            "aim.csv",
            DSP_HEADER,
            "2026-01-01,7,aim.csv,1,1,55",
            arrived_at=make_timestamp(2),
        )

    monkeypatch.setattr(drain, "load_new_deliveries", load_then_overwrite_file)
    outcomes_df = drain.drain_bucket(address, store, make_timestamp(3, 4)).filter(
        "outcome != 'old'"
    )
    assert_rows_equal(
        outcomes_df,
        [("aim.csv", "loaded", 1, "aim.csv"), ("zap.csv", "loaded", 1, "zap.csv")],
    )
    assert (
        read_folder_contents(folder)[f"archive/zap.csv{ARCHIVE_TIMESTAMP_SUFFIX}"]
        == b"an earlier file"
    )
