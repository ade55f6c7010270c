from __future__ import annotations

import csv
import io
import random

import pytest

from spendloom.audits.deliveries import audit_csv_layouts
from spendloom.model import CSV_UPLOADS, DCM, DSP
from spendloom.operators.selection import all_files, arrived_after, names_containing
from spendloom.queries.deliveries import check_csv_layouts
from spendloom.sources.exports import ExportReader
from spendloom.sources.landing import LandingFolder
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.scratch import ScratchSpace
from tests.builders import DSP_HEADER, make_timestamp, write_delivery
from tests.compare import assert_rows_equal, collect_rows


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    header, *records = list(
        filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
    ) or [[]]
    return header, records


def expected_lines(files: dict[str, str], feed) -> list[tuple]:
    rows = []
    for name, content in files.items():
        header, records = parse_csv(content)
        if set(feed.cells) <= set(header):
            padded_records = (record + [""] * len(header) for record in records)
            rows += [
                (name, *(record[header.index(column)] or None for column in feed.cells))
                for record in padded_records
            ]
    return rows


def expected_layout(name: str, content: str) -> tuple:
    feed = DCM if "dcm" in name.lower() else DSP
    header, records = parse_csv(content)
    column_indices = [header.index(column) for column in feed.cells if column in header]
    missing = [c for c in feed.cells if c not in header]
    extra = [c for c in header if c not in feed.cells]
    ragged_count = sum(len(record) != len(header) for record in records)
    return (
        name,
        feed.name,
        missing,
        extra,
        column_indices != sorted(column_indices),
        len(records),
        ragged_count,
    )


@pytest.fixture(scope="module")
def messy_files() -> dict[str, str]:
    """Generate synthetic files covering the edge cases of the CSV format."""
    rng = random.Random(11)
    single_line_values = [
        "",
        " ",
        "NA",
        "12",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "#tag",
        "春🎈",
        "null",
    ]
    multiline_values = [
        "two\nlines",
        "cr\r\nlf",
        "\n",
        'x"\n"y',
        "a\n\nb,c",
        "lone\rreturn",
    ]

    def format_csv_row(cells, quote_all):
        def needs_quotes(cell):
            return quote_all or any(char in cell for char in ',"\r\n')

        return ",".join(
            '"' + cell.replace('"', '""') + '"' if needs_quotes(cell) else cell
            for cell in cells
        )

    files = {
        "empty.csv": "",
        "only header.csv": DSP_HEADER,
        "semicolons.csv": "date;cost\n1;2\n",
        "bom.csv": "\ufeff",
    }
    for i in range(60):
        header = list(DSP.cells)
        if i % 2:
            header += rng.sample(["extra", "cost", "", "odd,\nname"], rng.randint(0, 2))
            rng.shuffle(header)
            header = header[rng.random() < 0.2 :]
        values = single_line_values + multiline_values * (i % 3 == 0)
        records = [
            rng.choices(values, k=len(header) + rng.choice([0, 0, 0, 1, -1, -4]))
            for _ in range(12)
        ]
        records.insert(5, header if i % 7 == 0 else [])
        quote_all = i % 5 == 4
        text = "".join(
            format_csv_row(cells, quote_all) + rng.choice(["\n", "\r\n"])
            for cells in [header, *records]
        )
        text = rng.choice(["", "\ufeff", "\r\n"]) + (
            text.rstrip("\r\n") if i % 4 == 0 else text
        )
        files[f"{rng.choice(['', 'a b/', 'k=v/'])}file+{i} [x]%20é.csv"] = text
    return files


@pytest.mark.parametrize("prefix", ["", "_hidden/"])
def test_scan_matches_reference_parser_regardless_of_input_splits(
    spark, tmp_path, configure, messy_files, prefix
):
    folder, messy_files = tmp_path / "land [ing] é", {
        prefix + name: text for name, text in messy_files.items()
    }
    for name, content in messy_files.items():
        write_delivery(folder, name, content)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    scan = LandingFolder(spark, str(folder)).scan(DSP, all_files, ScratchSpace(spark))

    assert_rows_equal(scan.lines.drop("arrived_at"), expected_lines(messy_files, DSP))
    headers = {name: parse_csv(content)[0] for name, content in messy_files.items()}
    files_missing_columns = [
        (name,) for name, header in headers.items() if not set(DSP.cells) <= set(header)
    ]
    assert_rows_equal(scan.unreadable.select("file_name"), files_missing_columns)


def test_scan_handles_control_characters_and_very_wide_records(spark, tmp_path):
    # These synthetic records are deliberately malformed.
    records = ['"a\0b",1', "\ufeffd,1", "a\uffffb,1", "x," * 30_000]
    files = {f"{i}.csv": f"{DSP_HEADER}\n{record}" for i, record in enumerate(records)}
    for name, content in files.items():
        write_delivery(tmp_path, name, content)
    scan = LandingFolder(spark, str(tmp_path)).scan(DSP, all_files, ScratchSpace(spark))
    assert_rows_equal(scan.lines.drop("arrived_at"), expected_lines(files, DSP))


@pytest.mark.parametrize(
    "column, arrival", [(None, make_timestamp(1)), ("arrived_at", make_timestamp(9, 5))]
)
def test_arrival_column_is_used_only_when_configured(spark, tmp_path, column, arrival):
    write_delivery(
        tmp_path, "p.plain.csv", DSP_HEADER, "d,1,c,2,3,4", arrived_at=make_timestamp(3)
    )
    write_delivery(
        tmp_path,
        "p.stamped.csv",
        f"arrived_at,{DSP_HEADER}",
        "2026-02-09T05:00:00Z,d,1,c,2,3,4",
    )
    scan = LandingFolder(spark, str(tmp_path), arrival_column=column).scan(
        DSP, all_files, ScratchSpace(spark)
    )
    assert_rows_equal(
        scan.lines.select("file_name", "arrived_at"),
        [("p.plain.csv", make_timestamp(3)), ("p.stamped.csv", arrival)],
    )


def test_files_excluded_by_name_or_arrival_time_are_not_read(spark, tmp_path):
    for name, arrival in {
        "other.csv": make_timestamp(5),
        "p.old.csv": make_timestamp(2),
        "p.new.csv": make_timestamp(3),
    }.items():
        write_delivery(tmp_path, name, DSP_HEADER, "d,1,c,2,3,4", arrived_at=arrival)
    landing = LandingFolder(spark, str(tmp_path))
    pages = landing.pages(
        DSP,
        arrived_after(make_timestamp(2), names_containing("p."))(
            landing.deliveries(DSP)
        ),
    )
    scan = next(pages)
    assert [path.rpartition("/")[2] for path in scan.lines.inputFiles()] == [
        "p.new.csv"
    ]
    assert_rows_equal(scan.lines.select("file_name"), [("p.new.csv",)])


def test_inch_marks_do_not_start_quoted_fields_in_multiline_csv(spark, tmp_path):
    write_delivery(
        tmp_path,
        "tv.csv",
        DSP_HEADER,
        'd,1,tv 32" a,2,3,4',
        'd,1,"two\nlines",2,3,4',
        'd,1,tv 40" b,2,3,4',
    )
    scan = LandingFolder(spark, str(tmp_path)).scan(DSP, all_files, ScratchSpace(spark))
    assert_rows_equal(
        scan.lines.select("campaign", "cost"),
        [('tv 32" a', "4"), ("two\nlines", "4"), ('tv 40" b', "4")],
    )


def test_file_with_unclosed_quote_is_unreadable(spark, tmp_path):
    write_delivery(
        tmp_path, "cut.csv", DSP_HEADER, 'd,1,"never closed,2,3,4', "d,1,c,2,3,4"
    )
    write_delivery(tmp_path, "inches.csv", DSP_HEADER, 'd,1,5" banner,2,3,4')
    scan = LandingFolder(spark, str(tmp_path)).scan(DSP, all_files, ScratchSpace(spark))
    assert_rows_equal(scan.lines.select("campaign"), [('5" banner',)])
    assert_rows_equal(
        scan.unreadable, [("cut.csv", "unclosed quote", 2, make_timestamp(1))]
    )


def test_listing_includes_all_files_and_excludes_directories(spark, tmp_path):
    folder = tmp_path / "land [ing] é+%"
    files = {
        "a+b (1).CSV": "é",
        "empty.csv": "",
        "_hidden": "x",
        "deep/er/notes [2].txt": "abc",
        "x.csv.part": "ab",
    }
    for name, content in files.items():
        write_delivery(folder, name, content)
    (folder / "no files").mkdir()
    assert_rows_equal(
        LandingFolder(spark, str(folder)).listing(),
        [
            (
                name,
                len(content.encode()),
                (
                    "text/csv"
                    if name.lower().endswith(".csv")
                    else "application/octet-stream"
                ),
            )
            for name, content in files.items()
        ],
    )


def test_layout_audit_matches_reference_parser(spark, messy_files):
    uploads_df = create_local_df(
        spark,
        CSV_UPLOADS,
        ({"file_name": n, "content": c} for n, c in messy_files.items()),
    )
    assert_rows_equal(
        audit_csv_layouts(uploads_df),
        [expected_layout(*file) for file in messy_files.items()],
    )


def test_layout_audit_matches_reference_parser_on_sample_uploads(spark, small_data):
    uploads = collect_rows(ExportReader(spark, small_data).read(CSV_UPLOADS))
    assert_rows_equal(
        check_csv_layouts(spark, small_data),
        [expected_layout(*upload) for upload in uploads],
    )
