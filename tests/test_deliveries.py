from __future__ import annotations

import pytest

from spendloom.audits.deliveries import duplicate_deliveries
from spendloom.model import DCM, DSP, LANDING_FILES
from spendloom.operators.deliveries import BY_NAME, validate_files, get_latest_per_key
from spendloom.operators.selection import Workers, discover_providers, names_matching
from spendloom.sources.local_rows import create_local_df
from spendloom.sources.scratch import ScratchSpace
from tests.builders import make_timestamp, lines
from tests.compare import assert_rows_equal

LANDING_FILE_NAMES = [
    "old/",
    "🎈/bidx.bidx",
    "bidx.1.csv",
    "bidx.2.csv",
    "bidxgo.csv",
    "a+b.csv",
    "aab/x",
    "DCM.csv",
    ".keep",
]


@pytest.fixture
def listing(spark):
    return create_local_df(
        spark,
        LANDING_FILES,
        ({"file_name": name, "size_bytes": 10} for name in LANDING_FILE_NAMES),
    )


@pytest.mark.parametrize(
    "feed, key",
    [(DCM, "2026-01-01|7|fizz_cola|70|bidx_video"), (DSP, "2026-01-01|7|fizz_cola")],
)
def test_files_are_validated_independently(spark, feed, key):
    files = {
        "good": [f"{key}|100.5|3|4.25"],
        "blank metrics": [f"{key}|NaN||"],
        "repeated line": [f"{key}|100|0|4", f"{key}|1e2||4.0"],
        "conflict": [f"{key}|100|3|4", f"{key}|100|3|5", f"{key}x|1|1|1"],
        "no name": [f"{key}|100|3|4", f"{key.rpartition('|')[0]}||1|1|1"],
    }
    valid_df, rejected_df = validate_files(
        lines(spark, feed, files), feed, ScratchSpace(spark)
    )

    assert valid_df.select(*feed.cells).dtypes == list(feed.cells.items())
    assert_rows_equal(
        valid_df.select("file_name", *feed.metrics),
        [
            ("good", 100.5, 3, 4.25),
            ("blank metrics", 0.0, 0, 0.0),
            ("repeated line", 100.0, 0, 4.0),
        ],
    )
    assert_rows_equal(
        rejected_df,
        [
            ("conflict", "key_conflict", 2, make_timestamp(1)),
            ("no name", f"missing in {feed.names[-1]}", 1, make_timestamp(1)),
        ],
    )


def test_deduplication_takes_all_metrics_from_last_file_by_name(spark):
    files = {
        "b": ["2026-1-1|7|fizz||2|"],
        "a": ["2026-01-01|7|fizz|9|9|9"],
        "B": ["2026-01-01|7|Fizz|5|5|5"],
    }
    valid_df = validate_files(lines(spark, DSP, files), DSP, ScratchSpace(spark)).sound
    assert_rows_equal(
        get_latest_per_key(valid_df, DSP, BY_NAME).drop("date", "campaign_id"),
        [("fizz", 0.0, 2, 0.0, "b"), ("Fizz", 5.0, 5, 5.0, "B")],
    )


def test_duplicate_deliveries_require_same_lines_and_occurrence_counts(spark):
    line_1, line_2 = "d|1|a|1|1|1", "d|2|b|2|2|2"
    files = {
        "a": [line_1, line_2, line_2],
        "b": [line_2, line_1, line_2],
        "c": [line_1, line_1, line_2],
        "null": ["d|1"],
        "empty": ["d|1|"],
    }
    assert_rows_equal(
        duplicate_deliveries(lines(spark, DSP, files), DSP),
        [("b", make_timestamp(1), "a", make_timestamp(1), 3)],
    )


def test_providers_are_top_level_names_up_to_the_first_dot(listing):
    assert_rows_equal(
        discover_providers(listing),
        [("bidx", 2, 20), ("bidxgo", 1, 10), ("a+b", 1, 10)],
    )


def test_files_can_be_selected_by_pattern(listing):
    assert_rows_equal(
        names_matching(r"^bidx\.")(listing).select("file_name"),
        [("bidx.1.csv",), ("bidx.2.csv",)],
    )


@pytest.mark.parametrize("max_inline", [100, 0], ids=["few workers", "many workers"])
def test_files_are_assigned_to_workers_by_name_substring(listing, max_inline):
    workers = Workers(
        discover_providers(listing).selectExpr("provider AS worker"), max_inline
    )
    expected = [
        (name, [worker for worker in ("a+b", "bidx", "bidxgo") if worker in name])
        for name in LANDING_FILE_NAMES
    ]
    assert_rows_equal(workers.assign(listing.select("file_name")), expected)
    assert_rows_equal(
        workers.select(listing).select("file_name"),
        [(name,) for name, assigned_workers in expected if assigned_workers],
    )
