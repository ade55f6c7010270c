from __future__ import annotations

import json

import pytest

from spendloom.cli import build_parser, main
from spendloom.model import DCM, DSP
from tests.builders import DCM_HEADER, DSP_HEADER, make_timestamp, write_delivery, lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command against the test store and parses its JSON output rows."""

    def run_command(command, *args, **folders):
        options = [
            f"--{option}={tmp_path / folder}"
            for option, folder in {"store": "store", **folders}.items()
        ]
        main([command, *args, *options])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def write_both_feeds(folder):
    placements = [
        "2026-01-01,1,fizz,11,video,100,3,9",
        "2026-01-01,1,fizz,12,banner,50,4,9",
    ]
    write_delivery(folder, "dcm.csv", DCM_HEADER, *placements)
    write_delivery(folder, "bidx.csv", DSP_HEADER, "2026-01-01,9,fizz_buy,140,6,2.5")


def test_end_to_end_from_landing_files_to_dashboard_page(run, tmp_path):
    write_both_feeds(tmp_path / "landing")
    rule_change = {
        "change_id": 1,
        "change_type": "add",
        "pattern": "fizz",
        "brand": "Fizz",
        "use_campaign": True,
    }
    write_delivery(
        tmp_path,
        "changes.json",
        json.dumps({**rule_change, "changed_at": make_timestamp(1).isoformat()}),
    )

    run("init")
    run("load", "all", landing="landing")
    assert [row["brand"] for row in run("show", "report")] == ["unidentified brand"]
    assert [row["id"] for row in run("rules", changes="changes.json")] == [1]
    run("reset")
    (row,) = run(
        "view", "--search", "FIZZ buy", "--start", "2026-1-1", "--page", "last"
    )
    assert (
        row["row_no"],
        row["brand"],
        row["ad_clicks"],
        row["dsp_cost"],
        row["rows_found"],
    ) == (1, "Fizz", 7, 5.0, 1)
    run("export", "--end", "2026-01-01", out="json")
    assert [
        json.loads(path.read_text())["brand"] for path in tmp_path.glob("json/*.json")
    ] == ["Fizz"]


def test_load_reports_file_counts_and_queried_rows_have_stable_ids(run, tmp_path):
    write_both_feeds(tmp_path / "landing")
    write_delivery(
        tmp_path / "landing", "zap.csv", DSP_HEADER, "total,9,fizz_buy,140,6,2.5"
    )
    assert run("load", "all", landing="landing") == [{"loaded": 2, "rejected": 1}]
    ids = {(row["feed"], row["id"]) for row in run("query", "classify_first_match")}
    assert len(ids) == 3 and all(row_id > 0 for _, row_id in ids)

    assert run("update", landing="landing") == [{"loaded": 0, "rejected": 0}]
    for path in (tmp_path / "landing").iterdir():
        path.touch()
    assert run("update", landing="landing") == [{"loaded": 2, "rejected": 1}]
    assert {
        (row["feed"], row["id"]) for row in run("query", "classify_first_match")
    } == ids
    assert len(run("query", "control_totals", "--limit", "2")) == 2
    with pytest.raises(SystemExit, match="every file was rejected"):
        run("load", "dsp", "--provider", "zap", landing="landing")


def test_drain_then_retry_and_withdraw_with_custom_date_format(run, tmp_path):
    write_delivery(
        tmp_path / "landing", "bidx.1.csv", DSP_HEADER, "01/02/2026,9,fizz,1,1,1"
    )
    write_delivery(
        tmp_path / "landing", "bidx.2.csv", DSP_HEADER, "2026-01-02,9,fizz,1,1,2"
    )
    date_format_args = ("--date-format", "MM/dd/yyyy")
    assert [row["outcome"] for row in run("drain", landing="landing")] == [
        "rejected",
        "archived",
    ]
    assert run("retry", *date_format_args, landing="landing") == [
        {"loaded": 1, "rejected": 0}
    ]
    (row,) = run(
        "withdraw", "--file", "bidx.2.csv", *date_format_args, landing="landing"
    )
    assert (row["change"], row["restored_file"], row["cost"]) == (
        "restored",
        "bidx.1.csv",
        1.0,
    )


def test_rules_check_does_not_apply_changes(run, tmp_path):
    rule_change = {
        "change_id": 1,
        "change_type": "add",
        "pattern": "^[[:digit:]]+",
        "changed_at": make_timestamp(1).isoformat(),
    }
    write_delivery(tmp_path, "changes.json", json.dumps(rule_change))
    assert [
        row["problem"] for row in run("rules", "--check", changes="changes.json")
    ] == ["posix_class"]
    assert run("rules") == []


def test_watch_folder_then_load_by_pattern(run, tmp_path):
    write_both_feeds(tmp_path / "landing")
    run("watch", landing="landing", checkpoint="checkpoint")
    write_delivery(
        tmp_path / "backfill",
        "export 7.csv",
        DSP_HEADER,
        "2026-01-01,9,fizz_buy,140,6,4.0",
    )
    run("load", "dsp", "--pattern", r"^export \d", landing="backfill")
    run("repair")
    run("report", "--changed-days")
    assert [row["dsp_cost"] for row in run("show", "report")] == [8.0]
    assert {row["table_name"]: row["row_count"] for row in run("status")}[
        "dcm_classified"
    ] == 2


def test_monitor_writes_output_table(spark, run, tmp_path):
    for feed, records in [(DCM, []), (DSP, ["2026-01-01|9|fizz_buy|140|6|2.5"])]:
        lines(spark, feed, {"a": records}).write.parquet(
            str(tmp_path / "lines" / feed.name)
        )
    run("monitor", "feed_readiness", lines="lines", checkpoint="checkpoint")
    assert [row["status"] for row in run("show", "feed_readiness")] == [
        "waiting_for_dcm"
    ]


def test_check_reports_unloadable_files(spark, tmp_path, capsys):
    write_delivery(
        tmp_path, "dcm.csv", DCM_HEADER, "2026-01-01,1,fizz,11,video,many,3,9"
    )
    write_delivery(tmp_path, "bidx.csv", DSP_HEADER, "2026-01-01,9,fizz_buy,140,6,2.5")
    write_delivery(tmp_path, "bidx.2.csv")
    write_delivery(tmp_path, "DCM_late.csv", DCM_HEADER)
    main(["check", "--landing", str(tmp_path)])
    problems = map(json.loads, capsys.readouterr().out.splitlines())
    assert {problem["file_name"]: problem["reason"] for problem in problems} == {
        "DCM_late.csv": "unclaimed",
        "bidx.2.csv": "empty",
        "dcm.csv": "bad_number in impressions",
    }


def test_query_writes_results_to_parquet(spark, tiny_data, tmp_path):
    main(
        [
            "query",
            "discover_providers",
            "--data",
            tiny_data,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "provider",
        "file_count",
        "size_bytes",
    ]


def test_run_time_without_timezone_defaults_to_utc():
    assert build_parser().parse_args(
        ["report", "--store", "s", "--run-time", "2026-02-03T04:00"]
    ).run_time == make_timestamp(3, 4)


@pytest.mark.parametrize(
    "arguments", [[], ["load", "dcm"], ["query", "unknown", "--data", "d"]]
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)
