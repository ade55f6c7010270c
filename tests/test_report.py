from __future__ import annotations

import json

import pytest

from spendloom.audits.report import compute_report_freshness
from spendloom.model import DCM, DSP, REPORT
from spendloom.operators.browse import DateRange, Page, get_page, search
from spendloom.operators.report import additive_report, report_rows
from spendloom.operators.upsert import last_update, with_audit_timestamps
from spendloom.sources.exports import ExportReader
from spendloom.sources.json_files import write_report_json
from spendloom.sources.local_rows import create_local_df, create_empty_df
from tests.builders import make_timestamp, day, make_facts
from tests.compare import assert_rows_equal, collect_rows

COLA_LABELS = ("Fizz", "Cola", "BidX")
COMPARED_COLUMNS = [
    "ad_campaign",
    "dsp_campaign",
    "ad_impressions",
    "ad_clicks",
    "dsp_clicks",
    "dsp_cost",
]


@pytest.fixture
def sides(spark):
    dcm_df = make_facts(
        spark,
        DCM,
        (day(1), 1, "cola", 11, "video", 100.0, 10, 1.5, *COLA_LABELS),
        (day(1), 1, "cola", 12, "banner", 200.0, 20, 2.5, *COLA_LABELS),
        (day(1), 2, "lime", 13, "video", 800.0, 80, 8.0, "Fizz", "Cola", "BidX "),
    )
    dsp_df = make_facts(
        spark,
        DSP,
        (day(1), 91, "cola_video", 1000.0, 11, 50.0, *COLA_LABELS),
        (day(1), 92, "cola_banner", 2000.0, 22, 70.0, *COLA_LABELS),
        (day(2), 92, "cola_banner", 4000.0, 44, 90.0, *COLA_LABELS),
    )
    return dcm_df, dsp_df


@pytest.mark.parametrize(
    "campaigns_per_slice", [100, 1], ids=["whole groups", "sliced groups"]
)
def test_join_fanout_counts_each_row_once_per_match(sides, campaigns_per_slice):
    assert_rows_equal(
        report_rows(*sides, campaigns_per_slice=campaigns_per_slice).select(
            COMPARED_COLUMNS
        ),
        [
            ("cola", "cola_video", 300.0, 30, 22, 100.0),
            ("cola", "cola_banner", 300.0, 30, 44, 140.0),
            ("lime", None, 800.0, 80, None, None),
        ],
    )


def test_splitting_skewed_group_preserves_results(spark):
    dcm_df = make_facts(
        spark,
        DCM,
        *(
            (day(1), i % 9, "ad", i, "p", 1.0 * i, i, 1.0, *COLA_LABELS)
            for i in range(30)
        ),
    )
    dsp_df = make_facts(
        spark,
        DSP,
        *((day(1), i % 35, "buy", 1.0, i, 0.5 * i, *COLA_LABELS) for i in range(40)),
    )
    expected_rows = collect_rows(report_rows(dcm_df, dsp_df))
    assert len(expected_rows) == 9 * 35
    assert_rows_equal(report_rows(dcm_df, dsp_df, campaigns_per_slice=1), expected_rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "ad_campaigns, platform_campaigns", [(1_000, 1_000), (20_000, 50), (50, 20_000)]
)
def test_each_task_outputs_at_most_a_quarter_of_skewed_group(
    spark, configure, ad_campaigns, platform_campaigns, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    shared_exprs = [
        "DATE '2026-01-01' AS date",
        *(f"'x' AS {name}" for name in ("brand", "sub_brand", "dsp", "campaign")),
    ]
    dcm_df, dsp_df = (
        spark.range(count).selectExpr(
            *shared_exprs, *(f"id AS {name}" for name in ("campaign_id", *feed.metrics))
        )
        for feed, count in ((DCM, ad_campaigns), (DSP, platform_campaigns))
    )
    task_counts_df = (
        report_rows(dcm_df, dsp_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    rows_per_task = [count for _, count in task_counts_df.collect()]
    assert (
        sum(rows_per_task)
        == ad_campaigns * platform_campaigns
        >= 4 * max(rows_per_task)
    )


def test_report_with_fanout_disabled_and_unmatched_rows_zero_filled(sides):
    assert_rows_equal(
        report_rows(*sides, fanout=False, unmatched="zero").select(COMPARED_COLUMNS),
        [
            ("cola", "cola_video", 300.0, 30, 11, 50.0),
            ("cola", "cola_banner", 300.0, 30, 22, 70.0),
            ("lime", "", 800.0, 80, 0, 0.0),
        ],
    )


def test_additive_report_totals_match_both_feeds(sides):
    totals_df = additive_report(*sides).selectExpr(
        "sum(ad_clicks)", "sum(dsp_clicks)", "sum(dsp_cost)"
    )
    assert_rows_equal(totals_df, [(10 + 20 + 80, 11 + 22 + 44, 50 + 70 + 90)])


def test_unmatched_row_raises_in_error_mode(sides):
    with pytest.raises(Exception, match="no platform facts for lime on 2026-01-01"):
        report_rows(*sides, unmatched="error").collect()


def test_empty_report_fails_freshness_check(spark, sides):
    assert_rows_equal(
        compute_report_freshness(
            last_update(create_empty_df(spark, REPORT.schema)), *sides
        ),
        [("fail", None, 3, 3, 2)],
    )


def test_json_objects_have_all_fields(sides, tmp_path):
    write_report_json(
        with_audit_timestamps(report_rows(*sides), make_timestamp(3, 23)).filter(
            "dsp_cost IS NULL"
        ),
        str(tmp_path / "out"),
    )
    (exported,) = [
        json.loads(line)
        for path in tmp_path.glob("out/*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(exported) == 16
    assert (exported["date"], exported["updated_at"]) == (
        "2026-01-01T00:00:00",
        "2026-02-03T23:00:00",
    )
    assert (exported["dsp"], exported["ad_clicks"], exported["dsp_cost"]) == (
        "BidX ",
        80,
        None,
    )


@pytest.mark.parametrize(
    "text", [None, "", "junk", "2026-02-30", " 2026-01-05", "2026-01-05T00:00"]
)
def test_malformed_date_bound_is_ignored(text):
    assert DateRange.parse(text, "2026-1-7") == DateRange(None, day(7))


@pytest.mark.parametrize(
    "text, ids",
    [
        ("", [1, 2]),
        ("ÖL 01-05", [1]),
        ("ölcola", []),
        ("50% (", [2]),
        ("23456789.5", [2]),
        ("null", []),
        ("c.la", []),
    ],
)
def test_search(spark, text, ids):
    rows = [
        {"id": 1, "date": day(5), "brand": "Öl", "sub_brand": "Cola"},
        {
            "id": 2,
            "date": day(6),
            "brand": "Öl",
            "ad_campaign": "50% off (test)",
            "dsp_cost": 123456789.5,
        },
    ]
    assert (
        sorted(
            row.id
            for row in search(create_local_df(spark, REPORT, rows), text).collect()
        )
        == ids
    )


def test_pagination_by_number_and_last_matches_full_sort(spark, tiny_data):
    report_df = ExportReader(spark, tiny_data).read(REPORT)
    last_page_number = -(-report_df.count() // 7)
    last_page_rows = collect_rows(
        get_page(report_df, Page("dsp_campaign", True, last_page_number, 7))
    )
    assert 0 < len(last_page_rows) <= 7
    assert_rows_equal(
        get_page(report_df, Page("dsp_campaign", True, "last", 7)), last_page_rows
    )
    sorted_rows = collect_rows(
        report_df.orderBy(report_df.dsp_campaign.desc(), *REPORT.key)
    )
    assert_rows_equal(
        [row[1:] for row in last_page_rows], sorted_rows[7 * (last_page_number - 1) :]
    )
    assert_rows_equal(
        get_page(report_df, Page(number=last_page_number + 1, size=7)), []
    )
    assert_rows_equal(
        get_page(create_empty_df(spark, REPORT.schema), Page(number="last")), []
    )


@pytest.mark.parametrize(
    "request_", [{"sort_by": "id; DROP"}, {"number": 0}, {"size": 0}]
)
def test_invalid_page_request_is_rejected(request_):
    with pytest.raises(ValueError):
        Page(**request_)
