from __future__ import annotations

import math
import random
import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

from spendloom.functions import cells
from spendloom.functions.sql import literal
from spendloom.model import DCM, DSP, Table
from spendloom.operators.lines import explode_invalid_cells, invalid_lines, type_lines
from spendloom.sources.local_rows import create_local_df
from tests.builders import day, lines
from tests.compare import assert_rows_equal, collect_rows

CELLS = Table("cells", {"cell": "string"}, ("cell",))


def evaluate(spark, inputs, *expressions):
    df = create_local_df(spark, CELLS, ({"cell": text} for text in inputs)).repartition(
        1
    )
    return {
        text: tuple(values)
        for text, *values in collect_rows(df.selectExpr("cell", *expressions))
    }


def test_number_parsing(spark):
    expected = {
        "118": (118, 118.0),
        " 12.7 ": (12, 12.7),
        "-12.7": (-12, -12.7),
        "+.5": (0, 0.5),
        "5.": (5, 5.0),
        "1.204E+03": (1204, 1204.0),
        "0.00120e5": (120, 120.0),
        "9007199254740993.0": (9007199254740993, 9007199254740992.0),
        "0.99999999999999999999999999": (0, 1.0),
        "-9223372036854775808.9": (-(2**63), -(2.0**63)),
        "9223372036854775808": (None, 2.0**63),
        "1e400": (None, None),
        "0e999999999999": (0, 0.0),
        "1e-999999999999": (0, 0.0),
        **dict.fromkeys([None, "", "  ", "NA", " N/A", "NaN", "null"], (0, 0.0)),
        **dict.fromkeys(
            [
                "na",
                "NULL",
                "1,204",
                "7d",
                "Infinity",
                "\t5",
                "5\n",
                "٣",
                ".",
                "1e",
                "- 1",
            ],
            (None, None),
        ),
    }
    assert (
        evaluate(spark, expected, cells.to_bigint("cell"), cells.to_double("cell"))
        == expected
    )


def test_number_parsing_matches_exact_arithmetic_on_random_inputs(spark):
    def reference_parse(text):
        if not text.strip(" "):
            return 0, 0.0
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None, None
        if math.isinf(float(text)):
            return None, None
        integer_part = int(Decimal(text)) if float(text) else 0
        return (integer_part if -(2**63) <= integer_part < 2**63 else None), float(text)

    rng = random.Random(5)
    tokens = [
        "0",
        "00",
        "1",
        "7",
        "9999999999",
        "12345",
        ".",
        ".",
        "e",
        "e-",
        "-",
        "+",
        " ",
    ]
    inputs = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(6000)}
    assert evaluate(
        spark, inputs, cells.to_bigint("cell"), cells.to_double("cell")
    ) == {t: reference_parse(t) for t in inputs}


def test_date_parsing(spark):
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-01",
        " 2026-01-05",
        "2026-01-05\n",
        "26-1-5",
        "2026-1-5T10",
        "0000-1-1",
    ]
    expected = {
        "2026-1-5": (day(5),),
        "2024-02-29": (date(2024, 2, 29),),
        **dict.fromkeys(invalid_dates, (None,)),
    }
    assert evaluate(spark, expected, cells.to_date("cell")) == expected


def test_feed_accepts_additional_date_formats(spark):
    feed = replace(DSP, date_formats=("dd.MM.yyyy",))
    lines_df = lines(
        spark,
        feed,
        {"a": ["05.01.2026|1|x|1|1|1", "2026-01-06|1|x|1|1|1", "soon|1|x|1|1|1"]},
    )
    assert_rows_equal(
        type_lines(lines_df, feed).select("date"), [(day(5),), (day(6),), (None,)]
    )


def test_date_parser_is_guarded_by_format_specific_regex():
    samples_by_format = {
        "MM/dd/yyyy": "04/07/2026",
        "yyyyMMdd": "20260407",
        "dd MMM yyyy": "07 Apr 2026",
    }
    for pattern, sample in samples_by_format.items():
        assert [
            text
            for text in samples_by_format.values()
            if re.search(cells.date_format_to_regex(pattern), text)
        ] == [sample]
        assert cells.date_format_to_regex(pattern) in cells.to_date("cell", [pattern])


def test_date_format_regex_does_not_reject_parseable_dates(spark):
    patterns = [
        "MM/dd/yyyy",
        "yyyyMMdd",
        "dd MMM yyyy",
        "MMMM d, y",
        "d.M.yy",
        "ddMMMyyyy",
        "yyyy'x'DDD",
        "d-M-y[ ]",
    ]
    inputs = [
        "04/07/2026",
        "20260407",
        "07 aPR 2026",
        "April 7, 2026",
        "7.4.26",
        "07Apr2026",
        "2026x097",
        "7-4-2026 ",
    ]
    inputs += [
        "02/30/2026",
        "04/07/+12026",
        "04/07/0000",
        " 20260407",
        "20260407\n",
        "4/7/2026",
        "",
        None,
    ]
    parse_exprs = [f"try_to_date(cell, {literal(pattern)})" for pattern in patterns]
    expected = evaluate(
        spark,
        inputs,
        *(f"string(IF(year({expr}) >= 1, {expr}, NULL))" for expr in parse_exprs),
    )
    assert (
        evaluate(
            spark,
            inputs,
            *(f"string({cells.to_date('cell', [pattern])})" for pattern in patterns),
        )
        == expected
    )
    assert all("2026-04-07" in parsed_dates for parsed_dates in zip(*expected.values()))


def test_reports_every_invalid_cell(spark):
    long_name = "🎈" * 76
    records = [
        f"2026-01-01||   |NA|{'🎈' * 75}|||",
        f"|x||1|{long_name}|1|1|1",
        "2026-13-01|1|a|1|b|1|1e30|1",
    ]
    assert_rows_equal(
        explode_invalid_cells(
            invalid_lines(lines(spark, DCM, {"a": records}), DCM)
        ).drop("file_name"),
        [
            (2, "date", "missing", ""),
            (2, "campaign_id", "bad_number", "x"),
            (2, "campaign", "missing", ""),
            (2, "placement", "too_long", long_name),
            (3, "date", "bad_date", "2026-13-01"),
            (3, "clicks", "bad_number", "1e30"),
        ],
    )


def test_string_literals_are_not_interpreted_as_sql(spark):
    inputs = ["it's", "back\\slash", "${spark.master}", "a\nb", "зельco", "', 'x", ""]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs
