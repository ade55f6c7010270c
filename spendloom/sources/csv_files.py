"""Read delivered CSV files, mapping columns to a feed's declared schema by header name.

``spark.read.csv`` binds columns by position, so a single scan would silently swap the columns of a reordered
file, and its multiline mode reads each file in one task and mishandles mixed line endings. Here the files are
scanned as splittable text and parsed with ``from_csv``. A cheap profiling pass finds the files that need special
handling: those with a nonstandard header have their fields extracted by index, and only those with quoted line
breaks are sorted, block by block, to reassemble their records. Even those files are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendloom.functions import csv_text
from spendloom.functions.sql import evaluate_once, literal, struct
from spendloom.model import Feed
from spendloom.operators.relational import aggregate, join_null_safe, stack
from spendloom.sources.filesystem import Folder, escape_glob, multi_path_reader
from spendloom.sources.local_rows import create_empty_df
from spendloom.sources.scratch import ScratchSpace


class FeedScan(NamedTuple):
    """Parsed ``lines`` from the readable files, plus the ``unreadable`` files in the ``Feed.rejected`` schema.

    Each line has ``file_name``, ``arrived_at`` and the feed's columns as strings.
    """

    lines: DataFrame
    unreadable: DataFrame


def read_text(root: Folder, names: Sequence[str]) -> DataFrame:
    """Read the named files under ``root`` as text lines with source file metadata."""
    if not names:
        return create_empty_df(
            root.spark,
            "file_name string, arrived_at timestamp, block_start bigint, line string",
        )
    uri = "_metadata.file_path"
    path = f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    return (
        multi_path_reader(root.spark)
        .text([escape_glob(root / name) for name in names], lineSep="\n")
        .selectExpr(
            f"substring({path}, {len(root.path) + 2}) AS file_name",
            "_metadata.file_modification_time AS arrived_at",
            "_metadata.file_block_start AS block_start",
            "value AS line",
        )
    )


def parse_feed_files(
    files: DataFrame,
    text: DataFrame,
    feed: Feed,
    scratch: ScratchSpace,
    arrival_column: str | None = None,
) -> FeedScan:
    """Parse the full ``text`` of ``files`` into feed lines. A file without text may carry a rejection ``reason``.

    Duplicate header names resolve to the first occurrence, extra columns are ignored, and empty or missing fields
    are null. A file that is empty or lacks a feed column is unreadable. A line's arrival time defaults to its file's,
    unless the line has an ISO 8601 timestamp in ``arrival_column``.
    """
    is_nonstandard = f"needs_order OR is_odd OR header != {_expected_header_sql(feed)}"
    observation = Observation()
    any_needs_order = F.expr(
        f"max(IF({is_nonstandard}, needs_order, NULL)) AS any_needs_order"
    )
    all_layouts = scratch.materialize(
        _profile_files(text, feed, arrival_column).observe(observation, any_needs_order)
    )
    layouts = all_layouts.filter(is_nonstandard)
    files_without_text = files.join(all_layouts, "file_name", "left_anti").fillna(
        {"reason": "empty"}
    )
    rejections = [files_without_text.selectExpr("*", "0L AS line_count")]
    if observation.get["any_needs_order"] is None:
        standard_records = _lines_to_records(text).filter(
            f"record != {_expected_header_sql(feed)}"
        )
        lines = standard_records.selectExpr(
            "file_name", "arrived_at", f"inline(array({_from_csv_sql(feed)}))"
        )
    else:
        record_dfs = [_select_single_line_records(text, layouts, feed)]
        rejections.append(
            _files_with_missing_columns(layouts.filter("NOT needs_order"))
        )
        if observation.get["any_needs_order"]:
            indexed_lines = _with_line_position(text).join(
                layouts.filter("needs_order"), "file_name", "left_semi"
            )
            assembled, unclosed = _assemble_multiline_records(indexed_lines, scratch)
            headers = _detect_layouts(
                assembled, feed, arrival_column, "min(position) AS header_position"
            )
            records_with_layout = join_null_safe(
                assembled, headers.drop("arrived_at"), ["file_name"]
            )
            record_dfs.append(
                records_with_layout.filter(
                    "position > header_position AND size(missing) = 0"
                )
            )
            rejections += [
                _files_with_missing_columns(headers),
                unclosed.selectExpr("*", "'unclosed quote' AS reason"),
            ]
        lines = stack(_parse_records(df, feed) for df in record_dfs)
    return FeedScan(
        lines, stack(df.selectExpr(*feed.rejected.columns) for df in rejections)
    )


def _with_line_position(text: DataFrame) -> DataFrame:
    """Add a ``position`` sort key that orders a file's lines regardless of input splits."""
    return text.selectExpr(
        "*", "struct(block_start, monotonically_increasing_id()) AS position"
    )


def _lines_to_records(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "*", f"{csv_text.strip_carriage_return('line')} AS record"
    ).filter("record != ''")


def _expected_header_sql(feed: Feed) -> str:
    return literal(",".join(feed.cells))


def _from_csv_sql(feed: Feed) -> str:
    return f"""from_csv(record, '{feed.csv_schema}', map('escape', '"'))"""


def _detect_layouts(
    records: DataFrame, feed: Feed, arrival_column: str | None, *extra_aggs: str
) -> DataFrame:
    """Return each file's ``header``, the feed columns ``missing`` from it and the ``positions`` of those present."""
    files = aggregate(
        records,
        ["file_name"],
        "min_by(record, position) AS header",
        "count(*) - 1 AS line_count",
        "max(arrived_at) AS arrived_at",
        *extra_aggs,
    )
    return files.selectExpr(
        "*", evaluate_once(f"{csv_text.split_record('header')} AS names")
    ).selectExpr(
        "* EXCEPT (names)",
        f"{csv_text.absent_names('names', feed.cells)} AS missing",
        f"{csv_text.name_positions('names', filter(None, [*feed.cells, arrival_column]))} AS positions",
    )


def _profile_files(
    text: DataFrame, feed: Feed, arrival_column: str | None
) -> DataFrame:
    """Detect each file's layout and flag files that do not have one standard CSV record per line.

    A split scan can identify a header only by its text, so files that may repeat their header also need ordering.
    """
    is_header_like = " AND ".join(
        f"contains(record, {literal(name)})" for name in feed.cells
    )
    needs_order = f"bool_or({csv_text.has_unclosed_quote('record')}) OR count_if({is_header_like}) > 1"
    has_unsafe_record = f"bool_or({csv_text.is_unsafe_for_csv_parser('record')})"
    flag_aggs = (f"{needs_order} AS needs_order", f"{has_unsafe_record} AS is_odd")
    return _detect_layouts(
        _lines_to_records(_with_line_position(text)), feed, arrival_column, *flag_aggs
    )


def _files_with_missing_columns(layouts: DataFrame) -> DataFrame:
    return layouts.filter("size(missing) > 0").selectExpr(
        "*", "'no column ' || array_join(missing, ', ') AS reason"
    )


def _select_single_line_records(
    text: DataFrame, layouts: DataFrame, feed: Feed
) -> DataFrame:
    return (
        _lines_to_records(text)
        .join(layouts.drop("arrived_at"), "file_name", "left")
        .filter("header IS NULL OR (NOT needs_order AND size(missing) = 0)")
        .filter(f"record != coalesce(header, {_expected_header_sql(feed)})")
    )


def _assemble_multiline_records(
    indexed_lines: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Assemble lines into records. Return the records and the files that have an unclosed quote.

    A line starts a record if it is preceded by an even number of quotes. A block may begin inside or outside a quoted
    field, so records are counted for both cases, and the quote parity of the preceding blocks selects the right count.
    """
    block_window = "OVER (PARTITION BY file_name, block_start ORDER BY position ROWS UNBOUNDED PRECEDING)"
    lines = scratch.materialize(
        indexed_lines.selectExpr("*", f"{csv_text.count_cell_quotes('line')} AS quotes")
        .selectExpr("*", f"(sum(quotes) {block_window} - quotes) % 2 AS parity")
        .selectExpr(
            "*",
            f"sum(1 - parity) {block_window} AS if_outside",
            f"sum(parity) {block_window} AS if_inside",
        )
    )
    prior_window = "OVER (PARTITION BY file_name ORDER BY block_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_aggs = [
        "sum(quotes) AS quotes",
        "max(if_outside) AS if_outside",
        "max(if_inside) AS if_inside",
    ]
    blocks = (
        aggregate(lines, ["file_name", "block_start"], *block_aggs)
        .selectExpr("*", f"coalesce(sum(quotes) {prior_window}, 0) % 2 = 1 AS inside")
        .selectExpr(
            "file_name",
            "block_start",
            "inside",
            f"coalesce(sum(IF(inside, if_inside, if_outside)) {prior_window}, 0) AS records_before",
            "sum(quotes) OVER (PARTITION BY file_name) % 2 = 0 AS is_closed",
        )
    )
    lines_with_offsets = join_null_safe(
        lines, blocks.filter("is_closed"), ["file_name", "block_start"]
    )
    assembled = aggregate(
        lines_with_offsets.selectExpr(
            "*", "records_before + IF(inside, if_inside, if_outside) AS record_no"
        ),
        ["file_name", "record_no", "arrived_at"],
        "array_join(array_sort(collect_list(struct(position, line))).line, chr(10)) AS line",
    )
    records = _lines_to_records(assembled).selectExpr(
        "file_name", "arrived_at", "record_no AS position", "record"
    )
    files = aggregate(
        lines,
        ["file_name", "arrived_at"],
        "sum(quotes) AS quotes",
        "count(*) - 1 AS line_count",
    )
    return scratch.materialize(records), files.filter("quotes % 2 = 1")


def _parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse records using their file's column ``positions``, falling back to the declared schema."""
    row_struct = struct(
        *(
            f"nullif(get(cells, positions[{i}]), '') AS {name}"
            for i, name in enumerate(feed.cells)
        )
    )
    arrival_time = (
        f"try_cast(get(cells, get(positions, {len(feed.cells)})) AS TIMESTAMP)"
    )
    return records.selectExpr(
        "*", f"IF(positions IS NULL, NULL, {csv_text.split_record('record')}) AS cells"
    ).selectExpr(
        "file_name",
        f"coalesce({arrival_time}, arrived_at) AS arrived_at",
        f"inline(array(IF(positions IS NULL, {_from_csv_sql(feed)}, {row_struct})))",
    )
