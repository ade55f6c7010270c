"""Data quality checks on delivered files that can run without loading them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from spendloom.functions import cells, csv_text
from spendloom.functions.sql import evaluate_once, comma_join, struct
from spendloom.functions.times import days_late
from spendloom.model import DCM, DSP, Feed
from spendloom.operators.deliveries import BY_ARRIVAL, BY_NAME
from spendloom.operators.lines import type_lines, valid_lines
from spendloom.operators.relational import (
    aggregate,
    join_null_safe,
    sum_exprs,
    with_totals,
)
from spendloom.operators.selection import Workers


def match_files_to_workers(listing: DataFrame) -> DataFrame:
    """List the ``workers`` that would read each landed file, flagging files with no worker or more than one."""
    assigned = Workers.everyone(listing).assign(listing.selectExpr("file_name"))
    return assigned.selectExpr(
        "*",
        "CASE size(workers) WHEN 0 THEN 'unclaimed' WHEN 1 THEN 'single' ELSE 'shared' END AS status",
    )


def audit_csv_layouts(uploads: DataFrame) -> DataFrame:
    """Compare each file, given as ``file_name`` and full ``content``, with its feed's declared CSV layout."""

    def check_header(check: Callable[[str, Iterable[str]], str]) -> str:
        return f"IF(feed = '{DCM.name}', {check('header', DCM.cells)}, {check('header', DSP.cells)})"

    texts = uploads.selectExpr(
        "file_name",
        f"IF(file_name RLIKE '(?i){DCM.name}', '{DCM.name}', '{DSP.name}') AS feed",
        r"regexp_replace(content, r'\A\x{FEFF}?(?:\r?\n)*+', '') AS text",
    )
    records = (
        rf"array_remove(split({csv_text.mask_quoted_cells('text')}, r'\r?\n'), '')"
    )
    parsed = texts.selectExpr(
        "*", f"{csv_text.extract_first_record('text')} AS first_record"
    ).selectExpr(
        "file_name",
        "feed",
        evaluate_once(
            f"IF(text = '', array(), {csv_text.split_record('first_record')}) AS header",
            f"transform({records}, record -> {csv_text.count_occurrences('record', ',')} + 1) AS widths",
        ),
    )
    with_positions = parsed.selectExpr(
        "*", f"array_remove({check_header(csv_text.name_positions)}, -1) AS positions"
    )
    return with_positions.selectExpr(
        "file_name",
        "feed",
        f"{check_header(csv_text.absent_names)} AS missing_columns",
        f"{check_header(csv_text.other_names)} AS extra_columns",
        "positions != sort_array(positions) AS reordered",
        "CAST(greatest(size(widths) - 1, 0) AS BIGINT) AS record_count",
        "CAST(size(array_remove(widths, size(header))) AS BIGINT) AS ragged_records",
    )


def file_verdicts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return validation status and counts per file. A file is valid if it has no invalid lines or conflicting keys."""
    has_blank = " OR ".join(map(cells.is_blank, feed.numbers))
    typed = type_lines(lines.selectExpr("*", f"{has_blank} AS has_blank"), feed)
    variants = aggregate(
        typed,
        ["file_name", "problem", *feed.cells],
        "count(*) AS lines",
        "count_if(has_blank) AS blanks",
    )
    key_stats = aggregate(
        variants,
        ["file_name", "problem", *feed.key],
        *sum_exprs(["lines", "blanks"]),
        "count(*) AS variants",
    )
    file_stats = aggregate(
        key_stats,
        ["file_name"],
        "sum(lines) AS line_count",
        "sum(IF(problem IS NULL, 0, lines)) AS invalid_lines",
        "sum(IF(problem IS NULL, blanks, 0)) AS zero_filled_lines",
        "sum(IF(problem IS NULL, lines - variants, 0)) AS repeated_lines",
        "count_if(problem IS NULL AND variants > 1) AS conflicting_keys",
    )
    return file_stats.selectExpr(
        "*", "invalid_lines = 0 AND conflicting_keys = 0 AS is_sound"
    )


def key_conflicts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Find raw keys with conflicting metrics within a file, along with their first and last line numbers."""
    variants = aggregate(
        valid_lines(lines, feed),
        ["file_name", *feed.cells],
        "count(*) AS line_count",
        "min(line_no) AS first_line",
        "max(line_no) AS last_line",
    )
    key_stats = aggregate(
        variants,
        ["file_name", *feed.key],
        "count(*) AS variants",
        "sum(line_count) AS line_count",
        "min(first_line) AS first_line",
        "max(last_line) AS last_line",
    )
    return key_stats.filter("variants > 1").selectExpr(
        "file_name", "first_line", *feed.key, "variants", "line_count", "last_line"
    )


def duplicate_deliveries(lines: DataFrame, feed: Feed) -> DataFrame:
    """Find files that duplicate an earlier file, ignoring line order, and pair each with its original.

    A file's fingerprint is the sum of its lines' SHA-256 digests, taken as three 60-bit words. Sums are
    order-independent, account for duplicate lines and are partially aggregated before the shuffle, so files are
    never compared line by line.
    """
    hash_cols = [f"word_{i}" for i in range(3)]
    digests = lines.selectExpr(
        "file_name",
        "arrived_at",
        f"sha2(to_json({struct(*feed.cells)}), 256) AS digest",
    )
    files = aggregate(
        digests,
        ["file_name"],
        "min(arrived_at) AS arrived_at",
        "count(*) AS line_count",
        *(
            f"sum(CAST(conv(substring(digest, {15 * i + 1}, 15), 16, 10) AS DECIMAL(28, 0))) AS {hash_col}"
            for i, hash_col in enumerate(hash_cols)
        ),
    )
    fingerprint_cols = ["line_count", *hash_cols]
    originals = aggregate(
        files, fingerprint_cols, "min(struct(arrived_at, file_name)) AS original"
    )
    duplicates = join_null_safe(files, originals, fingerprint_cols).filter(
        "NOT file_name <=> original.file_name"
    )
    return duplicates.selectExpr(
        "file_name",
        "arrived_at",
        "original.file_name AS original_file",
        "original.arrived_at AS original_arrived_at",
        "line_count",
    )


def find_stale_overwrites(valid_rows: DataFrame, feed: Feed) -> DataFrame:
    """Find file pairs where a load keeps stale metrics because file name order differs from arrival order.

    ``valid_rows`` has one row per valid file and raw key. Only keys whose metrics differ between the files are counted.
    """
    metrics = struct(*feed.metrics)
    key_versions = aggregate(
        valid_rows,
        feed.key,
        f"max({struct(*BY_NAME, f'{metrics} AS figures')}) AS loaded",
        f"max({struct(*BY_ARRIVAL, f'{metrics} AS figures')}) AS latest",
    )
    stale = key_versions.filter("loaded.figures != latest.figures").selectExpr(
        "*", "loaded.file_name AS loaded_file", "latest.file_name AS latest_file"
    )
    return aggregate(
        stale,
        ["loaded_file", "latest_file"],
        "count(*) AS key_count",
        "sum(loaded.figures.impressions) AS loaded_impressions",
        "sum(latest.figures.impressions) AS latest_impressions",
    )


def delivery_lateness(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compute arrival lag statistics and the number of restated keys per date.

    Lags are whole days, so exact percentiles can be computed from a small histogram per date.
    """
    is_restated = " OR ".join(
        f"min({metric}) != max({metric})" for metric in feed.metrics
    )
    key_lags = aggregate(
        valid_lines(lines, feed),
        feed.key,
        f"{days_late('min(arrived_at)')} AS lag",
        f"{is_restated} AS restated",
        "max(arrived_at) AS last_arrival",
    )
    histogram = aggregate(
        key_lags,
        ["date", "lag"],
        "count(*) AS key_count",
        "count_if(restated) AS restated_keys",
        "max(last_arrival) AS last_arrival",
    ).selectExpr(
        "*",
        "sum(key_count) OVER (PARTITION BY date ORDER BY lag) AS keys_so_far",
        "sum(key_count) OVER (PARTITION BY date) AS all_keys",
    )
    return aggregate(
        histogram,
        ["date"],
        *sum_exprs(["key_count", "restated_keys"]),
        "min(IF(100 * keys_so_far >= 50 * all_keys, lag, NULL)) AS median_lag",
        "min(IF(100 * keys_so_far >= 95 * all_keys, lag, NULL)) AS p95_lag",
        "max(lag) AS max_lag",
        "max(last_arrival) AS last_arrival",
    )


def find_heavy_hitter_campaigns(
    lines: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find campaigns that account for at least ``min_share`` of the lines with a parseable id.

    Counts are partially aggregated before the shuffle and only one column is read, so exact counts cost no more
    than a sketch.
    """
    ids = lines.selectExpr(
        evaluate_once(f"{cells.to_bigint('campaign_id')} AS campaign_id")
    )
    counts = aggregate(
        ids.filter("campaign_id IS NOT NULL"),
        ["campaign_id"],
        "count(*) AS line_estimate",
    )
    counts_with_total = with_totals(
        counts, counts.selectExpr("sum(line_estimate) AS total_lines")
    )
    return counts_with_total.filter(f"line_estimate >= {min_share} * total_lines")


def date_spellings(lines: DataFrame, feed: Feed) -> DataFrame:
    """Profile source date formats by listing each distinct date string with its parsed date, or null if invalid."""
    date_strings = aggregate(
        lines,
        ["date"],
        "count(*) AS line_count",
        "count(DISTINCT file_name) AS file_count",
    ).withColumnRenamed("date", "date_text")
    return date_strings.selectExpr(
        "date_text",
        f"{cells.to_date('date_text', feed.date_formats)} AS date",
        "line_count",
        "file_count",
    )


def missing_dimensions(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count lines with a missing date or name per file and column. No key can be built for these lines."""
    missing_exprs = (
        f"IF(coalesce({name}, '') = '', '{name}', NULL)"
        for name in ("date", *feed.names)
    )
    exploded = lines.selectExpr(
        "file_name",
        "line_no",
        f"explode(array({comma_join(*missing_exprs)})) AS column_name",
    )
    return aggregate(
        exploded.filter("column_name IS NOT NULL"),
        ["file_name", "column_name"],
        "count(*) AS line_count",
        "min(line_no) AS first_line",
    )
