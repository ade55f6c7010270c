"""Exact substring deduplication of a corpus with sharded suffix arrays (after Lee et al., 2022).

Comparing every pair of shards would be quadratic in the corpus size, so the data is partitioned by content:

1. Each distinct text is split into fragments (see ``anchors``). Only fragments whose anchor occurs more than once
   can contain a repeated window, so only those are shuffled.
2. Distinct fragments with the same anchor go to the same *group* of shards. Each shard's suffix array and longest
   common prefixes give its sorted distinct windows, and the group's shards are merged by binary search on the
   window bytes.
3. Fragments of a hot anchor, one too frequent for a single group, are spread over all groups (``scattered``). Each
   group emits one entry per distinct window of these fragments, as sorted runs of 128-bit digests. The runs are
   also merged by binary search, one digest range per task.
4. Repeated windows are mapped back to their texts, and the bytes they cover are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.anchors import FRAGMENTS_TYPE, MIN_WIDTH, split_into_fragments
from spendloom.llm.arrays import get_bytes_and_offsets, expand_counts, mark_run_starts
from spendloom.llm.batches import map_texts
from spendloom.llm.steps import Steps, document_key, unique_column_name
from spendloom.llm.suffix_arrays import assign_window_ids, find_duplicate_entries
from spendloom.operators.relational import aggregate

SHARD_BYTES = 2**17
SHARDS_PER_GROUP = 4

_ENTRY_DTYPE = np.dtype(
    [("key", "S16"), ("fragment", "V16"), ("window", "<i4"), ("repeated", "?")]
)
_WINDOW_RANGE_SCHEMA = "fragment binary, first int, last int"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``kept``, a text's remaining UTF-8 bytes, and ``removed``, the maximal byte spans removed from it.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts at another position, in the
    same text or another. All occurrences are removed. Matches never cross texts, and a span may split a character.
    Null texts are treated as empty, and long texts are searched in full across many shards. Duplicate texts and rows
    match each other regardless of id. Input columns named ``kept`` or ``removed`` are overwritten, and empty input
    gives an empty result. ``shard_bytes`` sets the suffix array size and does not affect the result.
    """
    if min_bytes < MIN_WIDTH:
        raise ValueError(f"min_bytes must be at least {MIN_WIDTH}")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(document_key().alias("key"), data.alias("data")).filter(
        F.length("data") >= min_bytes
    )
    digest_col = unique_column_name(docs, "digest")
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(
        texts, min_bytes, SHARDS_PER_GROUP * shard_bytes
    ).toDF(digest_col, spans_col)
    joined_df = docs.withColumn(digest_col, _digest(data)).join(
        spans_df.hint("shuffle_hash"), digest_col, "left"
    )
    removed = F.coalesce(spans_col, F.array())
    return joined_df.withColumns(
        {"kept": _remove_spans(data, removed), "removed": removed}
    ).drop(digest_col, spans_col)


def _digest(data: Column) -> Column:
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def _find_repeated_spans(texts: DataFrame, width: int, group_bytes: int) -> DataFrame:
    """Return the ``digest`` and the ``spans`` to remove for each distinct text that contains a repeated substring."""
    splits = map_texts(
        lambda batch: split_into_fragments(batch, width), FRAGMENTS_TYPE, F.col("data")
    )
    split_df = texts.select(
        "key",
        _digest(texts.data).alias("digest"),
        F.length("data").alias("size"),
        splits.alias("cuts"),
    )
    grouped_df = aggregate(
        split_df,
        ["digest", "size"],
        "min(key) AS key",
        "count(*) > 1 AS copied",
        "any_value(cuts) AS cuts",
    )
    with Steps(texts.sparkSession) as scratch:
        distinct_texts = scratch.materialize(
            grouped_df.withColumn("text_no", F.monotonically_increasing_id())
        )
        fragments = scratch.materialize(
            _find_candidate_fragments(
                texts, distinct_texts, width, group_bytes, scratch
            )
        )
        window_ranges = scratch.materialize(
            _find_repeated_windows(fragments, width, group_bytes, scratch)
        )
        matched_df = fragments.filter("NOT copied").join(window_ranges, "fragment")
        span_expr = f"(start + first AS start, start + last + {width} AS end)"
        spans_df = aggregate(
            matched_df, ["digest"], f"sort_array(collect_set({span_expr})) AS spans"
        )
        partial_spans = spans_df.select("digest", _merge_spans(spans_df.spans))
        full_spans = distinct_texts.filter("copied").selectExpr(
            "digest", "array((0 AS start, size AS end)) AS spans"
        )
        return Steps(texts.sparkSession).materialize(full_spans.union(partial_spans))


def _find_candidate_fragments(
    texts: DataFrame,
    distinct_texts: DataFrame,
    width: int,
    group_bytes: int,
    scratch: Steps,
) -> DataFrame:
    """Return fragments whose anchor occurs more than once, with their ``bytes`` and content digest (``fragment``)."""
    splits = distinct_texts.selectExpr("text_no", "inline(cuts)")
    anchors = aggregate(
        splits,
        ["anchor"],
        "sum(1 + int(recurs)) AS uses",
        f"2 * sum(n_windows + {width}) > {group_bytes} AS scattered",
    )
    repeated_anchors = scratch.materialize(anchors.filter("uses > 1").drop("uses"))
    candidates = splits.join(repeated_anchors.hint("shuffle_hash"), "anchor")
    per_text_df = aggregate(
        candidates,
        ["text_no"],
        "collect_list(struct(anchor, scattered, start, n_windows)) AS cuts",
    )
    lookup_df = scratch.materialize(
        per_text_df.join(
            distinct_texts.select("text_no", "key", "digest", "copied"), "text_no"
        )
    )
    bytes_expr = f"substring(data, c.start + 1, c.n_windows + {width - 1}) AS bytes"
    fragments = texts.join(lookup_df.hint("shuffle_hash"), "key").selectExpr(
        "digest",
        "copied",
        f"inline(transform(cuts, c -> struct(c.anchor, c.scattered, c.start, {bytes_expr})))",
    )
    return fragments.withColumn("fragment", _digest(F.col("bytes")))


def _find_repeated_windows(
    fragments: DataFrame, width: int, group_bytes: int, scratch: Steps
) -> DataFrame:
    """Return ranges of repeated windows, each as a ``fragment`` with its ``first`` and ``last`` window index."""
    distinct_fragments = scratch.materialize(
        aggregate(
            fragments,
            ["fragment", "anchor", "scattered", "bytes"],
            "count(*) > 1 AS copied",
        )
    )
    n_bytes, n_scattered = distinct_fragments.selectExpr(
        "nvl(sum(length(bytes)), 0)",
        f"nvl(sum(length(bytes) - {width - 1}) FILTER (WHERE scattered), 0)",
    ).first()
    n_groups, n_ranges = (
        max(1, math.ceil(size / group_bytes)) for size in (n_bytes, 2 * n_scattered)
    )

    def search(group: pa.Table) -> pa.Table:
        return _search_group(group, width, n_ranges)

    group_id = F.expr(
        f"pmod(IF(scattered, xxhash64(fragment), xxhash64(anchor)), {n_groups})"
    )
    groups = distinct_fragments.withColumn("group", group_id).groupBy("group")
    results = scratch.materialize(
        groups.applyInArrow(
            search, f"{_WINDOW_RANGE_SCHEMA}, key_range bigint, run binary"
        )
    )
    runs = results.filter("run IS NOT NULL").select("key_range", "run")
    cross_group_ranges = runs.groupBy("key_range").applyInArrow(
        _merge_runs, _WINDOW_RANGE_SCHEMA
    )
    return (
        results.filter("run IS NULL")
        .select("fragment", "first", "last")
        .union(cross_group_ranges)
    )


def _search_group(group: pa.Table, width: int, n_ranges: int) -> pa.Table:
    """Return the window ranges that repeat within the group, plus sorted runs of its hot-anchor windows."""
    data, offsets = get_bytes_and_offsets(group["bytes"].combine_chunks())
    fragment_ids = get_bytes_and_offsets(group["fragment"].combine_chunks())[0].view(
        "V16"
    )
    row_idx, windows = expand_counts(np.diff(offsets) - width + 1)
    starts = offsets[row_idx] + windows
    shard_bounds = np.unique(
        offsets[offsets.searchsorted(np.linspace(0, len(data), SHARDS_PER_GROUP + 1))]
    )
    window_ids = assign_window_ids(data, starts, width, shard_bounds)
    is_repeated = (np.bincount(window_ids)[window_ids] > 1) | group[
        "copied"
    ].to_numpy()[row_idx]
    scattered_idx = np.flatnonzero(group["scattered"].to_numpy()[row_idx])
    emit_idx = scattered_idx[np.unique(window_ids[scattered_idx], return_index=True)[1]]
    view = memoryview(data)
    keys = [
        xxhash.xxh3_128_digest(view[start : start + width])
        for start in starts[emit_idx].tolist()
    ]
    entries = np.rec.fromarrays(
        [
            np.array(keys, "S16"),
            fragment_ids[row_idx[emit_idx]],
            windows[emit_idx],
            is_repeated[emit_idx],
        ],
        _ENTRY_DTYPE,
    )
    tables = [
        _to_window_ranges(fragment_ids[row_idx[is_repeated]], windows[is_repeated]),
        _sorted_runs(entries, n_ranges),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _sorted_runs(entries: np.ndarray, n_ranges: int) -> pa.Table:
    entries = entries[np.argsort(entries["key"])]
    key_prefixes = np.ascontiguousarray(entries["key"]).view(">u8")[::2] >> 1
    range_ids = (key_prefixes // -(-(2**63) // n_ranges)).astype(np.int64)
    run_starts = np.flatnonzero(mark_run_starts(range_ids))
    runs = [run.tobytes() for run in np.split(entries, run_starts)[1:]]
    return pa.table(
        {"key_range": range_ids[run_starts], "run": pa.array(runs, pa.binary())}
    )


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = (
        np.frombuffer(run, _ENTRY_DTYPE)
        for batch in batches
        for run in batch["run"].to_pylist()
    )
    for duplicates in find_duplicate_entries(runs):
        new_duplicates = duplicates[~duplicates["repeated"]]
        new_duplicates = new_duplicates[
            np.lexsort(
                (new_duplicates["window"], new_duplicates["fragment"].view("S16"))
            )
        ]
        yield from _to_window_ranges(
            new_duplicates["fragment"], new_duplicates["window"]
        ).to_batches()


def _to_window_ranges(fragment_ids: np.ndarray, windows: np.ndarray) -> pa.Table:
    """Collapse consecutive windows of each fragment into ranges with ``_WINDOW_RANGE_SCHEMA``."""
    is_range_start = mark_run_starts(fragment_ids, windows - np.arange(len(windows)))
    return pa.table(
        {
            "fragment": pa.array(fragment_ids[is_range_start].tolist(), pa.binary()),
            "first": windows[is_range_start].astype(np.int32),
            "last": windows[np.roll(is_range_start, -1)].astype(np.int32),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    opening = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["start"] > F.get(spans, i - 1)["end"], F.lit(True)
        ),
    )
    closing = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))

    def extract_gaps(text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )

    # Wrap the bytes in a single-element array so they are evaluated once rather than once per gap.
    return F.array_join(F.transform(F.array(data), extract_gaps)[0], "").cast("binary")
