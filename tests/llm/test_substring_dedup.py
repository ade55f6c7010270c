from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.substring_dedup import remove_repeated_substrings
from spendloom.llm.suffix_arrays import (
    lcp_array,
    assign_window_ids,
    find_duplicate_entries,
    suffix_array,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text


def reference_substring_dedup(
    texts: list[str | None], width: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the retained bytes and removed spans of each text by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + width])
        for data in encoded
        for start in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if window_counts[hash(data[start : start + width])] > 1:
                duplicate_mask[start : start + width] = b"\x01" * width
        spans = [run.span() for run in re.finditer(b"\x01+", duplicate_mask)]
        results.append(
            (
                b"".join(
                    data[slice(*run.span())]
                    for run in re.finditer(b"\x00+", duplicate_mask)
                ),
                spans,
            )
        )
    return results


def assert_dedup_matches_reference(
    docs_df, rows: list[tuple], width: int, **options: int
) -> None:
    result = collect_rows(
        remove_repeated_substrings(docs_df, width, **options),
        "doc_id",
        "kept",
        "removed",
    )
    actual = [
        (doc_id, retained, [(span["start"], span["end"]) for span in removed])
        for doc_id, retained, removed in result
    ]
    assert_rows_equal(
        actual,
        [
            (row[0], *expected)
            for row, expected in zip(
                rows, reference_substring_dedup([row[1] for row in rows], width)
            )
        ],
    )


@pytest.mark.parametrize(
    "alphabet", [b"\x00", b"\x00\x01", b"ab\xff", bytes(range(256))]
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    for size in (0, 1, 7, 9, 64, 65, 700):
        text = bytes(Random(size).choices(alphabet, k=size))
        text += text[: size // 2]
        data = np.frombuffer(text, np.uint8)
        order, ranks = suffix_array(data)
        assert order.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        prefix_lengths = [
            len(os.path.commonprefix([text[a:], text[b:]]))
            for a, b in zip([len(text), *order], order)
        ]
        assert lcp_array(data, order, ranks, 50).tolist() == [
            min(length, 50) for length in prefix_lengths
        ]


@pytest.mark.parametrize("width", [8, 13, 24])
def test_window_ids_match_byte_equality_across_shards(width):
    text = bytes(Random(width).choices(b"\x00a\xff", (12, 1, 1), k=3_000))
    shard_bounds = [0, 700, 705, 1_900, 3_000]
    starts = np.array(
        [
            start
            for begin, end in zip(shard_bounds, shard_bounds[1:])
            for start in range(begin, end - width + 1)
        ]
    )
    window_ids = assign_window_ids(
        np.frombuffer(text, np.uint8), starts, width, shard_bounds
    ).tolist()
    windows = [text[start : start + width] for start in starts]
    assert (
        len(set(window_ids))
        == len(set(windows))
        == len(set(zip(window_ids, windows)))
        < len(starts)
    )


def test_merge_finds_exactly_the_keys_duplicated_across_runs():
    rng = Random(0)
    dtype = [("key", "i8"), ("run", "i8")]
    runs = [
        [(key, run) for key in sorted(rng.sample(range(900), rng.randint(1, 60)))]
        for run in range(25)
    ]
    key_counts = Counter(key for run in runs for key, _ in run)
    actual = np.concatenate(
        list(find_duplicate_entries(np.array(run, dtype) for run in runs))
    )
    assert set(actual.tolist()) == {
        entry for run in runs for entry in run if key_counts[entry[0]] > 1
    }


def test_query_matches_brute_force_window_count(spark, small_data, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (retained, spans) in zip(
            sample_texts.items(),
            reference_substring_dedup(list(sample_texts.values()), 200),
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, small_data), expected)


def test_handles_boundaries_overlaps_and_cross_shard_duplicates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = generate_text(25, 0)
    exact = Random(1).randbytes(100).hex()
    short = Random(2).randbytes(100).hex()
    cross_shard_texts = [
        f"{generate_text(30, i)}{generate_text(8, i % 40)} {passage} {generate_text(8, i % 50)}{i}"
        for i in range(120)
    ]
    boundary_texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[:199]}>",
        f"[{short[:199]}]",
        short[:100],
        short[100:],
        short,
    ]
    overlap_texts = [
        "z" * 200,
        "y" * 201,
        "<" + "abc" * 68 + ">",
        "é" + passage * 2,
        "ĩ" + passage * 2,
    ]
    rows = list(enumerate(cross_shard_texts + boundary_texts + overlap_texts))
    assert_dedup_matches_reference(
        make_documents(spark, rows), rows, 200, shard_bytes=500
    )


def test_matches_reference_on_random_binary_alphabet_texts(spark):
    rng = Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab", (4, 1), k=rng.randrange(300))))
        for doc_id in range(150)
    ]
    assert_dedup_matches_reference(
        make_documents(spark, rows), rows, 25, shard_bytes=750
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_dedup_matches_reference(odd_docs, EDGE_CASE_ROWS, 200)
    empty_df = remove_repeated_substrings(no_docs)
    assert (empty_df.columns, empty_df.count()) == ([*no_docs.columns, "removed"], 0)
