from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spendloom.llm import queries
from spendloom.llm.simhash import (
    SimHash,
    drop_simhash_duplicates,
    simhash_components,
    find_spanning_edges,
)
from spendloom.llm.steps import Steps
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    replace_word,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_edges(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return list(zip(values[left].tolist(), values[right].tolist()))


def find_component_roots(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def reference_components(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    nodes = [fingerprint for _, fingerprint in doc_fingerprints]
    roots = find_component_roots(nodes, reference_edges(nodes))
    min_doc_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(
            row for row in doc_fingerprints if row[0] is not None
        )[::-1]
    }
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for doc_id, value in doc_fingerprints
    ]


def collect_hex_components(components_df) -> list[tuple]:
    return [
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in collect_rows(components_df)
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate scattered pairs at small Hamming distances, a dense cluster varying in few bits, and a sparse cluster."""
    rng = Random(seed)

    def flip_bits(centre: int, bits: range, n_flips: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(bits, n_flips))

    centres = [rng.getrandbits(64) for _ in range(300)]
    dense = [
        flip_bits(centres[0], range(0, 64, 4), rng.randint(0, 6)) for _ in range(1200)
    ]
    sparse = [flip_bits(centres[1], range(64), rng.randint(2, 5)) for _ in range(600)]
    return sorted(
        {
            0,
            2**63,
            2**64 - 1,
            *centres,
            *(flip_bits(x, range(64), x % 7) for x in centres),
            *dense,
            *sparse,
        }
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 5000), (3, 100), (1, 1), (5, 400)]
)
def test_blocking_matches_all_pairs_components_for_any_bucket_size(
    spark, max_distance, bucket_size
):
    nodes = generate_clustered_fingerprints(max_distance)
    simhash = SimHash(max_distance=max_distance, bucket_size=bucket_size)
    df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(nodes, np.uint64).astype(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(find_spanning_edges(df, simhash, Steps(spark)))
    ]
    assert find_component_roots(nodes, edges) == find_component_roots(
        nodes, reference_edges(nodes, max_distance)
    )
    if bucket_size > len(nodes):
        assert len(edges) < 4 * len(nodes) < len(reference_edges(nodes))


def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    long_text = generate_text(3000, 1)
    rows = [(i, replace_word(long_text, 40 * i, "odd")) for i in range(40, 10, -1)]
    rows += [
        (1, "Two\tWords"),
        (2, "two words "),
        (3, "É a b c"),
        (4, "é a b c"),
        (5, generate_text(3000, 2)),
    ]
    docs_df = make_documents(spark, rows)
    expected = reference_components(rows)
    assert_rows_equal(collect_hex_components(simhash_components(docs_df)), expected)
    assert sorted(row.doc_id for row in drop_simhash_duplicates(docs_df).collect()) == [
        1,
        3,
        4,
        5,
        11,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    name_collision_df = odd_docs.selectExpr("*", "1 AS fingerprint", "2 AS member")
    assert_rows_equal(
        collect_hex_components(simhash_components(name_collision_df)),
        reference_components(EDGE_CASE_ROWS),
    )
    deduplicated_df = drop_simhash_duplicates(name_collision_df)
    assert deduplicated_df.columns == name_collision_df.columns
    assert_rows_equal(
        collect_rows(deduplicated_df.select("doc_id")),
        zip([1, 4, 5, 5, None, -6, 7, 8, 2**62]),
    )
    assert (
        collect_rows(simhash_components(no_docs))
        == collect_rows(drop_simhash_duplicates(no_docs))
        == []
    )


def test_query_matches_brute_force_search(spark, small_data, sample_texts):
    actual = collect_rows(queries.near_copy_components(spark, small_data))
    assert_rows_equal(actual, reference_components(list(sample_texts.items())))
    assert len({component_id for _, _, component_id in actual}) < len(actual)
