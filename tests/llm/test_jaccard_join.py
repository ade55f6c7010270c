from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import jaccard_join as join_module
from spendloom.llm import queries
from spendloom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from spendloom.llm.minhash import (
    Banding,
    compute_similarity_lower_bounds,
    compute_jaccard_matrix,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    replace_word,
    split_words,
)


def reference_jaccard_join(rows: list[tuple]) -> list[tuple]:
    """Compute the exact Jaccard join by comparing every pair of rows that share an n-gram."""
    tokenized = [split_words(row[1]) for row in rows]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for i, ngrams in enumerate(ngram_sets):
        for ngram in ngrams:
            inverted_index[ngram].append(i)
    adjacency = []
    for i, ngrams in enumerate(ngram_sets):
        overlaps = Counter(
            j for ngram in ngrams for j in inverted_index[ngram] if j != i
        )
        adjacency.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(ngrams) + len(ngram_sets[j]) - n)
            }
        )
    result = []
    for i, row in enumerate(rows):
        component, frontier = set(), {i}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[j] for j in frontier)) - component
        ids = [rows[j][0] for j in component if rows[j][0] is not None]
        result.append((row[0], min(ids, default=None), len(adjacency[i])))
    return result


def replace_random_words(text: str, count: int, rng: Random) -> str:
    for position in rng.sample(range(len(split_words(text))), count):
        text = replace_word(text, position, f"new{rng.randrange(3)}")
    return text


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments in each verification round."""
    original_verify, counts = join_module._verify, []

    def spy_verify(texts, routes, similarity):
        counts.append(routes.selectExpr("nvl(sum(size(visits)), 0)").first()[0])
        return original_verify(texts, routes, similarity)

    monkeypatch.setattr(join_module, "_verify", spy_verify)
    return counts


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)])
def test_banding_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall, 192)
    assert banding.bands * banding.rows <= 192
    assert (
        Banding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_similar_documents_query_matches_reference(spark, small_data, sample_texts):
    expected = reference_jaccard_join(list(sample_texts.items()))
    assert any(
        sample_texts[doc_id] != sample_texts[cluster_id]
        for doc_id, cluster_id, _ in expected
    )
    assert_rows_equal(queries.similar_documents(spark, small_data), expected)


def test_join_handles_clusters_chains_and_threshold_boundary_across_tiles(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base = generate_text(80, 1)
    chain_words = split_words(generate_text(400, 2))
    numbered = [f"w{i}" for i in range(14)]
    cluster = [replace_word(base, i % 80, f"new{i}") for i in range(150)] + [base] * 40
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_cases = [
        " ".join(numbered),
        " ".join(numbered[:12]),
        " ".join(numbered[3:]),
        "two words",
        "two\nwords",
        "two",
    ]
    rows = list(zip(range(1_000, 0, -1), cluster + chain + boundary_cases))
    assert_rows_equal(
        jaccard_join(make_documents(spark, rows), SimilarityConfig(block_nodes=16)),
        reference_jaccard_join(rows),
    )


@pytest.mark.parametrize("n_witnesses", [0, 1, 2, 9])
def test_similarity_lower_bounds_hold_for_all_pairs(n_witnesses):
    rng = Random(0)
    texts = pa.array(
        [
            *(
                replace_random_words(generate_text(60, 1), 1 + i % 4, rng)
                for i in range(80)
            ),
            "other",
        ]
    )
    lower_bounds = compute_similarity_lower_bounds(
        texts, np.arange(len(texts)) < n_witnesses, 5
    )
    assert (
        compute_jaccard_matrix(texts, 5) >= np.minimum.outer(lower_bounds, lower_bounds)
    ).all()


def test_dense_cluster_edges_are_counted_without_pairwise_comparison(spark, visits):
    base, rng = generate_text(200, 1), Random(0)
    cluster = [replace_word(base, i, f"new{i}") for i in range(200)]
    outliers = [replace_random_words(base, count, rng) for count in (3, 4, 5)]
    rows = list(enumerate(cluster + cluster[:20] + outliers))
    assert_rows_equal(
        jaccard_join(make_documents(spark, rows), SimilarityConfig(block_nodes=8)),
        reference_jaccard_join(rows),
    )
    max_outlier_assignments = len(rows) * len(outliers)
    assert sum(visits) < max_outlier_assignments + len(rows)


def test_deduplication_skips_most_pairs_and_keeps_one_row_per_cluster(spark, visits):
    base = generate_text(200, 1)
    cluster = [replace_word(base, i % 200, f"new{i}") for i in range(400)]
    suffix = split_words(generate_text(90, 2))
    outliers = [
        " ".join([base, *suffix[:45]]),
        " ".join([base, *suffix]),
        f"{base} {generate_text(60, 3)}",
    ]
    rows = list(enumerate(cluster + outliers))
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(block_nodes=4)
    )
    assert_rows_equal(collect_rows(deduplicated, "doc_id"), [(0,), (402,)])
    all_pairs_assignments = len(rows) * len(rows) / 4
    assert len(visits) == 2 and sum(visits) < all_pairs_assignments / 3


def one_word_changed(number: int) -> str:
    return replace_word(generate_text(60, 1), number % 60, f"new{number}")


def boilerplate_with_own_words(number: int) -> str:
    return " ".join([generate_text(60, 1), *(f"own{number}-{i}" for i in range(10))])


def boilerplate_with_common_words(number: int) -> str:
    return f"{generate_text(60, 1)} {generate_text(10, 100 + number)}"


@pytest.mark.parametrize(
    ("operator", "member"),
    [
        (jaccard_join, one_word_changed),
        (drop_near_duplicates, boilerplate_with_own_words),
    ],
)
def test_tile_assignments_scale_at_most_linearly_for_loose_clusters(
    spark, visits, operator, member
):
    totals = []
    for size in (6_000, 12_000):
        operator(make_documents(spark, enumerate(map(member, range(size)))))
        totals.append(sum(visits) - sum(totals))
    assert totals[0] < 6_000 and totals[1] <= 2.5 * totals[0]


def test_boilerplate_with_overlapping_suffixes_mostly_skips_verification(spark, visits):
    drop_near_duplicates(
        make_documents(
            spark, enumerate(map(boilerplate_with_common_words, range(12_000)))
        )
    )
    assert sum(visits) < 12_000 / 6


def test_equivalent_docs_inherit_representative_edges_whether_or_not_they_match_each_other(
    spark,
):
    unmatched_texts = [
        f"{generate_text(60, 2)} own{number} {generate_text(9, number)}"
        for number in range(40)
    ]
    texts = [
        *map(one_word_changed, range(150)),
        *map(boilerplate_with_common_words, range(60)),
        generate_text(60, 1),
    ]
    texts += unmatched_texts
    rows = list(enumerate(texts + texts[::7]))
    assert_rows_equal(
        jaccard_join(make_documents(spark, rows), SimilarityConfig(block_nodes=16)),
        reference_jaccard_join(rows),
    )


def test_long_near_duplicates_are_compared_in_full_with_bounded_fan_out(spark, visits):
    long_text = generate_text(30_000, 1)
    rows = list(
        enumerate(
            [
                long_text,
                replace_word(long_text, 9, "other"),
                f"{long_text} {generate_text(9_000, 2)}",
            ]
        )
    )
    assert_rows_equal(
        jaccard_join(
            make_documents(spark, rows),
            SimilarityConfig(block_grams=1_000, block_nodes=10),
        ),
        reference_jaccard_join(rows),
    )
    assert sum(visits) <= 9


def test_joins_and_deduplicates_edge_case_rows(odd_docs):
    assert_rows_equal(jaccard_join(odd_docs), reference_jaccard_join(EDGE_CASE_ROWS))
    assert_rows_equal(drop_near_duplicates(odd_docs), set(collect_rows(odd_docs)))


def test_deduplication_keeps_smallest_id(spark):
    text = generate_text(200, 1)
    docs = make_documents(
        spark,
        [
            (None, text),
            (9, text),
            (3, replace_word(text, 50, "other")),
            (5, generate_text(200, 2)),
        ],
    )
    assert_rows_equal(collect_rows(drop_near_duplicates(docs), "doc_id"), [(3,), (5,)])


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard_join(no_docs).count() == 0
