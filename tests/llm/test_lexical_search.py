from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.arrays import counts_to_offsets
from spendloom.llm.lexical_search import Bm25, search_documents
from spendloom.llm.query_sharing import Postings, SharingPlan
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text

ITEM_SCHEMA = "item_id bigint, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_search(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    corpus = [(row[0], tf) for row in docs if (tf := count_terms(row[1]))]
    total_terms = sum(tf.total() for _, tf in corpus)
    doc_freq = Counter(term for _, tf in corpus for term in tf)

    def bm25_score(query: Counter, tf: Counter) -> int:
        norm = 75 + 25 * tf.total() * len(corpus) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 12 * norm))
            for term in query.elements()
        )

    results = []
    for item_id, text in set(items):
        query = count_terms(text)
        hits = sorted(
            (-bm25_score(query, tf), doc_id is None, doc_id) for doc_id, tf in corpus
        )
        results += [
            (item_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(hits[:k], 1)
            if hit[0]
        ]
    return results


@pytest.mark.parametrize("seed", range(4))
def test_sharing_plan_computes_exact_scores_at_lower_cost(seed):
    rng = np.random.default_rng(seed)
    n_terms = 300
    n_docs = 50
    densities = 1 / np.sqrt(1 + np.arange(n_terms)) ** 1.5
    impacts = rng.integers(1, 10**10, (n_terms, n_docs)) * (
        rng.random((n_terms, n_docs)) < densities[:, None]
    )
    query_terms = [
        Counter((rng.zipf(1.3, rng.integers(40)) % n_terms).tolist())
        for _ in range(200)
    ]
    query_matrix = np.array(
        [[query[term] for term in range(n_terms)] for query in query_terms]
    )
    plan = SharingPlan.mine(query_terms, densities.tolist())

    postings = Postings(
        counts_to_offsets((impacts > 0).sum(axis=1)),
        impacts.nonzero()[1],
        impacts[impacts > 0],
    )
    assert np.array_equal(plan.evaluate(postings, n_docs), query_matrix @ impacts)
    assert (
        densities[plan.term_edges[1]].sum()
        < 0.7 * ((query_matrix > 0) @ densities).sum()
    )
    assert any((nodes < plan.n_shared).any() for nodes, _, _ in plan.steps)


def test_shared_term_set_is_summed_once():
    common = dict.fromkeys(range(6), 1)
    plan = SharingPlan.mine(
        [{**common, 6: 1}, {**common, 7: 1}, dict.fromkeys(common, 3)], [0.9] * 8
    )
    assert plan.n_shared == 1
    assert sorted(plan.term_edges[1]) == list(range(8))


def test_length_norms_are_exact_beyond_64_bits():
    assert Bm25().length_norms(
        np.array([10**9]), 10**11, 10**14 + 1
    ).tolist() == [75 + 25 * 10**6 - 1]


@pytest.mark.parametrize("batch_bytes", [2**20, 1500])
def test_search_matches_reference_for_any_batch_size(spark, batch_bytes):
    docs = [(i, generate_text(5 + i % 90, i % 150)) for i in range(400, 0, -1)]
    items = [
        (
            i,
            (
                generate_text(3 + 2 * i, 3 * i).upper()
                if i % 5 == 0
                else generate_text(3 + 2 * i, 3 * i)
            ),
        )
        for i in range(20)
    ]
    result = search_documents(
        spark.createDataFrame(items, ITEM_SCHEMA),
        make_documents(spark, docs),
        7,
        batch_bytes=batch_bytes,
    )
    assert_rows_equal(collect_rows(result), reference_search(items, docs, 7))


def test_search_breaks_ties_by_smallest_id_and_excludes_zero_scores(spark):
    docs = make_documents(
        spark, [(i, "all same" if i % 2 else "all") for i in range(4000, 0, -1)]
    )
    result = search_documents(
        spark.createDataFrame([(1, "same"), (2, "all")], ITEM_SCHEMA), docs, 3
    )
    assert [row[:3] for row in sorted(collect_rows(result))] == [
        (1, 1, 1),
        (1, 2, 3),
        (1, 3, 5),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    rows = [*(row[:2] for row in EDGE_CASE_ROWS), (20, "ONE_naïve"), (21, "unheard")]
    items = spark.createDataFrame(rows, ITEM_SCHEMA).selectExpr(
        "*", "0 AS item_no", "0 AS score", "0 AS doc_id"
    )
    assert_rows_equal(
        collect_rows(search_documents(items, odd_docs)),
        reference_search(rows, EDGE_CASE_ROWS, 20),
    )
    for query_items, docs in (
        (items, no_docs),
        (items.limit(0), odd_docs),
        (items.filter("item_id IN (1, 3)"), odd_docs),
    ):
        assert collect_rows(search_documents(query_items, docs)) == []


def test_benchmark_matches_query_matches_sql(spark, small_data):
    result = queries.benchmark_matches(spark, small_data)
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(result.toArrow(), queries.BENCHMARK_MATCHES_SQL, small_data)
