from __future__ import annotations

import math
import re

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.top_k_search import BlockIndex, init_top_k, quantise, top_k_search
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_search(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in vectors.items():
        dot_products = {
            vec_id: sum(x * y for x, y in zip(query, candidate))
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        }
        scored = [(-product, vec_id) for vec_id, product in dot_products.items()]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_data).toArrow(),
        queries.NEAREST_VECTORS_SQL,
        small_data,
    )


def test_ties_are_broken_by_lowest_id_across_blocks_and_shards(spark):
    vectors = dict(
        zip(
            range(-150, 150),
            np.random.default_rng(0).integers(-1, 2, (300, 3)).tolist(),
        )
    )
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id bigint, vector array<bigint>"
    )
    assert_rows_equal(
        top_k_search(vectors_df, vectors_df, 7, block_rows=4, task_rows=100),
        reference_search(vectors, 7),
    )


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.integers(-99, 99, (100, 16)), 32, axis=0)
        + rng.integers(-3, 4, (3_200, 16)) * 1.0
    )
    ids = np.arange(3_200)
    scores, neighbour_ids, n_scored = BlockIndex.build(ids, vectors, 32).search(
        ids[::50], vectors[::50], *init_top_k(64, 5)
    )
    all_scores = np.where(ids[::50, None] == ids, -np.inf, vectors[::50] @ vectors.T)
    assert np.array_equal(scores, -np.sort(-all_scores)[:, :5])
    assert n_scored < 0.05 * 64 * 100
    assert (
        BlockIndex.build(ids + 3_200, vectors // 2, 32).search(
            ids[::50], vectors[::50], scores, neighbour_ids
        )[2]
        == 0
    )


def test_scores_are_exact_across_int64_range_and_overflow_raises(spark):
    def search(query, candidates, k):
        inputs = ([(0, query)], enumerate(candidates, 1))
        return top_k_search(
            *(
                spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
                for rows in inputs
            ),
            k,
        )

    query = [1, 2**62, 2**62]
    candidates = [
        [2**63 - 2],
        [2**63 - 1],
        [7, 2**62, -(2**62)],
        [-(2**63)],
        [1 - 2**63],
        [-1, -1, -1],
    ]
    expected = [
        row
        for row in reference_search(dict(enumerate([query, *candidates])), 5)
        if row[0] == 0
    ]
    assert [row[3] for row in expected] == [
        2**63 - 1,
        2**63 - 2,
        7,
        1 - 2**63,
        -(2**63),
    ]
    assert sorted(collect_rows(search(query, candidates, 5))) == expected
    for overflow_args in ((candidates, 6), ([[0, 1, 1]], 1)):
        with pytest.raises(
            Exception, match="the score of vectors 0 and . exceeds 64 bits"
        ):
            search(query, *overflow_args)
    with pytest.raises(Exception, match="a component of vector 3 exceeds 64 bits"):
        quantise(spark.createDataFrame([(3, [1e30])], EMBEDDING_SCHEMA)).collect()


def test_each_input_is_shuffled_once_regardless_of_query_batch_count(
    spark, written_plans
):
    vectors_df = spark.range(90).selectExpr(
        "id AS vec_id", "array(id % 7, id % 5) AS vector"
    )
    assert top_k_search(vectors_df, vectors_df, 2, task_rows=30).count() == 180
    assert len(re.findall(r"\) Exchange\nInput .*vector", "".join(written_plans))) == 2


def test_drops_invalid_vectors_and_handles_edge_cases(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [4e6 + 1 / 256, 4e6]),
        (5, [4e6 + 1 / 256, -3.0, 1.0]),
    ]
    valid_rows += [(11, [0.25] * 200_000), (12, [-0.5] * 150_000)]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, (2, [0.5]), (2, [0.9])], EMBEDDING_SCHEMA
    )
    vectors_df = quantise(
        embeddings_df.selectExpr("*", "0 AS v", "0 AS vector")
    ).selectExpr("*", "0 AS score", "0 AS shard")
    expected = reference_search(
        {
            vec_id: [math.floor(256 * x) for x in values]
            for vec_id, values in valid_rows
        },
        9,
    )
    assert_rows_equal(top_k_search(vectors_df, vectors_df, 9), expected)


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df, single_df = (
        quantise(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
        for rows in ([], [(0, [1.0])])
    )
    assert [
        top_k_search(*inputs, 5).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
