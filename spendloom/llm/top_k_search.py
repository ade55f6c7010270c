"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are stored in blocks of adjacent ids. Each block has its own forward index and per-dimension maxima and
minima. A query sums each dimension's maximum contribution into an upper bound, scores blocks in descending order
of that bound, and stops at the first block that cannot beat its k-th result.

Candidates are range-partitioned by id in a single shuffle. Queries are processed in bounded batches, so neither
side has to fit on one machine. A task reuses each query's k-th result as the pruning threshold across the shards of
its partition, and only ``k`` rows per query and task are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import expand_counts
from spendloom.llm.ranking import top_k_per_group
from spendloom.operators.relational import aggregate, get_shuffle_partitions
from spendloom.sources.paging import fetch_pages
from spendloom.sources.scratch import ScratchSpace

_QUERY_BATCH_SIZE = 512
_MAX_BLOCKS_PER_BATCH = 32
# ``overflow`` is the sign of the score if it overflows 64 bits, and zero otherwise.
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint, overflow bigint"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. A component that
    overflows 64 bits raises an error. Duplicate ids are resolved by keeping the smallest vector.
    """
    valid = embeddings.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    scaled = f"{scale} * double(x)"
    error_expr = "raise_error('a component of vector ' || vec_id || ' exceeds 64 bits')"
    component = f"IF({scaled} >= -pow(2, 63) AND {scaled} < pow(2, 63), floor({scaled}), {error_expr})"
    vectors = valid.selectExpr(
        "bigint(vec_id) AS vec_id", f"transform(embedding, x -> {component}) AS vector"
    )
    return aggregate(vectors, ["vec_id"], "min(vector) AS vector")


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 64,
    task_rows: int = 2**14,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of ``quantise``; other columns are ignored. The score is the exact inner
    product, with the shorter vector zero-padded. A result whose score overflows 64 bits raises an error. Ties go
    to the smaller id, and a query never matches its own id. If either input is empty, so is the result. A task holds
    at most ``task_rows`` rows of each input, and buckets vectors by length so that very long ones do not inflate
    the padding of others.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    order = [F.desc("overflow"), F.desc("score"), F.asc("vec_id")]
    error_expr = "raise_error('the score of vectors ' || query_id || ' and ' || vec_id || ' exceeds 64 bits')"
    with ScratchSpace(spark) as scratch:
        partitioned = candidates.select("vec_id", "vector").repartitionByRange(
            get_shuffle_partitions(spark), "vec_id"
        )
        stored = scratch.materialize(partitioned.sortWithinPartitions("vec_id"))

        def search_batch(batch: pa.Table) -> DataFrame:
            search_partition = partial(
                _search_range,
                batch=batch,
                k=k,
                block_rows=block_rows,
                shard_rows=task_rows,
            )
            top_k = top_k_per_group(
                stored.mapInArrow(search_partition, _HITS_SCHEMA), "query_id", order, k
            )
            return top_k.selectExpr(
                "query_id",
                "rank",
                "vec_id",
                f"IF(overflow = 0, score, {error_expr}) AS score",
            )

        return ScratchSpace(spark).materialize_all(
            map(
                search_batch, fetch_pages(queries.select("vec_id", "vector"), task_rows)
            )
        )


@dataclass(frozen=True)
class BlockIndex:
    """Vectors sorted by id and split into blocks, with per-dimension maxima and minima for each block.

    Vectors and scores use doubles where those are exact, and Python integers otherwise. ``-inf`` marks a missing score.
    """

    ids: np.ndarray
    forward: list[np.ndarray]
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> BlockIndex:
        order = np.argsort(ids)
        starts = np.arange(0, len(ids), block_rows)
        vectors = vectors[order]
        maxima, minima = (
            ufunc.reduceat(vectors, starts).astype(float)
            for ufunc in (np.maximum, np.minimum)
        )
        return cls(ids[order], np.split(vectors, starts[1:]), maxima, minima)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and block, with a margin for rounding error."""
        queries, maxima, minima = queries.astype(float), *(
            a.T[: queries.shape[1]] for a in (self.maxima, self.minima)
        )
        magnitude = np.abs(queries) @ np.maximum(maxima, -minima)
        return (
            np.maximum(queries, 0) @ maxima
            + np.minimum(queries, 0) @ minima
            + magnitude // 2**32
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's updated top-k ``scores`` and ``ids``, and the number of blocks scored.

        Queries advance in lockstep, by one block at first and then in larger steps, so that queries which score
        the same block in a step share one matrix multiplication.
        """
        queries = queries[:, : self.maxima.shape[1]]
        block_rows = len(self.forward[0])
        bounds = self.bounds(queries)
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        scores = scores.astype(np.result_type(scores, queries, self.forward[0]))
        ids = ids.copy()
        active = np.arange(len(queries))
        cursor = 0
        n_scored = 0
        while cursor < len(self.forward):
            next_block = block_order[active, cursor]
            active = active[
                _ranks_higher(
                    bounds[active, next_block],
                    self.ids[next_block * block_rows],
                    scores[active, -1],
                    ids[active, -1],
                )
            ]
            if not len(active):
                break
            blocks = block_order[
                active, cursor : cursor + min(max(cursor, 1), _MAX_BLOCKS_PER_BATCH)
            ]
            row_idx = (blocks[:, :, None] * block_rows + np.arange(block_rows)).reshape(
                len(active), -1
            )
            new_scores = self._score(queries[active], blocks)
            new_ids = self.ids.take(row_idx, mode="clip")
            new_scores[new_ids == query_ids[active, None]] = -np.inf
            scores[active], ids[active] = _merge_top_k(
                scores[active], ids[active], new_scores, new_ids
            )
            cursor = cursor + blocks.shape[1]
            n_scored = n_scored + blocks.size
        return scores, ids, n_scored

    def _score(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Score each query against all rows of its ``blocks``."""
        block_ids = blocks.ravel()
        scores = np.full(
            (len(block_ids), len(self.forward[0])),
            -np.inf,
            np.result_type(queries, self.forward[0]),
        )
        order = np.argsort(block_ids)
        for group in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
            vectors = self.forward[block_ids[group[0]]][:, : queries.shape[1]]
            scores[group, : len(vectors)] = _dot_products(
                queries[group // blocks.shape[1]], vectors
            )
        return scores.reshape(len(queries), -1)


def init_top_k(n_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return initial top-k scores and ids, filled with sentinel values."""
    return np.full((n_queries, k), -np.inf), np.full(
        (n_queries, k), np.iinfo(np.int64).min
    )


def _dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if queries.dtype != vectors.dtype:
        queries, vectors = (
            matrix.astype(np.int64).astype(object) for matrix in (queries, vectors)
        )
    return queries @ vectors.T


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> list[np.ndarray]:
    """Merge new results into each row's current top-k."""
    qualifies = _ranks_higher(new_scores, new_ids, scores[:, -1:], ids[:, -1:])
    rows = np.concatenate(
        [np.repeat(np.arange(len(scores)), scores.shape[1]), qualifies.nonzero()[0]]
    )
    all_scores = np.append(scores, new_scores[qualifies])
    all_ids = np.append(ids, new_ids[qualifies])
    order = np.lexsort((all_ids, -all_scores, rows))
    top_k_idx = order[
        rows[order].searchsorted(np.arange(len(scores)))[:, None]
        + np.arange(scores.shape[1])
    ]
    return [all_scores[top_k_idx], all_ids[top_k_idx]]


def _search_range(
    stored: Iterator[pa.RecordBatch],
    batch: pa.Table,
    k: int,
    block_rows: int,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    query_batches = [
        matrix
        for rows in batch.to_batches()
        for matrix in _iter_vector_batches(rows, _QUERY_BATCH_SIZE)
    ]
    top_k = [init_top_k(len(query_ids), k) for query_ids, _ in query_batches]
    for shard in (
        matrix for rows in stored for matrix in _iter_vector_batches(rows, shard_rows)
    ):
        index = BlockIndex.build(*shard, block_rows)
        top_k = [
            index.search(*queries, *current_top_k)[:2]
            for queries, current_top_k in zip(query_batches, top_k)
        ]
    for (query_ids, _), (scores, ids) in zip(query_batches, top_k):
        hits = scores != -np.inf
        overflow = (scores[hits] >= 2**63).astype(np.int64) - (scores[hits] < -(2**63))
        int64_scores = np.where(overflow, 0, scores[hits]).astype(np.int64)
        yield pa.record_batch(
            {
                "query_id": query_ids[hits.nonzero()[0]],
                "vec_id": ids[hits],
                "score": int64_scores,
                "overflow": overflow,
            }
        )


def _iter_vector_batches(
    rows: pa.RecordBatch, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ids and zero-padded vectors, bucketed so that lengths differ by less than a factor of two."""
    lengths = rows["vector"].value_lengths().to_numpy()
    buckets = np.frexp(lengths)[1]
    for bucket_rows in (
        np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
    ):
        for chunk in np.split(bucket_rows, range(max_rows, len(bucket_rows), max_rows)):
            matrix = np.zeros((len(chunk), max(lengths[chunk].max(), 1)), np.int64)
            matrix[expand_counts(lengths[chunk])] = (
                rows["vector"].take(chunk).flatten().to_numpy()
            )
            fits_float64 = np.square(matrix, dtype=float).sum(axis=1).max() < 2**52
            yield rows["vec_id"].to_numpy()[chunk], matrix.astype(
                float if fits_float64 else object
            )
