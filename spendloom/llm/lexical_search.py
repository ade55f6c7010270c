"""Batched top-k BM25 search over a corpus, using exact integer arithmetic.

Query items are processed in bounded-size batches. For each batch, one pass over the texts builds a forward index of
the query terms, from which Spark computes corpus statistics. A second pass scores the index block by block, using a
plan that shares partial sums across queries. Only each task's top hits are shuffled, never texts or postings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    expand_counts,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)
from spendloom.llm.batches import map_texts, slice_by_size, to_valid_utf8
from spendloom.llm.query_sharing import Postings, SharingPlan
from spendloom.llm.ranking import top_k_per_group
from spendloom.llm.steps import Steps
from spendloom.llm.terms import Terms, term_alphabet
from spendloom.operators.ordering import with_running_total
from spendloom.operators.relational import aggregate, stack
from spendloom.sources.local_rows import create_empty_df

BATCH_BYTES = 2**20

_ALPHABET = term_alphabet(gaps=rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_ITEM_OVERHEAD_BYTES = 64
_CELLS_PER_BLOCK = 2**20
_FORWARD_INDEX_SCHEMA = "n_terms bigint, terms array<int>, repeats array<int>"
_HITS_SCHEMA = "item_no bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequencies, in thousandths."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def length_norms(
        self, doc_lengths: np.ndarray, n_docs: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization, in percent. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // total_length
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def saturations(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factors, in millionths."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def search_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 20,
    ranking: Bm25 = Bm25(),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each item's ``text``, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Repeated query terms
    count once per occurrence. Only positive scores are returned. Ties are broken by ascending ``doc_id``, nulls last.

    Null and empty texts have no terms: such items match nothing, and such documents are excluded from the corpus
    statistics. Texts are never truncated. Duplicate documents are ranked separately, while duplicate items are
    deduplicated. Items with the same id (including null) but different texts are searched independently. Other
    columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    result_scratch = Steps(docs.sparkSession)
    distinct_items = items.select("item_id", to_valid_utf8().alias("text")).distinct()
    size_expr = f"bigint(octet_length(text)) + {_ITEM_OVERHEAD_BYTES}"
    items_with_totals, total_bytes = with_running_total(
        distinct_items, [F.asc("item_id"), F.asc("text")], size_expr, result_scratch
    )
    numbered_items = result_scratch.materialize(
        items_with_totals.selectExpr(
            "item_id", "text", "bigint(running_total) AS item_no"
        )
    )
    batch_results = [create_empty_df(docs.sparkSession, f"{_HITS_SCHEMA}, rank int")]
    for start in range(0, total_bytes, batch_bytes):
        batch = numbered_items.filter(
            F.col("item_no").between(start + 1, start + batch_bytes)
        ).toArrow()
        if len(batch):
            with Steps(docs.sparkSession) as scratch:
                hits = _search_batch(batch, docs, k, ranking, scratch)
                order = [F.desc("score"), F.asc_nulls_last("doc_id")]
                batch_results.append(
                    result_scratch.materialize(
                        top_k_per_group(hits, "item_no", order, k)
                    )
                )
    return (
        stack(batch_results)
        .join(numbered_items, "item_no")
        .select("item_id", "rank", "doc_id", "score")
    )


def _search_batch(
    items: pa.Table, docs: DataFrame, k: int, ranking: Bm25, scratch: Steps
) -> DataFrame:
    """Return each task's top ``k`` documents for every item in a bounded-size batch."""
    query_terms = Terms.of(items["text"].combine_chunks(), _ALPHABET)
    encoded = query_terms.strings.dictionary_encode()
    entries = map_texts(
        partial(_build_forward_entries, vocabulary=encoded.dictionary),
        _FORWARD_INDEX_SCHEMA,
        to_valid_utf8(),
    )
    indexed = docs.select(F.col("doc_id").cast("bigint"), entries.alias("entry"))
    index = scratch.materialize(indexed.select("doc_id", "entry.*"))

    n_docs, total_length = index.selectExpr(
        "count_if(n_terms > 0)", "nvl(sum(n_terms), 0)"
    ).first()
    term_stats = aggregate(
        index.selectExpr("explode(terms) AS term"), ["term"], "count(*) AS holders"
    ).toArrow()
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[term_stats["term"].to_numpy()] = term_stats["holders"].to_numpy()

    queries = [
        Counter(terms.tolist())
        for terms in np.split(encoded.indices.to_numpy(), query_terms.offsets[1:-1])
    ]
    plan = SharingPlan.mine(queries, (doc_freqs / max(n_docs, 1)).tolist())
    scorer = _Scorer(
        plan, ranking, ranking.weights(n_docs, doc_freqs), n_docs, total_length
    )
    search_partition = partial(
        _select_top_hits, scorer=scorer, item_numbers=items["item_no"].to_numpy(), k=k
    )
    return index.filter("size(terms) > 0").mapInArrow(search_partition, _HITS_SCHEMA)


def _build_forward_entries(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each text's total term count, plus the ids and frequencies of its in-vocabulary terms."""
    tokens = Terms.of(texts, _ALPHABET)
    term_ids = pc.index_in(tokens.strings, vocabulary).fill_null(-1).to_numpy()
    doc_term_keys, term_freqs = np.unique(
        (tokens.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = counts_to_offsets(np.bincount(doc_term_keys >> 32, minlength=len(texts)))
    terms, term_freqs = (
        to_list_array(values.astype(np.int32), offsets)
        for values in (doc_term_keys, term_freqs)
    )
    return to_struct_array(n_terms=tokens.counts, terms=terms, repeats=term_freqs)


@dataclass(frozen=True)
class _Scorer:
    plan: SharingPlan
    ranking: Bm25
    weights: np.ndarray
    n_docs: int
    total_length: int

    def blocks(self, index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split the index into blocks of documents whose accumulators and postings fit a fixed memory budget."""
        term_fanout = np.bincount(self.plan.term_edges[1], minlength=len(self.weights))
        doc_indices = index["terms"].value_parent_indices().to_numpy()
        terms = index["terms"].flatten().to_numpy()
        cells_per_doc = self.plan.n_nodes + np.bincount(
            doc_indices, term_fanout[terms], len(index)
        ).astype(np.int64)
        return (index[rows] for rows in slice_by_size(cells_per_doc, _CELLS_PER_BLOCK))

    def scores(self, block: pa.RecordBatch) -> np.ndarray:
        """Return a score matrix with one row per item and one column per document."""
        doc_indices, _ = expand_counts(block["terms"].value_lengths().to_numpy())
        terms, term_freqs = (
            block[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "repeats")
        )
        norms = self.ranking.length_norms(
            block["n_terms"].to_numpy(), self.n_docs, self.total_length
        )
        impacts = self.weights[terms] * self.ranking.saturations(
            term_freqs, norms[doc_indices]
        )
        term_order = np.argsort(terms)
        offsets = counts_to_offsets(np.bincount(terms, minlength=len(self.weights)))
        return self.plan.evaluate(
            Postings(offsets, doc_indices[term_order], impacts[term_order]), len(block)
        )


def _select_top_hits(
    index: Iterator[pa.RecordBatch], scorer: _Scorer, item_numbers: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` hits per item in a partition.

    Each hit is a matrix column of (item, negated score, null-id flag, doc id), so an ascending sort puts the best first.
    """
    top_hits = np.zeros((4, 0), np.int64)
    min_scores = np.ones(len(item_numbers), np.int64)
    for block in (block for batch in index for block in scorer.blocks(batch)):
        scores = scorer.scores(block)
        doc_ids = block["doc_id"]
        if len(block) > k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])
        item_indices, doc_indices = np.nonzero(scores >= min_scores[:, None])
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        hits = np.hstack(
            [
                top_hits,
                [
                    item_indices,
                    -scores[item_indices, doc_indices],
                    is_null_id[doc_indices],
                    doc_ids.fill_null(0).to_numpy()[doc_indices],
                ],
            ]
        )
        _, ranks = expand_counts(np.bincount(hits[0]))
        top_hits = hits[:, np.lexsort(hits[::-1])[ranks < k]]
    item_indices, negated_scores, is_null_id, doc_ids = top_hits
    yield pa.record_batch(
        {
            "item_no": item_numbers[item_indices],
            "doc_id": pa.array(doc_ids, mask=is_null_id == 1),
            "score": -negated_scores,
        }
    )
