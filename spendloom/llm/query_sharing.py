"""Common subexpression elimination across term queries, using a DAG of partial sums.

A query's score is a sum over its terms, so a term set shared by several queries needs to be summed only once per
document. The sets are mined greedily: the operand pair with the largest saving becomes a new operand, which can
itself be paired. The plan affects only the cost of a search, never its result.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from spendloom.llm.arrays import expand_counts

# Adding one accumulator to another costs about as much as adding a term that occurs in this fraction of documents.
_ACCUMULATOR_COST = 0.15
# Each round pairs only a query's most expensive operands, to avoid quadratic work on long queries.
_OPERANDS_PER_ROUND = 24


class Postings(NamedTuple):
    """Posting lists in CSR layout: ``offsets`` delimits each term's ``docs`` and score contributions (``impacts``)."""

    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


@dataclass(frozen=True)
class SharingPlan:
    """A DAG of partial sums. The first ``n_shared`` nodes are shared term sets and the rest are queries.

    Each edge is an array column of (node, operand, factor). Operands in ``term_edges`` are terms. Operands in
    ``steps`` are nodes fully computed before that step, and a target node appears at most once per step.
    """

    n_shared: int
    n_nodes: int
    term_edges: np.ndarray
    steps: tuple[np.ndarray, ...]

    @classmethod
    def mine(
        cls, queries: Sequence[Mapping[int, int]], doc_freqs: Sequence[float]
    ) -> SharingPlan:
        """Build a plan from per-query term counts. ``doc_freqs`` is the fraction of documents containing each term."""
        operand_sets: dict[tuple[int, int], set[int]] = defaultdict(set)
        for query, term_counts in enumerate(queries):
            for term, factor in term_counts.items():
                operand_sets[query, factor].add(term)
        pairs = _extract_shared_pairs(list(operand_sets.values()), list(doc_freqs))
        ref_counts = Counter(
            operand
            for operands in (*pairs.values(), *operand_sets.values())
            for operand in operands
        )
        nodes = {
            operand: node
            for node, operand in enumerate(
                operand for operand in pairs if ref_counts[operand] > 1
            )
        }

        def inline_single_use_pairs(operands: Iterable[int]) -> Iterator[int]:
            """Yield the operands, inlining pairs that are referenced only once and so need no accumulator."""
            stack = list(operands)
            while stack:
                if (operand := stack.pop()) in pairs and operand not in nodes:
                    stack += pairs[operand]
                else:
                    yield operand

        definitions = [(node, pairs[operand], 1) for operand, node in nodes.items()]
        definitions += [
            (len(nodes) + query, operands, factor)
            for (query, factor), operands in operand_sets.items()
        ]
        term_edges = []
        steps = defaultdict(list)
        last_step = Counter()
        for node, operands, factor in definitions:
            for operand in sorted(inline_single_use_pairs(operands)):
                if operand in nodes:
                    last_step[node] = (
                        max(last_step[node], last_step[nodes[operand]]) + 1
                    )
                    steps[last_step[node]].append((node, nodes[operand], factor))
                else:
                    term_edges.append((node, operand, factor))
        ordered_steps = tuple(_edges_to_array(steps[step]) for step in sorted(steps))
        return cls(
            len(nodes),
            len(nodes) + len(queries),
            _edges_to_array(term_edges),
            ordered_steps,
        )

    def evaluate(self, postings: Postings, n_docs: int) -> np.ndarray:
        """Return the query-by-document score matrix. Each shared accumulator is computed once and then reused."""
        accumulators = np.zeros((self.n_nodes, n_docs), np.int64)
        nodes, terms, factors = self.term_edges
        edge_idx, posting_idx = expand_counts(np.diff(postings.offsets)[terms])
        posting_idx += postings.offsets[terms][edge_idx]
        flat_idx = (nodes * n_docs)[edge_idx] + postings.docs[posting_idx]
        np.add.at(
            accumulators.ravel(),
            flat_idx,
            factors[edge_idx] * postings.impacts[posting_idx],
        )
        for nodes, operands, factors in self.steps:
            accumulators[nodes] += factors[:, None] * accumulators[operands]
        return accumulators[self.n_shared :]


def _extract_shared_pairs(
    operand_sets: list[set[int]], costs: list[float]
) -> dict[int, tuple[int, int]]:
    """Merge pairs in ``operand_sets`` in place while that reduces cost, and map each new operand to its pair."""
    pairs, sets_by_operand = {}, defaultdict(set)
    for set_id, operands in enumerate(operand_sets):
        for operand in operands:
            sets_by_operand[operand].add(set_id)

    def estimate_gain(pair: tuple[int, int], n_sets: int) -> float:
        return (n_sets - 1) * (
            costs[pair[0]] + costs[pair[1]]
        ) - n_sets * _ACCUMULATOR_COST

    def select_top_operands(operands: set[int]) -> list[int]:
        shared = (operand for operand in operands if len(sets_by_operand[operand]) > 1)
        return sorted(
            heapq.nlargest(_OPERANDS_PER_ROUND, shared, key=costs.__getitem__)
        )

    while True:
        support = Counter(
            pair
            for operands in operand_sets
            for pair in combinations(select_top_operands(operands), 2)
        )
        candidates = sorted(
            (-gain, pair)
            for pair, count in support.items()
            if (gain := estimate_gain(pair, count)) > 0
        )
        if not candidates:
            return pairs
        for _, pair in candidates:
            set_ids = sets_by_operand[pair[0]] & sets_by_operand[pair[1]]
            if estimate_gain(pair, len(set_ids)) > 0:
                new_operand = len(costs)
                costs.append(_ACCUMULATOR_COST)
                pairs[new_operand], sets_by_operand[new_operand] = pair, set_ids
                for operand in pair:
                    sets_by_operand[operand] -= set_ids
                for set_id in set_ids:
                    operand_sets[set_id] ^= {*pair, new_operand}


def _edges_to_array(edges: Sequence[tuple[int, int, int]]) -> np.ndarray:
    return np.array(edges, np.int64).reshape(-1, 3).T.copy()
